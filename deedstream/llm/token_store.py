"""Token ids of a corpus as ORC files that readers can prune and split.

Ids are an integer column, which ORC run-length encodes in stripes. Files are in
ascending document order, so the row indexes' ranges and the Bloom filters on ``doc_id``
let a lookup skip stripes, and a scan reads stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedstream.llm.encoding import text_encoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "orc.compress": "ZSTD",
}
STORE_SCHEMA = "part int, start_in_part bigint, doc_id bigint, ids array<int>"


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new ``folder``.

    A row holds ``doc_id``, its ``ids``, the ``part`` of the corpus that it is in, and
    how many ids of that part stand before it. Null texts hold the end id alone; null
    document ids come first; rows that repeat an id are all kept, in the order of
    their texts' checksums.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, end = text_encoder(tokenizer), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(text) + end for text in part.column("text").to_pylist()]
                sizes = np.array([0] + [len(x) // 4 for x in ids])
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = [part.column("part"), pa.array(before + ends[:-1]), part.column("doc_id"), lists]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start_in_part", "doc_id", "ids"])
                before += int(ends[-1])

    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
    tie = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    (
        rows.withColumn("tie", tie)
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode, STORE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .orc(folder)
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows; filters on ``doc_id`` skip stripes by their ranges and Bloom filters."""
    return spark.read.schema(STORE_SCHEMA).orc(folder)


def summarize_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as
    little-endian unsigned 32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, edges = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])]
            columns = [batch.column(k) for k in ("part", "start_in_part", "doc_id")]
            columns += [pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "start_in_part", "doc_id", "n_tokens", "ids_crc32"])

    stored = read_token_store(spark, folder)
    rows = stored.mapInArrow(check, "part int, start_in_part bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per part: how many ids stand before it.
    ends = stored.groupBy("part").agg(F.max(F.col("start_in_part") + F.size("ids")).alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return rows.join(starts, "part").select("doc_id", start, "n_tokens", "ids_crc32")
