"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature has 48 symbols
of 16 bits, the low bits of 48 minimum hashes; two documents differ in about as large a
share of them as their sets do. The signature is split into nine chunks. Two signatures
that differ in at most 17 symbols differ in at most one symbol of some chunk, so keys of
every chunk with each symbol left out in turn find all such pairs. (At a similarity of
0.85 more than 17 of 48 symbols differ about once in ten thousand pairs.) The links are
then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.llm.hashing import hash_words, mix, ngrams, text_slices
from deedstream.llm.linking import connect
from deedstream.llm.storage import materialize

SYMBOLS, CHUNKS, WIDTH = 48, 9, 5
_random = np.random.default_rng(11)
_FLIP, _SPIN = _random.integers(1 << 32, size=(2, SYMBOLS, 1), dtype=np.uint32)
_SPIN |= np.uint32(1)
_PLACE = _random.integers(1 << 63, size=SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = np.arange(SYMBOLS) * CHUNKS // SYMBOLS
_CHUNK_STARTS = np.flatnonzero(np.diff(_CHUNK, prepend=-1))


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for texts in text_slices(column):
        shingles, row = ngrams(hash_words(texts), WIDTH, pad=True)
        for own in np.split(shingles, np.searchsorted(row, np.arange(1, texts.rows))):
            yield np.unique(own)


def _set_hash(shingles: np.ndarray) -> int | None:
    """One number for a whole set; null for the empty set."""
    if not len(shingles):
        return None
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each symbol, a key of the other symbols in its chunk."""
    terms = signatures.astype(np.uint64) * _PLACE
    rest = np.add.reduceat(terms, _CHUNK_STARTS, axis=1)[:, _CHUNK] - terms
    return mix(rest + np.arange(1, SYMBOLS + 1, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, signatures = [], [], np.zeros((len(batch), SYMBOLS), np.uint16)
        for k, shingles in enumerate(_shingle_sets(batch.column("text"))):
            sizes.append(len(shingles))
            nodes.append(_set_hash(shingles))
            if len(shingles):
                low = (shingles >> np.uint64(32)).astype(np.uint32)
                least = np.full((SYMBOLS, 1), 0xFFFFFFFF, np.uint32)
                for first in range(0, len(low), 4096):
                    spun = (low[first : first + 4096] ^ _FLIP) * _SPIN
                    least = np.minimum(least, spun.min(axis=1, keepdims=True))
                signatures[k] = mix(least[:, 0].astype(np.uint64)).astype(np.uint16)
        keys = pa.array(chunk_keys(signatures).ravel())
        keys = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * SYMBOLS, pa.int32()), keys)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), keys]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_shingle_sets(batch.column("text")))
        columns = [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "record"])


def link_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    text of one to four words is one shingle; one without words, or null, has none and
    is linked with nothing. Documents are linked if their sets' intersection is at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks the rows with that id. Repeated rows give a row each and
    are linked; null ids count only where a whole component has no other.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
    schema = "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>"
    sketches = materialize(texts.mapInArrow(_sketch, schema), "sketches")
    # Documents with equal sets are one node.
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    nodes = materialize(nodes, "nodes")

    def read_records(wanted: DataFrame) -> DataFrame:
        ids = wanted.join(nodes, "node").select("first_id").distinct()
        found = texts.join(ids, texts["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").select("text")
        return found.mapInArrow(_sets, "node bigint, record binary").join(wanted, "node", "left_semi").dropDuplicates(["node"])

    found = connect([nodes.select(F.explode("keys").alias("key"), "node")], read_records, percent)
    labelled = nodes.select("node", "first_id").join(found, "node", "left")
    labelled = labelled.select("node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    smallest = labelled.join(smallest, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    rows = sketches.drop("keys").join(smallest, "node", "left").select("doc_id", "n_shingles", component)
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. All columns stay.

    Rows that share an id are one document, which goes only if each of them repeats
    another document. Rows without an id stay.
    """
    found = link_near_duplicates(docs, percent).where("doc_id is not null")
    gone = found.groupBy(F.col("doc_id").alias("gone_id")).agg(F.max("kept").alias("stays")).where("not stays")
    return docs.join(gone, docs["doc_id"].cast("bigint") == gone["gone_id"], "left_anti")
