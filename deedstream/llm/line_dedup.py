"""Fuzzy removal of repeated lines across a corpus.

Lines are compared as sets of character shingles. Equal lines are counted together
first; distinct ones get a MinHash signature whose bands find nearly all similar pairs
(99.8 % at a similarity of 0.8). A band is long enough that unlike lines, which share
common words, seldom agree on one even among many millions. Candidates are confirmed on their real shingle sets,
union-find joins them to components, and one line of each component stays: its first
occurrence by document id and place. Documents are told apart by their id and a hash of
their text, since ids can be null or shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstream.llm.hashing import _powers, mix
from deedstream.llm.linking import connect
from deedstream.llm.storage import discard, materialize

# One changed character changes as many shingles as a shingle has characters, so short
# ones keep lines with a small edit similar.
SHINGLE = 5
# A signature's symbols are dealt to bands of six, several times over.
SYMBOLS, BAND_ROWS, DEALS = 66, 6, 3
_random = np.random.default_rng(13)
_FLIP, _SPIN = _random.integers(1 << 32, size=(2, SYMBOLS), dtype=np.uint32)
_SPIN |= np.uint32(1)
_BANDS = [_random.permutation(SYMBOLS).reshape(-1, BAND_ROWS) for _ in range(DEALS)]


def _hash_lines(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each line (none may be empty), those of all shingles, and where a line's begin."""
    sizes = np.array([len(line) for line in lines])
    text = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    power, inverse = _powers(1 << max(20, len(text).bit_length()))
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], out=total[1:])
    end = np.cumsum(sizes)
    start = end - sizes
    whole = mix(((total[end] - total[start]) * inverse[start]) ^ sizes.astype(np.uint64))
    # A short line is one shingle.
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(start - first, counts)
    shingles = (total[np.minimum(at + SHINGLE, np.repeat(end, counts))] - total[at]) * inverse[at]
    return whole.view(np.int64), mix(shingles), first


def _sign_lines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line, and its signature: a byte for each of its minimum hashes."""
    whole, shingles, first = _hash_lines(lines)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    spun, signatures = np.empty_like(high), np.empty((len(lines), SYMBOLS), np.uint8)
    for k in range(SYMBOLS):
        np.multiply(np.bitwise_xor(high, _FLIP[k], out=spun), _SPIN[k], out=spun)
        signatures[:, k] = np.minimum.reduceat(spun, first) * np.uint32(0x9E3779B1) >> np.uint32(24)
    return whole, signatures


def band_keys(signatures: np.ndarray, deal: int) -> np.ndarray:
    """For each signature, the keys of all bands of one deal: their symbols and the band's number."""
    keys = np.zeros((len(signatures), len(_BANDS[deal]), 8), np.uint8)
    keys[:, :, :BAND_ROWS] = signatures[:, _BANDS[deal]]
    keys[:, :, BAND_ROWS] = np.arange(len(_BANDS[deal]))
    return keys.view(np.int64)[:, :, 0]


def _buckets(deal: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            keys = band_keys(signatures, deal)
            nodes = np.repeat(batch.column("node").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["key", "node"])

    return spread


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(rows: list[tuple], lines: list[str]) -> pa.RecordBatch:
        nodes, signatures = _sign_lines(lines)
        ids, texts, places = zip(*rows)
        packed = pa.array([s.tobytes() for s in signatures], pa.binary())
        columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.int64()), pa.array(places, pa.int32()), pa.array(nodes), packed]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "place", "node", "signature"])

    rows, lines, held = [], [], 0
    for batch in batches:
        ids = zip(batch.column("doc_id").to_pylist(), batch.column("text_id").to_pylist())
        for (doc_id, text_id), text in zip(ids, batch.column("text")):
            for place, line in enumerate((text.as_py() or "").split("\n")):
                if line := line.strip():
                    rows.append((doc_id, text_id, place))
                    lines.append(line)
                    held += len(line)
                    if held > 500_000:
                        yield emit(rows, lines)
                        rows, lines, held = [], [], 0
    if lines:
        yield emit(rows, lines)


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each document."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            lines = text.as_py().split("\n")
            found = [lines[w["place"]].strip().encode("utf-8", "surrogatepass") for w in wanted]
            yield pa.RecordBatch.from_arrays([pa.array([w["node"] for w in wanted]), pa.array(found, pa.binary())], ["node", "record"])


def _shingle_sets(lines: pa.Array) -> pa.Array:
    """The packed shingle set of each line."""
    _, shingles, first = _hash_lines([line.decode("utf-8", "surrogatepass") for line in lines.to_pylist()])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(shingles))))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
    ends = 8 * np.cumsum(np.append(0, np.bincount(owner[new], minlength=len(first))))
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shingles[new])])


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, text_id, places``: the lines, numbered from 0, that repeat an earlier one.

    Lines are compared without the white space around them; blank ones don't count. An
    earlier line is one in a document with a smaller id (null is smallest), or higher up
    in the same document; texts that share an id follow each other by ``text_id``, their
    hash. Rows equal in id and text count as one document. Lines are similar if the
    shingles they share are at least ``percent`` hundredths of those of both.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_id"), docs["text"])
    lines = materialize(texts.mapInArrow(_sketch, "doc_id bigint, text_id bigint, place int, node bigint, signature binary"), "lines")
    spot = F.struct("doc_id", "text_id", "place")
    nodes = lines.groupBy("node").agg(F.min(spot).alias("spot"), F.count("*").alias("times"), F.first("signature").alias("signature"))
    nodes = materialize(nodes, "nodes")

    def read_records(wanted: DataFrame) -> DataFrame:
        wanted = wanted.join(nodes, "node").groupBy(F.col("spot.doc_id").alias("wanted_id"), F.col("spot.text_id").alias("wanted_text"))
        wanted = wanted.agg(F.collect_list(F.struct("node", "spot.place")).alias("wanted"))
        same = texts["doc_id"].eqNullSafe(wanted["wanted_id"]) & (texts["text_id"] == wanted["wanted_text"])
        found = texts.join(wanted, same).select("text", "wanted")
        return found.mapInArrow(_pick, "node bigint, record binary").dropDuplicates(["node"])

    signed = nodes.select("node", "signature")
    buckets = [signed.mapInArrow(_buckets(deal), "key bigint, node bigint") for deal in range(DEALS)]
    found = connect(buckets, read_records, percent, _shingle_sets, growth=8)
    grouped = nodes.join(found, "node", "left").where("times > 1 or component is not null")
    grouped = grouped.select("node", "spot", F.coalesce("component", "node").alias("component"))
    stays = grouped.groupBy("component").agg(F.min("spot").alias("stays"))
    stays = grouped.join(stays, "component").select("node", "stays")
    repeats = lines.join(stays, "node").where(~spot.eqNullSafe(F.col("stays")))
    repeats = materialize(repeats.groupBy("doc_id", "text_id").agg(F.collect_set("place").alias("places")), "repeats")
    discard(lines, nodes)
    return repeats


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without the lines that repeat an earlier line of the corpus.

    All columns stay; ``n_chars``, where there is one, follows the new text, and
    ``removed_lines`` counts what went. Null texts stay null, and a document of nothing
    but repeats becomes an empty text.
    """
    repeats = repeated_lines(docs, percent).select(F.col("doc_id").alias("repeats_id"), F.col("text_id").alias("repeats_text"), "places")
    same = docs["doc_id"].cast("bigint").eqNullSafe(repeats["repeats_id"]) & (F.xxhash64(docs["text"]) == repeats["repeats_text"])
    rows = docs.join(repeats, same, "left")
    old, places = docs["text"], repeats["places"]

    def without_repeats(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(stay, lambda k: F.get(lines, k)), "\n")

    # The outer transform, over one array, splits the text once.
    shorter = F.transform(F.array(F.split(old, "\n", -1)), without_repeats)[0]
    new = {"text": F.when(places.isNull() | old.isNull(), old).otherwise(shorter)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
    removed = F.when(places.isNull(), 0).otherwise(F.size(places)).alias("removed_lines")
    return rows.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns if c != "removed_lines"], removed)
