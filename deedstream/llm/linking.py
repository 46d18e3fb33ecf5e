"""Groups of linked records: distributed union-find, and the pairs that it needs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.llm.storage import discard, materialize

# How many records, and bytes of their sets, a tile of a family holds on average.
TILE_RECORDS, TILE_BYTES = 500, 16 << 20


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the smallest node names it.

    Each round every node joins its smallest neighbour and the links move to the nodes
    that were joined, so a star takes one or two rounds and any graph few. Only
    aggregates and joins touch the links; nothing is gathered in one place.
    """
    links = materialize(links.select("a", "b").where("a != b"), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent"))
        joined = materialize(joined, "joined")
        if labels is None:
            labels = joined.withColumnRenamed("parent", "component")
        else:
            parents = joined.withColumnRenamed("node", "component")
            labels = labels.join(parents, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
            labels = materialize(labels, "labels")
        for end in ("a", "b"):
            moved = joined.select(F.col("node").alias(end), "parent")
            links = links.join(moved, end).drop(end).withColumnRenamed("parent", end)
        links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows ``key, node`` whose key has several, and how many ``members``."""
    # Written first, their size is known: where few records share a bucket, only they are sent around.
    sizes = materialize(buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "sizes")
    shared = materialize(buckets.join(sizes, "key"), "buckets")
    discard(sizes)
    return shared


def connect(buckets: Sequence[DataFrame], read_records: Callable[[DataFrame], DataFrame], percent: int, to_sets: Callable = lambda c: c, growth: int = 1) -> DataFrame:
    """Components of the records that share a bucket and enough of their sets.

    ``buckets`` are tables of ``key, node`` without common keys, which are grouped one after
    another, so the disk holds one of them at a time. ``read_records`` gives ``node, record`` for a table of
    nodes. Records travel as they are; the tasks that compare them turn a column of them
    into packed sets by ``to_sets``, which makes them about ``growth`` times as large. Two records are linked if the intersection of their sets is at
    least ``percent`` hundredths of the union.

    Each bucket's hub is the record with the most neighbours, so a family of similar
    records mostly has one hub. Every record is compared with its hubs first. Where a
    hub's family still holds several components, its members are compared within tasks,
    in tiles of bounded size, and only the links of a tile's components leave a task.
    """
    parts = [_shared(part) for part in buckets]
    shared = reduce(DataFrame.union, parts)
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    shared = shared.select("key", "node").join(weights, "node")
    hubs = shared.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    families = materialize(shared.join(hubs, "key").select("hub", "node").distinct(), "families")
    discard(*parts)
    records = materialize(read_records(families.select("node").distinct()), "records")

    stars = families.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    stars = stars.join(records.select(F.col("node").alias("a"), F.col("record").alias("one")), "a")
    stars = stars.join(records.select(F.col("node").alias("b"), F.col("record").alias("other")), "b")
    links = materialize(stars.select("a", "b", "one", "other").mapInArrow(similar_sets(percent, to_sets), "a bigint, b bigint"), "links")
    found = components(links)

    labelled = families.join(found, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("label"))
    labelled = labelled.join(records.select("node", (growth * F.length("record")).alias("bytes")), "node")
    tiles = F.ceil(F.greatest(F.count("*") / TILE_RECORDS, F.sum("bytes") / TILE_BYTES)).cast("int").alias("tiles")
    mixed = labelled.groupBy("hub").agg(tiles, F.count("*").alias("members"), F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = mixed.where("members > 2 and low < high").select("hub", "tiles")
    members = labelled.join(mixed, "hub").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    members = members.withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.select("hub", "node", "label", F.least("tile", "meets").alias("one"), F.greatest("tile", "meets").alias("other"))
    more = members.join(records, "node").groupBy("hub", "one", "other").applyInArrow(_link_members(percent, to_sets), "a bigint, b bigint")
    more = materialize(more, "links")
    discard(families, records)
    return found if more.isEmpty() else components(links.union(more))


def local_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that links ``a, b`` lead to from each index."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_members(percent: int, to_sets: Callable) -> Callable[[pa.Table], pa.Table]:
    """Links ``a, b`` that join records of different labels, one less than they join."""

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, label = table["node"].to_numpy(), table["label"].to_numpy()
        values, sizes = _values(to_sets(table["record"].chunk(0)))
        owner = np.repeat(np.arange(len(node)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        times = np.diff(np.append(begins, len(values)))
        number = np.repeat(np.cumsum(times > 1) - 1, times)
        number, owner = number[(often := np.repeat(times > 1, times))], owner[often]
        common, step = np.zeros((len(node), len(node))), 4096
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, step):
            own = slice(*np.searchsorted(number, [first, first + step]))
            held = np.zeros((len(node), step), np.float32)
            held[owner[own], number[own] - first] = 1
            common += held @ held.T
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (label[:, None] != label)
        root = local_components(*np.nonzero(linked), len(node))
        moved = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"a": node[root[moved]], "b": node[moved]})

    return join


def _values(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column of packed sets, and how many each set has."""
    _, offsets, data = sets.buffers()
    offsets = np.frombuffer(offsets, np.int32)[sets.offset : sets.offset + len(sets) + 1] // 8
    return np.frombuffer(data, np.uint64, count=offsets[-1])[offsets[0] :], np.diff(offsets)


def similar_sets(percent: int, to_sets: Callable = lambda c: c) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs ``a, b`` whose sets ``one, other`` share enough of their union.

    ``to_sets`` gives packed distinct 64-bit hashes, none empty. A thousand pairs at a time are
    sorted together, each hash behind its pair's number, so equal neighbours are shared.
    """
    block = 1 << 10

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), block):
                part = batch.slice(first, block)
                (one, ones), (other, others) = (_values(to_sets(part.column(c))) for c in ("one", "other"))
                pair = np.concatenate([np.repeat(np.arange(len(part)), n) for n in (ones, others)]).astype(np.uint64)
                marked = np.sort(np.concatenate([one, other]) >> np.uint64(10) | pair << np.uint64(54))
                twice = marked[1:][marked[1:] == marked[:-1]] >> np.uint64(54)
                common = np.bincount(twice.astype(np.int64), minlength=len(part))
                kept = 100 * common >= percent * (ones + others - common)
                yield part.select(["a", "b"]).filter(pa.array(kept))

    return keep
