"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of 2 - 2c.
Vectors are rotated to their principal axes, and the axes dealt to blocks in turn. If
every block gets a part of that squared distance in proportion to its variance, a close
pair is within the budget of at least one block. Each block is joined by range on its
leading coordinate: a vector enters every stripe within half the block's radius, where
it meets all vectors that it can be close to. Candidates are verified on whole vectors.

A pair counts once: in its first block within budget, in the stripe of its midpoint.
Large stripes are cut into tiles that meet in pairs, so no task holds a stripe and no
pair leaves a task: only link counts and each tile's components do. The tiles meet in
rounds, in each of which a tile meets one other, so the disk never holds more than one
copy of a stripe however many tiles it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.llm.linking import components, local_components
from deedstream.llm.storage import discard, materialize

BLOCKS, TILE = 4, 12_000
SLACK = 1e-9


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one in double precision; None if it has no direction."""
    values = np.array([np.nan if v is None else v for v in vector or []], np.float64)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values /= np.abs(values).max()
    return values / np.linalg.norm(values)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [_unit(v) for v in batch.column("embedding").to_pylist()]
        packed = pa.array([None if u is None else u.tobytes() for u in units], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed], ["vec_id", "unit"])


def _stack(packed: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as rows of ``size``; shorter ones end in zeros."""
    rows = np.zeros((len(packed), size))
    for k, vector in enumerate(packed):
        vector = np.frombuffer(vector.as_buffer())
        rows[k, : len(vector)] = vector
    return rows


def _principal_axes(nodes: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotation to the principal axes of all vectors, widest first, and their variances."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.column_stack([_stack(batch.column("unit"), size), np.ones(len(batch))])
            total += rows.T @ rows
        columns = [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["at", "value"])

    sums = nodes.select("unit").mapInArrow(moments, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():  # one number per pair of dimensions
        total[row["at"]] = row["value"]
    total = total.reshape(size + 1, size + 1) / max(total[-1], 1)
    variances, axes = np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))
    return axes[:, ::-1], np.maximum(variances[::-1], 0) + SLACK


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    Vectors that are null, empty or zero, or hold a null or non-finite component, are
    linked with nothing. Vectors of different lengths are compared as if the shorter one
    ended in zeros. Repeated rows are linked with each other. ``component_id`` is the
    smallest id that links lead to and ``kept`` marks the rows with that id.
    """
    rows = vectors.select(vectors["vec_id"].cast("bigint").alias("vec_id"), vectors["embedding"])
    rows = rows.mapInArrow(_units, "vec_id bigint, unit binary").withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    rows = materialize(rows, "units")
    # Equal vectors are one node that counts several times.
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("unit").alias("unit"), F.min("vec_id").alias("first_id"), F.count("*").alias("times"))
    nodes = materialize(nodes, "nodes")
    size = (nodes.agg(F.max(F.length("unit"))).first()[0] or 8) // 8
    axes, variances = _principal_axes(nodes, size)
    blocks = min(BLOCKS, size)
    order = np.concatenate([np.arange(size)[k::blocks] for k in range(blocks)])
    rotation = np.ascontiguousarray(axes[:, order])
    edges = np.cumsum([0] + [len(range(k, size, blocks)) for k in range(blocks)])
    budget = np.add.reduceat(variances[order], edges[:-1])
    budget *= (2 - 2 * cosine) / budget.sum()
    radius = np.sqrt(budget)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector, rotated, with the stripes of every block that it enters."""
        for batch in batches:
            turned = _stack(batch.column("unit"), size) @ rotation
            lead = turned[:, edges[:-1]]
            low = np.floor((lead - radius / 2 - SLACK) / (2 * radius)).astype(int)
            high = np.floor((lead + radius / 2 + SLACK) / (2 * radius)).astype(int)
            stripes = [[{"block": k, "stripe": s} for k in range(blocks) for s in range(a[k], b[k] + 1)] for a, b in zip(low, high)]
            kind = pa.list_(pa.struct([("block", pa.int32()), ("stripe", pa.int32())]))
            columns = [batch.column("node"), batch.column("times"), pa.array([t.tobytes() for t in turned], pa.binary()), pa.array(stripes, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "times", "turned", "stripes"])

    def join(table: pa.Table) -> pa.Table:
        """Links between the two tiles of one stripe."""
        block, stripe, one, other = (table[c][0].as_py() for c in ("block", "stripe", "one", "other"))
        table = table.combine_chunks()
        turned = _stack(pa.concat_arrays(table["turned"].chunks), size)
        node, times, tile = (table[c].to_numpy() for c in ("node", "times", "tile"))
        left, right = np.flatnonzero(tile == one), np.flatnonzero(tile == other)
        part = turned[:, edges[block] : edges[block + 1]].astype(np.float32)
        square = (part**2).sum(axis=1)
        found_a, found_b = [np.zeros(0, int)], [np.zeros(0, int)]
        for first in range(0, len(left), 512):
            a = left[first : first + 512]
            near = square[a, None] + square[right] - 2 * part[a] @ part[right].T <= budget[block] + 1e-5
            x, y = np.nonzero(near)
            x, y = a[x], right[y]
            if one == other:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 50_000):
                p, q = x[k : k + 50_000], y[k : k + 50_000]
                close = np.einsum("ij,ij->i", turned[p], turned[q]) >= cosine
                p, q = p[close], q[close]
                within = np.add.reduceat((turned[p] - turned[q]) ** 2, edges[:-1], axis=1) <= budget + SLACK
                middle = (turned[p, edges[block]] + turned[q, edges[block]]) / 2
                own = within[:, block] & ~within[:, :block].any(axis=1) & (np.floor(middle / (2 * radius[block])) == stripe)
                found_a.append(p[own])
                found_b.append(q[own])
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        links = np.bincount(a, times[b], len(node)) + np.bincount(b, times[a], len(node))
        linked = np.flatnonzero(links)
        root = node[local_components(a, b, len(node))]
        return pa.table({"a": node[linked], "b": root[linked], "n_links": links[linked].astype(np.int64)})

    placed = nodes.select("node", "times", "unit").mapInArrow(place, "node bigint, times bigint, turned binary, stripes array<struct<block:int,stripe:int>>")
    placed = materialize(placed, "placed")
    striped = placed.select("node", "times", "turned", F.explode("stripes").alias("at")).select("node", "times", "turned", "at.*")
    tiles = materialize(striped.groupBy("block", "stripe").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "tiles")
    parts = []
    for row in tiles.groupBy("block").agg(F.max("tiles").alias("rounds")).orderBy("block").collect():  # a row per block
        for turn in range(row["rounds"]):
            meeting = striped.join(tiles.where((F.col("block") == row["block"]) & (F.col("tiles") > turn)), ["block", "stripe"])
            meeting = meeting.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
            meets = F.pmod(turn - F.col("tile"), "tiles")
            meeting = meeting.withColumn("one", F.least("tile", meets)).withColumn("other", F.greatest("tile", meets)).drop("tiles")
            found = meeting.groupBy("block", "stripe", "one", "other").applyInArrow(join, "a bigint, b bigint, n_links bigint")
            parts.append(materialize(found, "links"))
    discard(placed)
    links = reduce(DataFrame.union, parts, vectors.sparkSession.createDataFrame([], "a bigint, b bigint, n_links bigint"))

    found = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    labelled = nodes.select("node", "first_id", "times").join(found, "node", "left").join(counts, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    links = (F.coalesce("n_links", F.lit(0)) + F.col("times") - 1).alias("n_links")
    labelled = labelled.join(smallest, "component").select("node", links, "smallest_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("smallest_id")).alias("component_id")
    result = rows.drop("unit").join(labelled, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
