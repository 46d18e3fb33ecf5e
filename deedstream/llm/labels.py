"""Labelled documents to fit a classifier on, and chances from its margins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, whose labels no classifier may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, chosen by a hash of the id.

    Held-out rows and null labels are left out; of labels that repeat an id, the
    greatest counts. The ids are few enough to broadcast by construction.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("known_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("known_id"), "known_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id")).select("text", "label")


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    inputs, curve = np.stack([margins, np.ones_like(margins)]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        slope = inputs @ (chance - good) + 1e-2 * curve
        curve -= np.linalg.solve((inputs * chance * (1 - chance)) @ inputs.T + 1e-2 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])
