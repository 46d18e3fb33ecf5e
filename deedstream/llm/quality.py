"""Quality scores from naive Bayes support vectors.

Features are indicators of hashed n-grams: words, word pairs, and one to three
neighbouring word shapes (which kinds of characters a word holds, and whether it
repeats the word before it). Each indicator is scaled by the log ratio of its frequency
in good and bad documents, documents are scaled to unit length, and a linear model with
hinge loss is fitted by dual coordinate descent. A logistic curve fitted on rows that the
model hasn't seen turns margins into chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedstream.llm.hashing import Texts, Words, hash_words, mix, ngrams, text_slices
from deedstream.llm.labels import held_out, logistic_curve, training_rows

BUCKETS = 1 << 18

# One bit for each kind of character; bytes beyond ASCII belong to letters.
_KIND = np.zeros(256, np.uint8)
for _bit, _characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "#$%&*+/<=>@[\\]^_`{|}~")):
    _KIND[[ord(c) for c in _characters]] = 1 << _bit
_KIND[128:] = 1
_REPEATS = 128


def features(texts: Texts) -> np.ndarray:
    """Row * BUCKETS + bucket of every distinct feature, sorted."""
    words = hash_words(texts)
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    shapes = np.bitwise_or.reduceat(_KIND[texts.data], words.start)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
    shapes[1:][again] |= _REPEATS
    shapes = Words(mix(shapes.astype(np.uint64) + np.uint64(1)), words.row, words.start)
    found = [ngrams(words, 1), ngrams(words, 2), ngrams(shapes, 1), ngrams(shapes, 2), ngrams(shapes, 3)]
    return np.unique(np.concatenate([row * BUCKETS + (h % np.uint64(BUCKETS)).astype(np.int64) for h, row in found]))


def _ratios(documents: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratios of each bucket's smoothed share in good and in bad documents."""
    share = []
    for kind in (True, False):
        held = [d for d, g in zip(documents, good) if g == kind]
        counts = 1.0 + np.bincount(np.concatenate([*held, np.zeros(0, np.int64)]), minlength=BUCKETS)
        share.append(counts / (len(held) + 2.0))
    return np.log(share[0] / share[1])


def _descend(documents: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent over unit-length documents."""
    weights, dual = np.zeros(BUCKETS), np.zeros(len(documents))
    sign, order = np.where(good, 1.0, -1.0), np.random.default_rng(7)
    values = [ratios[d] / (np.linalg.norm(ratios[d]) or 1.0) for d in documents]
    # A rarer class weighs as much as the other.
    limit = cost * len(good) / (2 * np.maximum(np.where(good, good.sum(), (~good).sum()), 1))
    for _ in range(epochs):
        for k in order.permutation(len(documents)):
            at, value = documents[k], values[k]
            new = min(max(dual[k] + 1 - sign[k] * (weights[at] @ value), 0.0), limit[k])
            if new != dual[k]:
                weights[at] += (new - dual[k]) * sign[k] * value
                dual[k] = new
    return weights


def fit_quality(rows: DataFrame, cost: float = 1.0, epochs: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Fit on a bounded table of ``text, label`` in one task.

    Returns the log ratios, and the weights with the curve's slope and offset at their
    end. Without rows all are zero, and every text scores one half.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, good = [], []
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for texts in text_slices(batch.column("text")):
                found = features(texts)
                documents += np.split(found % BUCKETS, np.searchsorted(found, np.arange(1, texts.rows) * BUCKETS))
                good += [x > 0 for x in labels[texts.first : texts.first + texts.rows]]
        ratios, weights, curve = np.zeros(BUCKETS), np.zeros(BUCKETS), (0.0, 0.0)
        if documents:
            good, seen = np.array(good), np.arange(len(good)) % 5 > 0
            ratios = _ratios([d for d, s in zip(documents, seen) if s], good[seen])
            weights = _descend([d for d, s in zip(documents, seen) if s], good[seen], ratios, cost, epochs)
            unseen = [d for d, s in zip(documents, seen) if not s]
            margins = np.array([weights[d] @ ratios[d] / (np.linalg.norm(ratios[d]) or 1.0) for d in unseen])
            curve = logistic_curve(margins, good[~seen])
        model = [pa.array(np.append(ratios, [0, 0])), pa.array(np.append(weights, curve))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 2)), *model], ["bucket", "ratio", "weight"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    model = ordered.mapInArrow(fit, "bucket bigint, ratio double, weight double").toPandas().sort_values("bucket")
    if model.empty:  # a table without partitions has no task
        return np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2)
    return model["ratio"].to_numpy(), model["weight"].to_numpy()


def score_quality(docs: DataFrame, ratios: np.ndarray, weights: np.ndarray) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the chance that a text is good.

    Null and empty texts hold no features, so they get the curve's offset alone.
    """
    *_, slope, offset = weights.tolist()
    pulls = (ratios[:BUCKETS] * weights[:BUCKETS]).astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast((pulls, (ratios[:BUCKETS] ** 2).astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pull, square = model.value
        for batch in batches:
            margins = np.zeros(len(batch))
            for texts in text_slices(batch.column("text")):
                found = features(texts)
                row, at = found // BUCKETS, found % BUCKETS
                length = np.sqrt(np.bincount(row, square[at], texts.rows))
                margins[texts.first : texts.first + texts.rows] = np.bincount(row, pull[at], texts.rows) / np.where(length > 0, length, 1)
            chance = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "quality_score"])

    kept = docs.drop("quality_score")
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The model learns from at most ``most_rows`` labelled documents that aren't held out
    (see ``training_rows``); only the text enters a score. The threshold is low because
    a good document that is lost costs more than a bad one that stays.
    """
    model = fit_quality(training_rows(docs, labels, "quality", most_rows))
    scored = score_quality(docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text"), *model)
    predicted = (F.col("quality_score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), predicted)
