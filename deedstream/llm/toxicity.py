"""Toxicity scores from a sparse logistic regression fitted by FTRL-proximal.

Features are hashed word unigrams, bigrams and skip-grams (two words with one or two
between them), each counted once per document. Every coordinate has its own learning
rate, and the L1 term leaves weights only where the labels support them, so the model
is a short list of (bucket, weight) that fits any executor. A logistic curve fitted on
rows that the model hasn't seen makes its scores chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.llm.hashing import NOT_ALPHANUMERIC, Words, hash_words, mix, text_slices
from deedstream.llm.labels import held_out, logistic_curve, training_rows

BUCKETS = 1 << 22
_GAP = np.uint64(0xA0761D6478BD642F)


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and rows of the unigrams, and of word pairs up to three words apart."""
    hashes, row = words.hashes, words.row
    yield (hashes % np.uint64(BUCKETS)).astype(np.int64), row
    for gap in (1, 2, 3):
        together = row[gap:] == row[:-gap]
        pairs = mix(hashes[:-gap] * _GAP + hashes[gap:] + np.uint64(gap))
        yield (pairs[together] % np.uint64(BUCKETS)).astype(np.int64), row[gap:][together]


class Ftrl:
    """FTRL-proximal logistic regression over binary features."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last is the bias

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) > self.l1, w, 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        w, n = self.weights(at), self.n[at]
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] += gradient**2


def fit_toxicity(rows: DataFrame, epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Fit on a bounded table of ``text, label`` in one task; the buckets and weights found.

    Without rows there are no weights, and every text scores one half.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = []
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for texts in text_slices(batch.column("text")):
                found = list(features(hash_words(texts)))
                both = np.unique(np.concatenate([r * (BUCKETS + 1) + b for b, r in found] + [np.arange(1, texts.rows + 1) * (BUCKETS + 1) - 1]))
                row = both // (BUCKETS + 1)
                at = np.split((both % (BUCKETS + 1)).astype(np.int32), np.flatnonzero(np.diff(row)) + 1)
                documents += zip(at, labels[texts.first : texts.first + texts.rows])
        model, order = Ftrl(), np.random.default_rng(7)
        unseen, seen = documents[::5], [d for k, d in enumerate(documents) if k % 5]
        for _ in range(epochs):
            for k in order.permutation(len(seen)):
                model.learn(*seen[k])
        weights = model.weights(slice(None))
        if unseen:
            margins, toxic = np.array([(weights[at].sum(), label) for at, label in unseen], np.float64).T
            slope, offset = logistic_curve(margins, toxic)
            weights *= slope
            weights[BUCKETS] += offset
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["bucket", "weight"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    model = ordered.mapInArrow(fit, "bucket bigint, weight double").toPandas()
    return model["bucket"].to_numpy(), model["weight"].to_numpy()


def score_toxicity(docs: DataFrame, buckets: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts get the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast((buckets, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS + 1, np.float32)
        table[model.value[0]] = model.value[1]
        for batch in batches:
            scores = np.zeros(len(batch))
            for texts in text_slices(batch.column("text")):
                hits = []
                for bucket, row in features(hash_words(texts)):
                    kept = table[bucket] != 0
                    hits.append(row[kept] * BUCKETS + bucket[kept])
                once = np.unique(np.concatenate(hits))
                sums = np.bincount(once // BUCKETS, table[once % BUCKETS], texts.rows)
                scores[texts.first : texts.first + texts.rows] = sums + table[BUCKETS]
            chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(score, "doc_id bigint, score double")


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The model learns from at most ``most_rows`` labelled documents that aren't held out
    (see ``training_rows``); only the text enters a score.
    """
    scored = score_toxicity(docs, *fit_toxicity(training_rows(docs, labels, "toxic", most_rows)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
