"""Held-out accuracy of the quality and toxicity scores, and odd rows."""

from __future__ import annotations

import random

import pytest

from deedstream.llm.quality import classify_quality
from deedstream.llm.toxicity import classify_toxicity
from deedstream.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.rows import documents, odd_rows, prose

CLASSIFIERS = {"quality": classify_quality, "toxic": classify_toxicity}


def ranking(rows) -> float:
    """The chance that a row of label 1 scores higher than one of label 0."""
    good, bad = ([r["score"] for r in rows if r["label"] == k] for k in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_learns_a_made_up_rule(spark, label):
    chosen = random.Random(3)
    rows = [(k, prose(k, 30) + (" vile words here" if k % 3 == 0 else " kind words there")) for k in range(600)]
    labels = spark.createDataFrame([(k, int((k % 3 == 0) == (label == "toxic")), "x") for k in range(600)], f"doc_id bigint, {label} int, text string")
    chosen.shuffle(rows)
    found = CLASSIFIERS[label](documents(spark, rows), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 80
    assert sum(r["predicted"] == r[label] for r in found) >= 0.95 * len(found)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_documents_of_the_test_tables(spark, label):
    folder = f"{data_root()}/sf0.01"
    labels = read_table(spark, folder, "labels")
    scored = CLASSIFIERS[label](read_table(spark, folder, "documents"), labels)
    known = labels.where(f"{label} is not null").selectExpr("doc_id", f"{label} as label")
    assert ranking(scored.where("held_out").join(known, "doc_id").collect()) > 0.8


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_odd_rows_and_no_labels(spark, label):
    rows, schema = odd_rows(), f"doc_id bigint, {label} int"
    labels = spark.createDataFrame([(1, 1), (2, 0), (7, 1), (7, 0), (9, None), (None, 1), (12, 0)], schema)
    for known in (labels, labels.limit(0)):
        found = CLASSIFIERS[label](documents(spark, rows), known).collect()
        assert len(found) == len(rows)
        assert all(0 <= r["score"] <= 1 and r["held_out"] is not None for r in found)
    assert CLASSIFIERS[label](documents(spark, []), labels).collect() == []
