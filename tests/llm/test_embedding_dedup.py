"""Linked embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from deedstream.llm import embedding_dedup, storage
from deedstream.llm.embedding_dedup import link_embeddings
from tests.llm.rows import union_find

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, unit string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "n", "u") for k, v in vectors], SCHEMA)


def unit(vector):
    if not vector or any(v is None or not np.isfinite(v) for v in vector) or not any(vector):
        return None
    values = np.array(vector, np.float32).astype(np.float64)
    return values / np.linalg.norm(values)


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 50)  # several tiles for one stripe
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    near = [centres[k % 12] + draw.normal(size=16) * draw.choice([0.05, 0.2, 0.4]) for k in range(240)]
    vectors = [(k, v.tolist()) for k, v in enumerate(near)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (301, vectors[0][1]), (302, [v * 2.0 for v in vectors[0][1]])]
    vectors += [(400, None), (401, [0.0] * 16), (402, [None] + [1.0] * 15), (403, [float("nan")] * 16), (404, [float("inf")] * 16), (405, [])]
    units = [unit(v) for _, v in vectors]
    linked = lambda a, b: a is not None and b is not None and a @ b >= 0.9
    label = union_find(units, linked)
    wanted = []
    for k, (vec_id, _) in enumerate(vectors):
        links = sum(linked(units[k], other) for j, other in enumerate(units) if j != k)
        component = min(i for j, (i, _) in enumerate(vectors) if label[j] == label[k])
        wanted.append((vec_id, links, component, vec_id == component))
    assert sorted(map(tuple, link_embeddings(table(spark, vectors)).collect())) == sorted(wanted)


def test_empty_and_unusable_tables(spark):
    assert link_embeddings(table(spark, [])).collect() == []
    assert [tuple(r) for r in link_embeddings(table(spark, [(3, None)])).collect()] == [(3, 0, 3, True)]


def test_tiles_meet_in_rounds(spark, monkeypatch):
    written = []

    def materialize(df, name):
        written.append(name)
        return storage.materialize(df, name)

    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    monkeypatch.setattr(embedding_dedup, "materialize", materialize)
    draw = np.random.default_rng(6)
    link_embeddings(table(spark, [(k, draw.normal(size=8).tolist()) for k in range(60)]))
    assert written.count("links") > embedding_dedup.BLOCKS
