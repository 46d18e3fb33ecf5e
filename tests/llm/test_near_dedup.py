"""Near-duplicate documents against all pairs compared one by one."""

from __future__ import annotations

import re

from deedstream.llm import linking
from deedstream.llm.near_dedup import drop_near_duplicates, link_near_duplicates
from tests.llm.rows import documents, odd_rows, prose, union_find


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    label = union_find(sets, lambda a, b: bool(a) and bool(b) and 100 * len(a & b) >= 85 * len(a | b))
    ids = {}
    for k, (doc_id, _) in enumerate(rows):
        ids.setdefault(label[k], []).append(doc_id)
    smallest = {k: min((i for i in v if i is not None), default=None) for k, v in ids.items()}
    return [(doc_id, len(sets[k]), smallest[label[k]], doc_id == smallest[label[k]]) for k, (doc_id, _) in enumerate(rows)]


def edited(seed: int, edits: int) -> str:
    """One text of 300 words with some words replaced, more in some copies than in others."""
    words = prose(100, 300).split()
    for k in range(edits):
        words[(seed * 37 + k * 53) % 300] = f"edit{seed}x{k}"
    return " ".join(words)


def same(found, wanted):
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_RECORDS", 12)  # several tiles for one family
    rows = odd_rows() + [(100 + k, edited(k, k % 12)) for k in range(60)] + [(300 + k, prose(k, 40)) for k in range(30)]
    same(link_near_duplicates(documents(spark, rows)).collect(), expected(rows))


def test_one_of_each_group_stays(spark):
    rows = [(3, prose(1)), (1, prose(1)), (2, prose(2)), (4, None), (5, ""), (None, prose(1)), (2, prose(2))]
    docs = documents(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 2, 4, 5]


def test_empty_table(spark):
    assert link_near_duplicates(documents(spark, [])).collect() == []
