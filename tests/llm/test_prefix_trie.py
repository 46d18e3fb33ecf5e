"""The trie's nodes equal those found by comparing all starts of all conversations."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from deedstream.llm.prefix_trie import DoubleArray, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, base string"


def made_up_turns():
    """Made-up conversations that share starts; some repeat, one has null turns, roles and texts."""
    rng, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(rng.randint(1, 11)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["yes", "no", "é" * 300, ""]), "x"))
    rows += [(conv, turn, "user", "copy", None) for conv in range(100, 140) for turn in range(3)]
    return rows + [(77, None, None, None, None), (77, 1, "user", None, None), (88, 5, "user", "a", None), (88, 3, "user", "b", None)]


def expected_nodes(rows):
    convs, rebuilt = {}, {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        convs.setdefault(conv, []).append((role or "", text or ""))
    for conv, own in convs.items():
        h = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(convs.get(conv - conv % 5, [])[:h] + own[h:])
    starts = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            starts.setdefault(turns[:depth], []).append(conv)
    out = set()
    for start, members in starts.items():
        below = [s for s in starts if s[: len(start)] == start]
        ends = ",".join(str(c) for c in sorted(c for c in members if rebuilt[c] == start))
        out.add((
            min(members), len(start), min(starts[start[:-1]]) if start else None, len(members),
            sum(len(s) == len(start) + 1 for s in below),
            sum(not any(len(o) == len(s) + 1 and o[:-1] == s for o in below) for s in below),
            sum((len(starts[s]) - 1) * len(s[-1][1].encode()) for s in below if s), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("one_shard", ["true", "false"])
def test_nodes_match_comparing_all_starts(spark, one_shard):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, one_shard)
    try:
        rows = made_up_turns()
        nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset(setting)
    assert len(nodes) == len(expected_nodes(rows))
    assert {tuple(n) for n in nodes} == expected_nodes(rows)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_double_array_keeps_every_edge_apart():
    trie, rng, edges = DoubleArray(), np.random.default_rng(1), []
    level = np.zeros(1, np.int64)
    for _ in range(4):
        below = []
        for parent in level.tolist():
            codes = np.unique(rng.integers(0, 5000, rng.integers(2, 9)))
            trie.add_children(parent, codes)
            edges += [(parent, c) for c in codes.tolist()]
            below.append(trie.children(np.full(len(codes), parent), codes))
        level = np.concatenate(below)
    trie.add_only_children(level, np.arange(len(level)))
    edges += list(zip(level.tolist(), range(len(level))))
    slots = trie.children(*np.array(edges).T)
    assert len(set(slots.tolist())) == len(edges)
