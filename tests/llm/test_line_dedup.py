"""Removal of repeated lines against all pairs of lines compared one by one."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

from deedstream.llm.line_dedup import DEALS, _sign_lines, band_keys, dedup_lines
from deedstream.session import shared_root
from tests.llm.rows import documents, odd_rows, prose, union_find


def shingles(line: str) -> frozenset:
    return frozenset(line[i : i + 5] for i in range(max(len(line) - 4, 1)))


def expected(rows):
    """The texts after removal, where ids are distinct."""
    places = sorted((doc_id, k, line.strip()) for doc_id, text in rows for k, line in enumerate((text or "").split("\n")) if line.strip())
    sets = [shingles(line) for _, _, line in places]
    label = union_find(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    gone = {places[k][:2] for k in label if label[k] != k}
    kept = {}
    for doc_id, text in rows:
        lines = [line for k, line in enumerate((text or "").split("\n")) if (doc_id, k) not in gone]
        kept[doc_id] = None if text is None else "\n".join(lines)
    return kept


def test_equals_comparing_all_lines(spark):
    base = prose(5, 25)
    rows = [
        (1, f"{prose(1)}\n{base}\n\n{prose(2)}"),
        (2, f"  {base} \n{prose(3)}"),
        (3, base.replace(base[40:43], "###", 1) + "\n" + prose(1)),
        (4, None), (5, ""), (6, "\n\n"), (7, "ok\nok\nno"), (8, prose(1)), (9, prose(9, 20_000)),
        (10, "\n".join(prose(20 + k, 12) for k in range(40))),
    ]
    docs = documents(spark, rows)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    found = {r["doc_id"]: r for r in result.collect()}
    assert {k: r["text"] for k, r in found.items()} == expected(rows)
    assert found[8]["text"] == "" and found[8]["removed_lines"] == 1 and found[8]["n_chars"] == 0
    assert found[7]["text"] == "ok\nno"


def test_one_edit_in_a_line_of_usual_length(spark):
    lines = [prose(k, 40)[:size] for k, size in enumerate((60, 70, 80, 90, 100))]
    edited = [line[:30] + "#" + line[31:] for line in lines]
    found = dedup_lines(documents(spark, [(1, "\n".join(lines)), (2, "\n".join([*edited, prose(50)]))])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: "\n".join(lines), 2: prose(50)}


def test_unique_lines_of_null_and_shared_ids_stay(spark):
    own = [prose(k, 12) for k in range(10, 16)]
    rows = [(i, f"{own[k]}\n{own[k + 1]}") for i, k in ((None, 0), (7, 2), (7, 4))]
    repeating = [(i, f"{prose(k, 12)}\n{own[0]}") for i, k in ((None, 20), (7, 21))]
    found = [r["text"] for r in dedup_lines(documents(spark, rows + repeating)).collect()]
    assert sum(text.split("\n").count(own[0]) for text in found) == 1
    lines = {line for text in found for line in text.split("\n")}
    assert lines == {*own, prose(20, 12), prose(21, 12)}


def test_odd_rows_all_stay(spark):
    rows = odd_rows()
    assert dedup_lines(documents(spark, rows)).count() == len(rows)
    assert dedup_lines(documents(spark, [])).collect() == []


def test_lines_that_only_share_common_words_are_seldom_compared():
    draw = random.Random(3)
    words = prose(60, 300).split()
    lines = [" ".join(draw.choices(words, k=40)) for _ in range(5_000)]
    signatures = _sign_lines(lines)[1]
    shared = 0
    for deal in range(DEALS):
        times = np.unique(band_keys(signatures, deal), return_counts=True)[1]
        shared += times[times > 1].sum()
    assert shared < len(lines) / 10


def test_tables_of_all_lines_are_gone_afterwards(spark):
    written = Path(shared_root(spark).removeprefix("file:")) / "deedstream"
    before = set(written.glob("*"))
    result = dedup_lines(documents(spark, [(1, prose(1)), (2, f"{prose(1)}\n{prose(2)}")]))
    left = {p.name.split("-")[0] for p in set(written.glob("*")) - before}
    assert not left & {"lines", "nodes", "buckets", "records"}
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {1: prose(1), 2: prose(2)}
