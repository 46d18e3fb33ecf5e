"""Benchmark questions found in documents, also with other numbers and names.

Questions and documents are made up for the test.
"""

from __future__ import annotations

import re

from deedstream.llm.decontaminate import drop_contaminated, find_contamination
from tests.llm.rows import documents, odd_rows, prose

ASKED = "Yesterday Anna bought 12 apples for 3 dollars each and later gave 5 apples to Peter, so how many of the 12 apples does Anna have now?"
OTHER = "A train leaves the station at 9 and travels 80 km before it stops in the next large town for half an hour."
SHORT = "What is the capital city of France?"


def benchmark(spark):
    rows = [(1, ASKED), (2, OTHER), (3, SHORT), (4, None), (5, ""), (6, "too short"), (7, OTHER)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "item_id bigint, text string, doc_id string, window string")


def changed(new: dict[str, str]) -> str:
    return " ".join(new.get(w.strip(",?"), w.strip(",?")) + w[len(w.strip(",?")) :] for w in ASKED.split())


def test_finds_copies_and_changed_values(spark):
    consistent = {"Anna": "Maria", "Peter": "Tomas", "12": "40", "3": "7", "5": "9"}
    rows = [
        (1, f"{prose(1)} {ASKED} {prose(2)}"), (2, f"{prose(3)}. {changed(consistent)} {prose(4)}"), (3, ASKED.upper()), (4, f"well, {SHORT}"),
        (5, prose(5)), (6, f"{prose(6)} {OTHER}"), (7, "Yesterday Anna bought apples. How many does Anna have now?"),
    ]
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_contamination(documents(spark, rows), benchmark(spark)).collect()}
    assert found == {(1, 1): False, (2, 1): True, (3, 1): False, (4, 3): False, (6, 2): False, (6, 7): False}


def test_finds_changed_names_that_begin_sentences(spark):
    asked = "Anna has 12 apples. Anna buys 3 more apples. Anna gives 5 apples to Peter. How many apples does Anna have now?"
    alone = "Anna has 12 apples. Peter has 3 more apples than that. How many apples do both of them have?"
    items = spark.createDataFrame([(1, asked), (2, alone)], "item_id bigint, text string")
    new = {"Anna": "Maria", "Peter": "Tomas", "12": "40", "3": "7", "5": "9"}
    texts = [re.sub(r"\w+", lambda w: new.get(w[0], w[0]), text) for text in (asked, alone)]
    rows = [(1, f"{prose(1)}. {texts[0]} {prose(2)}"), (2, texts[1]), (3, asked), (4, alone.replace(". How", ", how"))]
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_contamination(documents(spark, rows), items).collect()}
    assert found == {(1, 1): True, (2, 2): True, (3, 1): False, (4, 2): False}


def test_different_values_can_become_equal(spark):
    equal = changed({"12": "4", "3": "4", "5": "2"})
    found = find_contamination(documents(spark, [(1, equal)]), benchmark(spark)).collect()
    assert [(r["doc_id"], r["item_id"], r["reworded"]) for r in found] == [(1, 1, True)]


def test_values_that_break_the_pattern_are_another_question(spark):
    # 12 stands twice in the question; here its places hold two values.
    twisted = ASKED.replace("of the 12 apples", "of the 31 apples")
    assert find_contamination(documents(spark, [(1, twisted)]), benchmark(spark)).collect() == []


def test_runs_of_numbers_and_names_are_not_questions(spark):
    series = "Compute the sum of the series 3 5 8 13 21 34 55 89 144 233 377 610 987 1597"
    guests = "Which of the guests Anna, Peter, Maria, Tomas, Clara, Simon, Laura and Felix came last?"
    digits = "31 41 59 26 53 58 97"
    items = spark.createDataFrame([(1, series), (2, guests), (3, digits)], "item_id bigint, text string")
    rows = [
        (1, "rainfall in the northern valley 12 40 33 18 27 55 61 9 14 20 31 7"), (2, f"{prose(1)} {series}"), (3, series.replace("3 5 8", "2 4 6")),
        (4, "signed by Jonas, Emma, Louis, Alice, Oscar, Nora, Hugo, Ines, Paul"), (5, f"{prose(2)} {guests}"), (6, f"digits {digits} of pi"),
    ]
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_contamination(documents(spark, rows), items).collect()}
    assert found == {(2, 1): False, (3, 1): True, (5, 2): False, (6, 3): False}


def test_short_items_are_found_as_whole_sentences(spark):
    items = spark.createDataFrame([(1, "Who is Ada?"), (2, "2 + 2 = 4"), (3, "?!")], "item_id bigint, text string")
    rows = [(1, f"{prose(1)}. who is Ada? {prose(2)}"), (2, "Tell me who is Ada or not"), (3, "first\n2+2=4\nlast"), (4, None), (5, "?! ")]
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(documents(spark, rows), items).collect()} == {(1, 1), (3, 2)}


def test_dropping_keeps_clean_rows(spark):
    rows = [*odd_rows(), (None, ASKED), (9, OTHER)]
    docs = documents(spark, rows)
    kept = drop_contaminated(docs, benchmark(spark))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2


def test_empty_tables(spark):
    items = benchmark(spark)
    assert find_contamination(documents(spark, []), items).collect() == []
    assert find_contamination(documents(spark, [(1, ASKED)]), items.limit(0)).collect() == []
