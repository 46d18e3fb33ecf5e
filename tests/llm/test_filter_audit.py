"""Every order of the filters gives the counts of applying them one after another."""

from __future__ import annotations

import re
from itertools import permutations

from deedstream.llm.filter_audit import COUNTS, audit_orders, count_failures

WORDS = " ".join(f"word{i}" for i in range(210))
# Made-up documents: each filter fails somewhere, some texts repeat, some are null or empty.
DOCS = [
    (1, WORDS, "en"), (2, WORDS, "en"), (3, WORDS + " 5%", "en"), (4, "A B", "en"), (5, None, "de"), (6, "", "de"),
    (7, "same " * 300, "de"), (8, WORDS.upper(), None), (9, WORDS + "\x0b#", ""), (10, WORDS, "de"), (11, "Ünï x " * 101, "fr"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (7, 1, 0), (10, None, 1)]


def fails(docs):
    seen, out = set(), {}
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
    return out


def one_after_another(docs, labels):
    failing, good, toxic = fails(docs), {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    rows, sums = {}, {}
    for part in {lang or "" for *_, lang in docs}:
        for order in permutations("ABCDE"):
            left, gone = [d for d, _, lang in docs if (lang or "") == part], []
            everything = list(left)
            for step, f in enumerate(order, start=1):
                out = [d for d in left if failing[d][f]]
                redundant = sum(failing[d][f] for d in gone)
                left, gone = [d for d in left if d not in out], gone + out
                alone = sum(failing[d][f] and sum(failing[d].values()) == 1 for d in everything)
                rows[part, "".join(order), step] = (len(left), len(out), redundant, alone, len(good & set(out)), len(toxic & set(out)))
                sums[part, f] = sums.get((part, f), 0) + len(out)
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_matches_applying_the_filters_in_turn(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([*LABELS, LABELS[0]], "doc_id long, quality int, toxic int")
    got = audit_orders(count_failures(docs, labels)).collect()
    rows = {(r.part, r.filter_order, r.step): tuple(r[c] for c in (*COUNTS, "shapley")) for r in got}
    assert len(got) == len(rows) == 4 * 600
    assert rows == one_after_another(DOCS, LABELS)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert audit_orders(count_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).isEmpty()
