"""Small tables with the oddities that real corpora hold. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns have the names of columns that operators make for themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, keys int, words string, score string, label string"


def prose(seed: int, words: int = 60) -> str:
    """Invented words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghiklmnoprstuw", k=chosen.randint(3, 8))) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A table of documents with the given ids and texts."""
    full = [(i, t, "en", None, None if t is None else len(t), "n", 1, "w", "s", "l") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, short, repeated and very long texts; null and repeated ids."""
    long = prose(1, 30_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One"), (6, "two words"),
        (7, prose(7)), (8, prose(7)), (8, prose(7)), (9, prose(9)), (9, prose(10)),
        (None, prose(7)), (None, prose(11)), (None, None), (12, long), (13, long + " end"),
        (14, "naïve café – 東京　タワー 🙂\r\nÉtude  x\n\n y <|endoftext|> it's they'LL 12345"),
    ]


def union_find(nodes: list, linked) -> dict[int, int]:
    """The smallest position that links lead to from each position, by trying all pairs."""
    label = list(range(len(nodes)))
    for i in range(len(nodes)):
        for j in range(i):
            if label[i] != label[j] and linked(nodes[i], nodes[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return dict(enumerate(label))
