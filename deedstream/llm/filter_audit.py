"""What each of a few document filters removes, for every order of applying them.

A document only matters by the set of filters that it fails, so the documents are counted
once by that set. The orders are paths through the lattice of filter subsets: applying
filter f after those in S takes the edge from S to S with f, and what the step removes
depends on that edge alone. Each order reads its steps from its edges. An edge lies on as
many orders as reach S, times those that go on from its other end; weighting what an edge
removes by that number gives the sum over all orders, from which Shapley values follow.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[ \t-\r]+"
SYMBOL = "[#$%&*|]"
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions on a text alone: A too short, B repetitive, C capitals, D symbols."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < FEWEST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.char_length(text),
        "D": text.rlike(SYMBOL),
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, docs, good, toxic``: documents of each language by the filters they fail.

    Bit i of ``fails`` stands for the i-th letter; E, the fifth, fails for all documents
    with the same text but the first by doc_id (null ids last; of rows with one id, one is
    first). Null texts are empty. Only digests of texts are shuffled, and copies are counted
    before that, so a text that a third of the documents hold is as cheap as any other.
    Labels count once per document, whatever the labels' table repeats.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    fails = reduce(Column.__add__, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_failures(text).values())])
    rows = docs.select(docs["doc_id"].alias("id"), F.coalesce(docs["lang"], F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), fails.alias("fails"))
    known = labels.groupBy(labels["doc_id"].alias("id")).agg(*[F.max(labels[c] == 1).alias(c) for c in ("quality", "toxic")])
    marks = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("quality", "toxic")]
    rows = rows.join(known, "id", "left").select("id", "part", "digest", "fails", *marks)
    first = F.struct(F.col("id").isNull(), "id")
    copies = rows.groupBy("digest", "part", "fails", "quality", "toxic").agg(F.count("*").alias("n"), F.min(first).alias("first"))
    # A few rows for each text: one per language and label.
    leads = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "quality", "toxic")) == 1
    kinds = F.array(F.struct(F.col("fails"), leads.cast("long").alias("n")), F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - leads.cast("long")).alias("n")))
    counted = copies.select("part", "quality", "toxic", kinds.alias("kinds")).select("part", "quality", "toxic", F.inline("kinds"))
    sums = [F.sum("n").alias("docs"), F.sum(F.when(F.col("quality"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")]
    return counted.groupBy("part", "fails").agg(*sums)


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(applied, next, orders)``: each edge of the subset lattice and how many orders take it."""
    edges = []
    for applied in range(1 << filters):
        reached = applied.bit_count()  # forward: orders of what is applied; backward: of what is left after the next
        orders = factorial(reached) * factorial(max(filters - reached - 1, 0))
        edges += [(applied, 1 << f, orders) for f in range(filters) if not applied >> f & 1]
    return edges


def audit_orders(failures: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Every step of every order of the filters, from ``count_failures``'s counts.

    One row per part, order and step, zeros included; without documents there is none.
    """
    spark, n = failures.sparkSession, len(letters)
    edge = F.explode(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("applied", "next", "orders"), e)]) for e in lattice_edges(n)]))
    met = failures.select("*", edge.alias("e")).select("part", "fails", "docs", "good", "toxic", "e.*")
    failing, before = F.col("fails").bitwiseAND(F.col("next")) != 0, F.col("fails").bitwiseAND(F.col("applied")) != 0
    removed = failing & ~before

    def total(condition: Column, name: str, what: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0)).alias(name)

    edges = met.groupBy("part", "applied", "next", "orders").agg(
        total(~failing & ~before, "kept"), total(removed, "removed"), total(failing & before, "redundant"),
        total(F.col("fails") == F.col("next"), "unique_fails"), total(removed, "good_lost", "good"), total(removed, "toxic_lost", "toxic"),
    )
    edges = edges.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "next")))
    steps = []
    for order in permutations(range(n)):
        name = "".join(letters[f] for f in order)
        steps += [(sum(1 << f for f in order[:i]), 1 << f, name, i + 1) for i, f in enumerate(order)]
    paths = spark.createDataFrame(steps, "applied int, next int, filter_order string, step int")
    return edges.join(paths, ["applied", "next"]).select("part", "filter_order", "step", *COUNTS, "shapley")
