"""Exact and bounded-error medians that scale to very large groups.

Spark's built-in ``median`` keeps every distinct value of a group in one hash map
inside one task, which cannot spill. One hot ZIP-month, or an overall month of
price-per-square-foot ratios (almost all distinct), would then have to fit in a
single executor's memory. ``grouped_median`` computes the same exact value as a
chain of shuffles that each stay bounded:

1. count rows per (group, value): partial aggregation collapses repeats, and the
   shuffle spreads one group's values over all tasks by hash;
2. count rows per (group, bucket), where the bucket is a fixed monotone function of
   the value (about 1.6% wide on a log scale), and run a cumulative sum over each
   group's buckets (a few thousand rows per group at most) to find the bucket
   holding the middle rank(s);
3. rank only the values of those one or two buckets per group.

With an even count the median is the mean of the two middle values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of sign(v) * log1p(|v|); 64 gives buckets about 1.6% wide.
BUCKETS_PER_LOG_UNIT = 64
# log1p of the largest double is about 709.8; clamping keeps infinities in range.
_LOG_LIMIT = 750.0


def value_bucket(v: Column) -> Column:
    """A monotone, non-decreasing integer bucket of a double value."""
    scaled = F.signum(v) * F.log1p(F.abs(v))
    clamped = F.least(F.greatest(scaled, F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT))
    return F.floor(clamped * BUCKETS_PER_LOG_UNIT).cast("int")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, on=cond, how="inner")


def grouped_median(df: DataFrame, keys: list[str], value: str,
                   count_name: str = "n", median_name: str = "median") -> DataFrame:
    """Per group of ``keys``: the row count of non-null ``value`` and its exact median.

    Groups whose values are all null are left out. ``keys`` must be non-empty. Both
    selection steps read the counts of one shuffle, which Spark reuses.
    """
    if not keys:
        raise ValueError("grouped_median needs at least one grouping column")
    v = F.col(value).cast("double")
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    per_bucket = counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    group_w = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    located = (
        per_bucket.withColumn("_n", F.sum("_bc").over(group_w))
        .withColumn("_hi", F.sum("_bc").over(running))
        .withColumn("_lo", F.col("_hi") - F.col("_bc"))
        # 1-based middle ranks: equal for an odd count, adjacent for an even one.
        .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
        .withColumn("_in1", (F.col("_lo") < F.col("_k1")) & (F.col("_k1") <= F.col("_hi")))
        .withColumn("_in2", (F.col("_lo") < F.col("_k2")) & (F.col("_k2") <= F.col("_hi")))
        .where(F.col("_in1") | F.col("_in2"))
        .select(
            *keys, "_b", "_n",
            F.when(F.col("_in1"), F.col("_k1") - F.col("_lo")).alias("_r1"),
            F.when(F.col("_in2"), F.col("_k2") - F.col("_lo")).alias("_r2"),
        )
    )
    cand = _null_safe_join(
        counted.alias("c"), located.alias("l"), [*keys, "_b"]
    ).select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        F.col("c._b").alias("_b"), "c._v", "c._c", "l._n", "l._r1", "l._r2",
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = cand.withColumn("_cum", F.sum("_c").over(in_bucket)).withColumn(
        "_prev", F.col("_cum") - F.col("_c")
    )

    def hits(r: str) -> Column:
        return (F.col(r).isNotNull()) & (F.col("_prev") < F.col(r)) & (F.col(r) <= F.col("_cum"))

    picked = ranked.where(hits("_r1") | hits("_r2")).groupBy(*keys).agg(
        F.first("_n").alias(count_name),
        F.max(F.when(hits("_r1"), F.col("_v"))).alias("_v1"),
        F.max(F.when(hits("_r2"), F.col("_v"))).alias("_v2"),
    )
    return picked.select(
        *keys,
        F.col(count_name).cast("bigint").alias(count_name),
        (F.col("_v1") * 0.5 + F.col("_v2") * 0.5).alias(median_name),
    )


# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
APPROX_ACCURACY = 10_000


def grouped_approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles,
                             count_name: str = "n", out_name: str = "q",
                             accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: exact count and a bounded-rank-error quantile (or array of them).

    Uses Spark's mergeable quantile sketch, so memory per group is bounded by the
    accuracy, not by the group size.
    """
    v = F.col(value).cast("double")
    q = F.lit(quantiles) if not isinstance(quantiles, (list, tuple)) else F.array(*[F.lit(x) for x in quantiles])
    return (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.percentile_approx(v, q, accuracy).alias(out_name),
        )
    )


def rolling_median(series: DataFrame, groups: list[str], order: str, value: str,
                   windows, name) -> DataFrame:
    """Add, for each w in ``windows``, the exact median of ``value`` over the current
    row and the w-1 rows before it in ``order`` within each group (a row frame, not
    a calendar frame; leading rows use the rows present).

    ``name(w)`` gives the output column name. The series holds one row per group and
    month, so each window partition is small.
    """
    spec = Window.partitionBy(*groups).orderBy(order) if groups else Window.orderBy(order)
    out = series
    for w in windows:
        frame = spec.rowsBetween(1 - w, 0)
        out = out.withColumn(name(w), F.percentile(F.col(value), F.lit(0.5)).over(frame))
    return out
