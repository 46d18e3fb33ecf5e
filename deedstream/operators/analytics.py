"""Market analytics over the sales and metric tables: rankings, growth, repeat
sales, price bands, concentration and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstream.operators.median import grouped_approx_quantiles, grouped_median
from deedstream.operators.metrics import with_month


def top_zips_per_month(zip_monthly: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k ZIPs with most sales (ties by zip_code) and their share."""
    by_month = Window.partitionBy("month")
    ranked = Window.partitionBy("month").orderBy(F.col("sales_count").desc(), F.col("zip_code").asc())
    return (
        zip_monthly.select("month", "zip_code", "sales_count", "median_price")
        .withColumn("_total", F.sum("sales_count").over(by_month))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select(
            "month", F.col("rank").cast("int").alias("rank"), "zip_code", "sales_count",
            "median_price", (F.col("sales_count") / F.col("_total")).alias("share"),
        )
    )


def zip_yoy_change(zip_monthly: DataFrame) -> DataFrame:
    """Each ZIP-month's median against the same ZIP's median twelve calendar months
    earlier (a frame that holds just that month, so the table is computed once)."""
    index = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("zip_code").orderBy(index).rangeBetween(-12, -12)
    both = zip_monthly.select("zip_code", "month", "median_price", F.max("median_price").over(year_before).alias("prior_median"))
    return both.withColumn("yoy_change", F.col("median_price") / F.col("prior_median") - 1)


def top_zip_price_growth(sales: DataFrame, year_from: int = 2022, year_to: int = 2023,
                         min_sales: int = 20, k: int = 10) -> DataFrame:
    """ZIPs whose exact annual median price grew most between two calendar years."""
    rows = sales.where(F.col("zip_code").isNotNull()).withColumn("_y", F.year("sale_date")).where(
        F.col("_y").isin(year_from, year_to)
    )
    med = grouped_median(rows, ["zip_code", "_y"], "sale_price", "_n", "_med")
    wide = med.groupBy("zip_code").agg(
        F.max(F.when(F.col("_y") == year_from, F.col("_med"))).alias("median_from"),
        F.max(F.when(F.col("_y") == year_to, F.col("_med"))).alias("median_to"),
        F.max(F.when(F.col("_y") == year_from, F.col("_n"))).alias("sales_from"),
        F.max(F.when(F.col("_y") == year_to, F.col("_n"))).alias("sales_to"),
    ).where((F.col("sales_from") >= min_sales) & (F.col("sales_to") >= min_sales))
    wide = wide.withColumn("growth", F.col("median_to") / F.col("median_from") - 1)
    order = Window.orderBy(F.col("growth").desc(), F.col("zip_code").asc())
    # One row per qualifying ZIP reaches this window: the candidate set is bounded by
    # the number of ZIPs, not by the number of sales.
    return wide.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= k
    ).select("rank", "zip_code", "median_from", "median_to", "sales_from", "sales_to", "growth")


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Each sale of a property (borough, block, lot) with the property's previous sale."""
    prop = ["borough", "block", "lot"]
    rows = sales.where(F.col("borough").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull())
    w = Window.partitionBy(*prop).orderBy("sale_date", "sale_price")
    return rows.select(
        *prop, "sale_date", "sale_price",
        F.lag("sale_date").over(w).alias("prev_sale_date"),
        F.lag("sale_price").over(w).alias("prev_sale_price"),
    ).where(F.col("prev_sale_price").isNotNull()).withColumn(
        "ratio", F.col("sale_price") / F.col("prev_sale_price")
    )


# Upper bounds (inclusive) of the sale-price bands, in dollars, and their labels.
PRICE_BANDS = [
    (1_000, "token"),
    (100_000, "under_100k"),
    (500_000, "100k_500k"),
    (1_000_000, "500k_1m"),
    (5_000_000, "1m_5m"),
]
TOP_BAND = "over_5m"


def price_band(price) -> F.Column:
    expr = None
    for bound, label in PRICE_BANDS:
        expr = (F.when(price <= bound, F.lit(label)) if expr is None
                else expr.when(price <= bound, F.lit(label)))
    return expr.otherwise(F.lit(TOP_BAND))


def price_band_monthly(sales: DataFrame) -> DataFrame:
    """Monthly sales per price band and their share of the month."""
    per = with_month(sales).groupBy("month", price_band(F.col("sale_price")).alias("band")).agg(
        F.count(F.lit(1)).alias("sales_count")
    )
    return per.withColumn(
        "share", F.col("sales_count") / F.sum("sales_count").over(Window.partitionBy("month"))
    )


def zip_share_yearly(sales: DataFrame) -> DataFrame:
    """Each ZIP's share of its calendar year's sales with a ZIP."""
    per = sales.where(F.col("zip_code").isNotNull()).groupBy(
        F.year("sale_date").cast("int").alias("year"), "zip_code"
    ).agg(F.count(F.lit(1)).alias("sales_count"))
    return per.withColumn(
        "share", F.col("sales_count") / F.sum("sales_count").over(Window.partitionBy("year"))
    )


# HyperLogLog++ relative standard deviation for distinct-property estimates.
DISTINCT_RSD = 0.01


def approx_distinct_properties_zip(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ZIP: exact sales with a full property id and an HLL++ estimate of the
    distinct properties among them."""
    rows = sales.where(
        F.col("zip_code").isNotNull() & F.col("borough").isNotNull()
        & F.col("block").isNotNull() & F.col("lot").isNotNull()
    )
    return rows.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.approx_count_distinct(F.struct("borough", "block", "lot"), rsd).alias("approx_properties"),
    )


def approx_top_zips(sales: DataFrame, support: float = 0.015) -> DataFrame:
    """Heavy-hitter ZIPs: those holding at least ``support`` of all stored sales.

    ZIPs are a low-cardinality key, so per-ZIP counts are combined map-side and only
    one small row per ZIP and task is shuffled; the counts are therefore exact, well
    inside the required error.
    """
    counts = sales.groupBy("zip_code").agg(F.count(F.lit(1)).alias("approx_count"))
    # One row per ZIP (and one for the null ZIP) reaches this window, so the total is
    # a sum over a table bounded by the number of ZIPs.
    total = F.sum("approx_count").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(
        F.col("zip_code").isNotNull() & (F.col("approx_count") >= F.col("_n") * support)
    ).select("zip_code", "approx_count")


DECILES = [d / 10 for d in range(1, 10)]


def approx_price_deciles_borough(sales: DataFrame) -> DataFrame:
    """Approximate sale-price deciles 1..9 per borough code, with exact group size."""
    q = grouped_approx_quantiles(
        sales.where(F.col("borough").isNotNull()), ["borough"], "sale_price", DECILES,
        "sales_count", "_q",
    )
    return q.select(
        "borough", F.posexplode("_q").alias("_i", "price"), "sales_count"
    ).select(
        "borough", (F.col("_i") + 1).cast("int").alias("decile"), "price",
        F.col("sales_count").cast("bigint").alias("sales_count"),
    )
