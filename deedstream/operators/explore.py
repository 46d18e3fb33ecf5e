"""Serving queries over the metric tables and the sales table: ZIP lists, saved-view
series, drill-downs and paging.

Saved views are a small dimension: their selected ZIPs are exploded to one row per
(view, ZIP) and joined to the metric or sales table on ``zip_code``. No broadcast is
forced; adaptive execution broadcasts the view side when its measured size is under
the threshold and falls back to a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstream.schema import SALE_KEY

from deedstream.functions.parsing import month_start

DEFAULT_ZIP = "10027"
DEFAULT_WINDOW = 12

# Metric names of saved views and which per-ZIP table serves each.
PRICE_METRICS = ("median_price", "sales_count")
PPSF_METRICS = ("median_ppsf", "ppsf_sales_count")

# Drill-down columns after sale_date and sale_price, in export order (no zip_code).
DRILL_COLUMNS = [
    "address", "neighborhood", "borough", "gross_sqft", "land_sqft", "total_units",
    "building_class", "tax_class", "block", "lot",
]

def newest_first() -> list:
    """Newest first; the sale key makes the order total."""
    return [
        F.col("sale_date").desc(),
        F.col("block").asc_nulls_first(),
        F.col("lot").asc_nulls_first(),
        F.col("sale_price").asc_nulls_first(),
    ]


def distinct_zips(zip_monthly: DataFrame) -> DataFrame:
    """ZIPs offered for selection: distinct non-null zip_code, ascending."""
    return zip_monthly.select("zip_code").where(F.col("zip_code").isNotNull()).distinct().orderBy("zip_code")


def default_zip(zips: DataFrame, preferred: str = DEFAULT_ZIP) -> DataFrame:
    """The preferred ZIP if offered, else the smallest; no row when there are none."""
    return zips.agg(
        F.max(F.col("zip_code") == F.lit(preferred)).alias("_has"),
        F.min("zip_code").alias("_min"),
    ).where(F.col("_min").isNotNull()).select(
        F.when(F.col("_has"), F.lit(preferred)).otherwise(F.col("_min")).alias("zip_code")
    )


def view_selections(views: DataFrame) -> DataFrame:
    """One row per (view, distinct non-null selected ZIP), with metric and window."""
    return (
        views.select(
            "view_id", "metric",
            F.coalesce(F.col("rolling_window"), F.lit(DEFAULT_WINDOW)).alias("w"),
            F.explode("zips").alias("zip_code"),
        )
        .where(F.col("zip_code").isNotNull())
        .dropDuplicates(["view_id", "zip_code"])
    )


def selected_sales(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales in the ZIPs that any view selects."""
    return sales.join(view_selections(views).select("zip_code").distinct(), "zip_code", "left_semi")


def _series_rows(sel: DataFrame, price: DataFrame, ppsf: DataFrame) -> DataFrame:
    """Selections joined to the table their metric reads, with value and the three
    rolling columns under common names."""
    parts = []
    for metrics, table, median, count in (
        (PRICE_METRICS, price, "median_price", "sales_count"),
        (PPSF_METRICS, ppsf, "median_ppsf", "ppsf_sales_count"),
    ):
        s = sel.where(F.col("metric").isin(*metrics))
        j = s.join(table, "zip_code", "inner")
        parts.append(
            j.select(
                "view_id", "zip_code", "month", "metric", "w",
                F.when(F.col("metric") == count, F.col(count).cast("double"))
                .otherwise(F.col(median)).alias("value"),
                F.col(f"{median}_rolling_3m").alias("rolling_3"),
                F.col(f"{median}_rolling_6m").alias("rolling_6"),
                F.col(f"{median}_rolling_12m").alias("rolling_12"),
            )
        )
    return parts[0].unionByName(parts[1])


def _pick_window(w) -> F.Column:
    return (
        F.when(w == 3, F.col("rolling_3"))
        .when(w == 6, F.col("rolling_6"))
        .when(w == 12, F.col("rolling_12"))
    )


def zip_series(views: DataFrame, price: DataFrame, ppsf: DataFrame) -> DataFrame:
    """Per saved view: the chosen metric and its rolling median in the view's window
    for each selected ZIP and month, in (view, zip_code, month) order."""
    rows = _series_rows(view_selections(views), price, ppsf)
    return rows.select(
        "view_id", "zip_code", "month", "metric", "value",
        _pick_window(F.col("w")).alias("rolling_value"),
    ).orderBy("view_id", "zip_code", "month")


def zip_series_all_windows(views: DataFrame, price: DataFrame, ppsf: DataFrame) -> DataFrame:
    """As ``zip_series`` with the 3, 6 and 12-row rolling medians side by side."""
    rows = _series_rows(view_selections(views), price, ppsf)
    return rows.select(
        "view_id", "zip_code", "month", "metric", "value", "rolling_3", "rolling_6", "rolling_12"
    ).orderBy("view_id", "zip_code", "month")


def latest_window_values(views: DataFrame, price: DataFrame, ppsf: DataFrame) -> DataFrame:
    """Per (view, selected ZIP with data): latest month, its value and rolling value."""
    rows = _series_rows(view_selections(views), price, ppsf).select(
        "view_id", "zip_code", "metric", "month", "value",
        _pick_window(F.col("w")).alias("rolling"),
    )
    last = rows.groupBy("view_id", "zip_code").agg(
        F.max(F.struct("month", "metric", "value", "rolling")).alias("_l")
    )
    return last.select(
        "view_id", "zip_code", F.col("_l.metric").alias("metric"),
        F.col("_l.month").alias("last_month"), F.col("_l.value").alias("value"),
        F.col("_l.rolling").alias("rolling"),
    )


def transactions(views: DataFrame, sales: DataFrame, columns=DRILL_COLUMNS) -> DataFrame:
    """Drill-down: each view's sales in its selected ZIPs, newest first, export columns.

    ``columns`` are those shown after the date and the price; counting needs none.
    """
    sel = view_selections(views).select("view_id", "zip_code")
    rows = sales.join(sel, "zip_code", "inner")
    return rows.select(
        "view_id", F.to_date("sale_date").alias("sale_date"), "sale_price", *columns,
        F.col("sale_date").alias("_ts"), F.col("block").alias("_block"), F.col("lot").alias("_lot"),
    ).orderBy(
        "view_id", F.col("_ts").desc(), F.col("_block").asc_nulls_first(),
        F.col("_lot").asc_nulls_first(), F.col("sale_price").asc_nulls_first(),
    ).drop("_ts", "_block", "_lot")


def view_transaction_counts(views: DataFrame, zips: DataFrame, drill: DataFrame) -> DataFrame:
    """Per view (empty selections included): selected ZIPs, those with data, and
    drill-down size."""
    sel = views.select("view_id", F.explode_outer("zips").alias("zip_code"))
    sel = sel.where(F.col("zip_code").isNotNull()).dropDuplicates(["view_id", "zip_code"])
    known = sel.join(zips.withColumn("_known", F.lit(1)), "zip_code", "left")
    per_view = known.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("selected"), F.count("_known").alias("known")
    )
    tx = drill.groupBy("view_id").agg(F.count(F.lit(1)).alias("transactions"))
    out = views.select("view_id").join(per_view, "view_id", "left").join(tx, "view_id", "left")
    return out.select(
        "view_id",
        F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"),
        F.coalesce("known", F.lit(0)).cast("bigint").alias("known"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        (F.coalesce("transactions", F.lit(0)) == 0).alias("is_empty"),
    )


def page(sales: DataFrame, page_offset: int = 0, page_limit: int = 50_000) -> DataFrame:
    """Rows ``page_offset+1 .. page_offset+page_limit`` of the newest-first order.

    Counts per month tell which months hold the page, and only those are merged and
    sorted; ``row_number`` is the position in the whole table.
    """
    month = month_start(F.col("sale_date")).alias("month")
    counts = sales.groupBy(month).agg(F.count(F.lit(1)).alias("held")).orderBy(F.col("month").desc()).collect()
    held, before, skipped = [], 0, 0
    for row in counts:  # one row per calendar month
        if before + row.held <= page_offset:
            skipped += row.held
        elif before < page_offset + page_limit:
            held.append(row.month)
        before += row.held
    if not held:
        return sales.where(F.lit(False)).withColumn("row_number", F.lit(0).cast("bigint"))
    oldest, after = F.lit(held[-1]).cast("timestamp_ntz"), F.add_months(F.lit(held[0]), 1).cast("timestamp_ntz")
    chosen = sales.where((F.col("sale_date") >= oldest) & (F.col("sale_date") < after))
    numbered = global_row_number(chosen.orderBy(*newest_first()))
    numbered = numbered.withColumn("row_number", F.col("row_number") + F.lit(skipped).cast("bigint"))
    return numbered.where(
        (F.col("row_number") > page_offset) & (F.col("row_number") <= page_offset + page_limit)
    )


def global_row_number(ordered: DataFrame) -> DataFrame:
    """1-based position of each row of a globally sorted DataFrame.

    Uses the partition index and the position inside the partition: per-partition
    counts are tiny (one row per partition), and a cumulative sum over them gives
    each partition's starting offset.
    """
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id = (partition index << 33) + position in partition.
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # A sort samples its input to choose range boundaries, so two evaluations can cut
    # the partitions differently; checkpointing fixes every row's (_pid, _pos) once.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_start")
    return tagged.join(offsets, "_pid").withColumn(
        "row_number", (F.col("_start") + F.col("_pos") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_pos", "_start")


def transaction_alerts(views: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per saved view, the transactions that differ between two states of the sales table.

    'added' and 'removed' say that the view holds the sale in one state only, also where a
    later copy moved it to another ZIP; 'changed' that another column shown differs. The
    values are those after the change, or the last ones of a removed sale.
    """
    shown = F.struct(*[c for c in DRILL_COLUMNS if c not in SALE_KEY])
    states = [df.select(*SALE_KEY, F.lit(now).alias("now"), "zip_code", shown.alias("shown")) for df, now in ((before, False), (after, True))]
    copies = states[0].unionByName(states[1])

    def state(value: str, now: bool) -> Column:
        return F.max(F.when(F.col("now") == now, F.struct(value))).alias("after" if now else "before")

    # Most sales of a changed month are as they were: they go before any view is looked at.
    moved = copies.groupBy(*SALE_KEY).agg(F.collect_list(F.struct("now", "zip_code", "shown")).alias("copies"))
    moved = moved.where((F.size("copies") == 1) | ~F.struct(F.col("copies")[0]["zip_code"], F.col("copies")[0]["shown"]).eqNullSafe(
        F.struct(F.get("copies", F.lit(1))["zip_code"], F.get("copies", F.lit(1))["shown"])))
    held = moved.select(*SALE_KEY, F.inline("copies")).join(view_selections(views).select("view_id", "zip_code"), "zip_code")
    rows = held.groupBy("view_id", *SALE_KEY).agg(state("shown", False), state("shown", True))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.col("before") != F.col("after"), "changed")
    rows = rows.withColumn("change", change).where("change is not null").withColumn("shown", F.coalesce("after", "before")["shown"])
    return rows.select("view_id", "change", "sale_date", "sale_price", *[c if c in SALE_KEY else F.col("shown")[c].alias(c) for c in DRILL_COLUMNS])
