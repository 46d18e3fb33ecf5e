"""Monthly sales metrics: counts, exact medians and rolling medians per group.

Every metric table is one function of (value, group columns, windows):

* ``price`` tables take every stored sale and its sale_price;
* ``ppsf`` tables take the sales whose gross area parses to a positive number and
  the unrounded ratio sale_price / area (a median of ratios).

A table has one row per (group, month) with at least one sale; a null group value
is left out, other values are compared exactly. Rolling medians are medians of the
monthly medians over the current row and the w-1 rows before it, counted in rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstream.functions.parsing import month_start, parse_numeric, price_per_sqft
from deedstream.operators.median import (
    grouped_approx_quantiles,
    grouped_median,
    rolling_median,
)
from deedstream.schema import ROLLING_WINDOWS


@dataclass(frozen=True)
class Measure:
    """What a metric table aggregates and how its columns are named."""

    value: str
    count_name: str
    median_name: str


PRICE = Measure("sale_price", "sales_count", "median_price")
PPSF = Measure("ppsf", "ppsf_sales_count", "median_ppsf")


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``month``: midnight on the first day of the sale's month."""
    return sales.withColumn("month", month_start(F.col("sale_date")))


def with_ppsf(sales: DataFrame, grouped_numbers: bool = False) -> DataFrame:
    """Add the parsed gross ``area`` and the unrounded ``ppsf``, null without a positive area."""
    area = parse_numeric(F.col("gross_sqft"), grouped_numbers)
    ppsf = F.when(F.col("area") > 0, price_per_sqft(F.col("sale_price"), F.col("area")))
    return sales.withColumn("area", area).withColumn("ppsf", ppsf)


def ppsf_rows(sales: DataFrame, grouped_numbers: bool = False) -> DataFrame:
    """Sales with a positive parsed gross area, with ``area`` and unrounded ``ppsf``."""
    return with_ppsf(sales, grouped_numbers).where(F.col("area") > 0)


def measure_rows(sales: DataFrame, measure: Measure, grouped_numbers: bool = False) -> DataFrame:
    """The rows a measure aggregates, with ``month``."""
    rows = ppsf_rows(sales, grouped_numbers) if measure is PPSF else sales
    return with_month(rows)


def rolling_name(measure: Measure, w: int) -> str:
    return f"{measure.median_name}_rolling_{w}m"


def add_rolling(monthly: DataFrame, measure: Measure, groups: list[str],
                windows=ROLLING_WINDOWS) -> DataFrame:
    return rolling_median(
        monthly, groups, "month", measure.median_name, windows,
        lambda w: rolling_name(measure, w),
    )


def monthly_table(sales: DataFrame, measure: Measure = PRICE, groups=(),
                  windows=ROLLING_WINDOWS, grouped_numbers: bool = False) -> DataFrame:
    """Exact monthly metric table of ``measure`` per ``groups`` (empty: overall).

    ``grouped_numbers`` accepts areas with thousands separators.
    """
    groups = list(groups)
    rows = measure_rows(sales, measure, grouped_numbers)
    for g in groups:
        rows = rows.where(F.col(g).isNotNull())
    monthly = grouped_median(
        rows, [*groups, "month"], measure.value, measure.count_name, measure.median_name
    )
    return add_rolling(monthly, measure, groups, windows)


def approx_monthly_table(sales: DataFrame, measure: Measure = PRICE, groups=(),
                         windows=ROLLING_WINDOWS) -> DataFrame:
    """As ``monthly_table`` but with bounded-rank-error monthly medians (exact counts);
    rolling columns are exact medians of those monthly values."""
    groups = list(groups)
    rows = measure_rows(sales, measure)
    for g in groups:
        rows = rows.where(F.col(g).isNotNull())
    monthly = grouped_approx_quantiles(
        rows, [*groups, "month"], measure.value, 0.5, measure.count_name, measure.median_name
    ).withColumn(measure.count_name, F.col(measure.count_name).cast("bigint"))
    return add_rolling(monthly, measure, groups, windows)


# The four metric tables of the dashboard: name -> (measure, group columns).
METRIC_TABLES = {
    "metrics_overall_monthly": (PRICE, ()),
    "metrics_zip_monthly": (PRICE, ("zip_code",)),
    "metrics_ppsf_monthly": (PPSF, ()),
    "metrics_ppsf_zip_monthly": (PPSF, ("zip_code",)),
}


def applicable_tables(columns) -> list[str]:
    """Metric tables the sales columns allow: ZIP tables need zip_code, PPSF tables
    need gross_sqft. A column counts as present even when all its values are null."""
    have = set(columns)
    out = []
    for name, (measure, groups) in METRIC_TABLES.items():
        needs = set(groups) | ({"gross_sqft"} if measure is PPSF else set())
        if needs <= have:
            out.append(name)
    return out


def metric_table(sales: DataFrame, name: str) -> DataFrame:
    measure, groups = METRIC_TABLES[name]
    return monthly_table(sales, measure, groups)


def forecast_inputs(zip_monthly: DataFrame) -> DataFrame:
    """Per ZIP and month, the 12-row rolling median price and the sales behind it: a
    smooth series with its weight, for seasonal trend models."""
    year = Window.partitionBy("zip_code").orderBy("month").rowsBetween(-11, Window.currentRow)
    held = F.sum("sales_count").over(year).alias("sales_count_rolling_12m")
    return zip_monthly.select("zip_code", "month", "sales_count", "median_price_rolling_12m", held)


def calendar_rolling(zip_monthly: DataFrame, windows=ROLLING_WINDOWS) -> DataFrame:
    """Per-ZIP medians of monthly medians over the w calendar months ending at each
    row's month (months without sales contribute nothing)."""
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    base = zip_monthly.select("zip_code", "month", "sales_count", "median_price").withColumn("_m", idx)
    out = base
    for w in windows:
        frame = Window.partitionBy("zip_code").orderBy("_m").rangeBetween(1 - w, 0)
        out = out.withColumn(
            f"median_price_cal_{w}m", F.percentile(F.col("median_price"), F.lit(0.5)).over(frame)
        )
    return out.drop("_m")
