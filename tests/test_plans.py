"""Physical plans: metric queries stay on the JVM, and filters reach the scan."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from deedstream import jobs
from deedstream.operators import analytics, cleaning
from deedstream.plans.store import SalesStore
from deedstream.session import shared_root

from .test_golden import COLS, ROWS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_plans_have_no_python_udf(spark, small_dir):
    for name in ("metrics_overall_monthly", "metrics_zip_monthly", "metrics_ppsf_zip_monthly"):
        text = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
    text = _plan(jobs._zip_price(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_metric_input_scan_reads_only_needed_columns(spark, small_dir):
    from deedstream.operators.metrics import PRICE

    df = jobs._metric_input(spark, small_dir, PRICE, ["zip_code"])
    text = _plan(df)
    assert "address" not in text and "neighborhood" not in text


def test_zip_and_month_filters_reach_the_stored_table_scan(spark):
    store = SalesStore(spark, f"{shared_root(spark)}/plan-test-{uuid.uuid4().hex[:8]}")
    store.merge(cleaning.clean_sales(spark.createDataFrame(ROWS, COLS)), batches=[])
    q = store.read_stored().where(
        (F.col("zip_code") == "10027") & (F.col("sale_month") == F.lit("2025-05-01").cast("date"))
    )
    text = _plan(q)
    assert "EqualTo(zip_code,10027)" in text.split("PushedFilters")[1]
    assert "PartitionFilters: [isnotnull(sale_month" in text
    assert sorted(r.address for r in q.collect()) == ["D", "M"]


def test_counting_a_views_transactions_reads_no_other_sales_column(spark, small_dir):
    text = _plan(jobs.view_transaction_counts(spark, small_dir))
    assert "zip_code" in text
    assert "address" not in text and "neighborhood" not in text


def test_year_over_year_change_computes_the_monthly_table_once(spark):
    # Made-up medians: a gap in the series, and a ZIP without the year before.
    monthly = spark.createDataFrame(
        [("10027", "2024-01-01", 100.0), ("10027", "2024-03-01", 300.0), ("10027", "2025-01-01", 150.0),
         ("10027", "2025-02-01", 200.0), ("11201", "2025-01-01", 400.0)],
        "zip_code string, month string, median_price double",
    ).withColumn("month", F.col("month").cast("timestamp_ntz"))
    change = analytics.zip_yoy_change(monthly)
    assert "Join" not in _plan(change)
    known = change.where("prior_median is not null").collect()
    assert change.count() == 5
    assert [(r.zip_code, r.month.year, r.month.month, r.prior_median, r.yoy_change) for r in known] == [("10027", 2025, 1, 100.0, 0.5)]
