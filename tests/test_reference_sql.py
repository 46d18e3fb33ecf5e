"""Every query that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from deedstream import jobs
from deedstream.sql import reference_sql

from .frames import assert_same_rows, duckdb_result, spark_result

REFERENCE = reference_sql()

# Queries that commit the landed batches one at a time take minutes even on small
# tables; they are compared on the small tables only.
BATCH_AT_A_TIME = {"upsert_sales_incremental", "sales_change_feed", "metrics_incremental_refresh", "concurrent_refresh"}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    actual = spark_result(getattr(jobs, name)(spark, small_dir))
    expected = duckdb_result(small_dir, REFERENCE[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(set(REFERENCE) - BATCH_AT_A_TIME))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    actual = spark_result(getattr(jobs, name)(spark, odd_dir))
    expected = duckdb_result(odd_dir, REFERENCE[name])
    assert_same_rows(actual, expected)
