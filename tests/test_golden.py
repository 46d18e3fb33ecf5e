"""Hand-worked fixture: two small batches with repeats, bad values and gaps.

The rows are made up for the test. Expected values were worked by hand from the rules:
keep-latest per (block, lot, sale_date, sale_price), exact medians, rolling medians
of monthly medians over row frames.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedstream.operators import cleaning, dedupe, explore, metrics
from deedstream.operators.metrics import PPSF, PRICE
from deedstream.plans.store import conform

COLS = "_batch_id bigint, _row_pos bigint, block string, lot string, sale_date string, " \
       "sale_price string, zip_code string, gross_square_feet string, address string"


def _d(day):
    return None if day is None else f"{day}T00:00:00.000"


ROWS = [
    (1, 0, "1", "1", _d("2025-01-05"), "100000", "10027", "1000", "A"),
    (1, 1, "1", "2", _d("2025-01-20"), "300000", "10027", "1,200", "B"),
    (1, 2, "1", "3", _d("2025-02-10"), "500000", "10027", "0", "C"),
    (1, 3, "1", "4", _d("2025-05-01"), "900000", "10027", "900", "D"),
    (1, 4, "2", "1", _d("2025-01-31"), "400000", "11201", "800", "E"),
    (1, 5, "3", "1", _d("2025-02-14"), "700000", None, "700", "F"),
    (1, 6, "4", "1", _d("2025-02-15"), "0", "11201", "500", "G"),
    (1, 7, "4", "2", None, "250000", "11201", "500", "H"),
    (1, 8, "4", "3", _d("2025-03-01"), "n/a", "11201", "500", "I"),
    (1, 9, None, None, _d("2025-02-20"), "600000", "11201", None, "J"),
    (1, 10, None, None, _d("2025-02-20"), "600000", "11201", None, "K"),
    (2, 0, "1", "1", _d("2025-01-05"), "100000", "10027", "500", "A2"),
    (2, 1, "1", "5", _d("2025-06-30"), "100000", "10027", "400", "L"),
    (2, 2, "1", "6", _d("2025-05-01"), "700000", "10027", None, "M"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, COLS)


@pytest.fixture(scope="module")
def sales(raw):
    return conform(dedupe.keep_latest(cleaning.clean_sales(raw)))


def m(month):
    return dt.datetime(2025, month, 1)


def test_counts(raw, sales):
    assert raw.count() == 14
    assert cleaning.clean_sales(raw).count() == 11
    assert sorted(r.address for r in sales.collect()) == sorted(["A2", "B", "C", "D", "E", "F", "K", "L", "M"])


def _table(sales, measure, groups):
    t = metrics.monthly_table(sales, measure, groups)
    cols = [*groups, "month", measure.count_name, measure.median_name,
            *[metrics.rolling_name(measure, w) for w in (3, 6, 12)]]
    return sorted(tuple(r) for r in t.select(*cols).collect())


def test_overall_price(sales):
    assert _table(sales, PRICE, []) == [
        (m(1), 3, 300000.0, 300000.0, 300000.0, 300000.0),
        (m(2), 3, 600000.0, 450000.0, 450000.0, 450000.0),
        (m(5), 2, 800000.0, 600000.0, 600000.0, 600000.0),
        (m(6), 1, 100000.0, 600000.0, 450000.0, 450000.0),
    ]


def test_zip_price(sales):
    assert _table(sales, PRICE, ["zip_code"]) == [
        ("10027", m(1), 2, 200000.0, 200000.0, 200000.0, 200000.0),
        ("10027", m(2), 1, 500000.0, 350000.0, 350000.0, 350000.0),
        ("10027", m(5), 2, 800000.0, 500000.0, 500000.0, 500000.0),
        ("10027", m(6), 1, 100000.0, 500000.0, 350000.0, 350000.0),
        ("11201", m(1), 1, 400000.0, 400000.0, 400000.0, 400000.0),
        ("11201", m(2), 1, 600000.0, 500000.0, 500000.0, 500000.0),
    ]


def test_overall_ppsf(sales):
    assert _table(sales, PPSF, []) == [
        (m(1), 2, 350.0, 350.0, 350.0, 350.0),
        (m(2), 1, 1000.0, 675.0, 675.0, 675.0),
        (m(5), 1, 1000.0, 1000.0, 1000.0, 1000.0),
        (m(6), 1, 250.0, 1000.0, 675.0, 675.0),
    ]


def test_zip_ppsf(sales):
    assert _table(sales, PPSF, ["zip_code"]) == [
        ("10027", m(1), 1, 200.0, 200.0, 200.0, 200.0),
        ("10027", m(5), 1, 1000.0, 600.0, 600.0, 600.0),
        ("10027", m(6), 1, 250.0, 250.0, 250.0, 250.0),
        ("11201", m(1), 1, 500.0, 500.0, 500.0, 500.0),
    ]


def test_zip_list_and_default(spark, sales):
    zips = explore.distinct_zips(metrics.monthly_table(sales, PRICE, ["zip_code"]))
    assert [r.zip_code for r in zips.collect()] == ["10027", "11201"]
    assert explore.default_zip(zips).collect()[0].zip_code == "10027"
    assert explore.default_zip(zips.where("zip_code <> '10027'")).collect()[0].zip_code == "11201"
    assert explore.default_zip(zips.where("false")).count() == 0


def test_drill_down_order(spark, sales):
    views = spark.createDataFrame([(1, ["10027", "10027", None], "median_price", None)],
                                  "view_id bigint, zips array<string>, metric string, rolling_window int")
    rows = explore.transactions(views, sales).collect()
    assert [r.address for r in rows] == ["L", "D", "M", "C", "B", "A2"]
    empty = spark.createDataFrame([(2, [], "median_price", 3)],
                                  "view_id bigint, zips array<string>, metric string, rolling_window int")
    assert explore.transactions(empty, sales).count() == 0


def test_strict_cursor_misses_rows_on_the_cursor(raw):
    clean = cleaning.clean_sales(raw)
    first = clean.where("_batch_id = 1")
    cursor = first.agg(F.max("sale_date")).first()[0]
    assert cursor == dt.datetime(2025, 5, 1)
    second = clean.where("_batch_id = 2").where(F.col("sale_date") > F.lit(cursor))
    assert [r.address for r in second.collect()] == ["L"]
    merged = dedupe.keep_latest(first.unionByName(second))
    addresses = sorted(r.address for r in merged.collect())
    assert len(addresses) == 8 and "A" in addresses and "M" not in addresses
