"""Edge cases of the lenient parsers and of cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedstream.functions.parsing import parse_numeric, parse_timestamp
from deedstream.operators import cleaning, dedupe


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("2025-01-31T23:30:00-05:00", dt.datetime(2025, 2, 1, 4, 30)),
    ("2025-01-31", dt.datetime(2025, 1, 31)),
    (" 2025-03-01T00:00:00.000 ", dt.datetime(2025, 3, 1)),
    ("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10)),
    ("2025-03-01T00:00:00Z", dt.datetime(2025, 3, 1)),
    ("2024-01-31T22:00-05", dt.datetime(2024, 2, 1, 3)),
    ("2024-01-31T22:00:00.5+0530", dt.datetime(2024, 1, 31, 16, 30, 0, 500_000)),
    ("2024-01-01Z", dt.datetime(2024, 1, 1)),
    ("2024-01-01-05:00", dt.datetime(2024, 1, 1, 5)),
    ("2204-05-01T00:00:00.000", dt.datetime(2204, 5, 1)),
    ("2025-02-30", None),
    ("2025-01-01T99:00:00", None),
    ("10/31/2025", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert _one(spark, parse_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("650000", 650000.0), (" 7 ", 7.0), ("0.65e6", 650000.0), ("650000.00", 650000.0),
    ("-5", -5.0), ("0", 0.0), ("1,200", None), ("$5", None), ("NaN", None), ("12d", None),
    ("n/a", None), ("", None), ("-", None), ("inf", None), ("0x1p3", None), (None, None),
])
def test_parse_numeric(spark, text, expected):
    assert _one(spark, parse_numeric, text) == expected


def test_rejected_and_clean_partition_the_input(spark):
    # Made-up rows covering each rejection reason.
    rows = [(1, 0, "2025-01-01", "100"), (1, 1, "bad", "100"), (1, 2, "2025-01-01", "$5"),
            (1, 3, "2025-01-01", "-5"), (1, 4, None, None), (1, 5, "2025-01-01", "0")]
    raw = spark.createDataFrame(rows, "_batch_id bigint, _row_pos bigint, sale_date string, sale_price string")
    rej = {r._row_pos: r.reason for r in cleaning.rejected_rows(raw).collect()}
    assert rej == {1: "bad_date", 2: "bad_price", 3: "nonpositive_price", 4: "bad_date", 5: "nonpositive_price"}
    assert cleaning.clean_sales(raw).count() + len(rej) == raw.count()


def test_missing_required_column_is_an_error(spark):
    raw = spark.createDataFrame([(1, 0, "2025-01-01")], "_batch_id bigint, _row_pos bigint, sale_date string")
    with pytest.raises(ValueError):
        cleaning.clean_sales(raw)


def test_equal_parsed_prices_are_one_sale(spark):
    rows = [(1, 0, "1", "1", "2025-01-01", "1000", "1"), (1, 1, "1", "1", "2025-01-01", "1e3", "2")]
    raw = spark.createDataFrame(rows, "_batch_id bigint, _row_pos bigint, block string, lot string, "
                                      "sale_date string, sale_price string, borough string")
    out = dedupe.keep_latest(cleaning.clean_sales(raw)).collect()
    assert len(out) == 1 and out[0].borough == "2"


def test_dedupe_without_block_and_lot_uses_date_and_price(spark):
    rows = [(1, 0, "2025-01-01", "10"), (2, 0, "2025-01-01", "10"), (2, 1, "2025-01-02", "10")]
    raw = spark.createDataFrame(rows, "_batch_id bigint, _row_pos bigint, sale_date string, sale_price string")
    out = dedupe.keep_latest(cleaning.clean_sales(raw))
    assert out.count() == 2
