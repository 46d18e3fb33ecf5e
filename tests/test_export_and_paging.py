"""CSV export dialect and newest-first paging."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

from deedstream.operators import cleaning, dedupe, explore
from deedstream.plans.store import conform

from .test_golden import COLS, ROWS

VIEW_COLS = "view_id bigint, zips array<string>, metric string, rolling_window int"


def test_pages_cover_the_table_once(spark):
    sales = conform(dedupe.keep_latest(cleaning.clean_sales(spark.createDataFrame(ROWS, COLS))))
    whole = explore.page(sales, 0, 100).orderBy("row_number").collect()
    assert [r.row_number for r in whole] == list(range(1, 10))
    assert whole[0].sale_date == dt.datetime(2025, 6, 30)
    parts = [explore.page(sales, off, 4).collect() for off in (0, 4, 8, 12)]
    assert [len(p) for p in parts] == [4, 4, 1, 0]
    got = sorted((r.row_number, r.address) for p in parts for r in p)
    assert got == sorted((r.row_number, r.address) for r in whole)
    # The first page's months leave older sales out of the sort.
    first = explore.page(sales, 0, 1)
    assert [r.address for r in first.collect()] == [whole[0].address]
