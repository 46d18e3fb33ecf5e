"""Deciding, landing and reading back paged API runs."""

from __future__ import annotations

import json
import uuid

import pytest
from deedstream.session import shared_root
from deedstream.sources import pages as page_source

PAGE_COLS = ("page_id bigint, run_id bigint, page_offset bigint, page_limit int, "
             "requested_at timestamp, http_status int, body string")


def _root(spark):
    return f"{shared_root(spark)}/ingest-test-{uuid.uuid4().hex[:8]}"


def _page(pid, run, offset, body, status=200):
    import datetime as dt

    return (pid, run, offset, 2, dt.datetime(2025, 1, 1, 0, 0, pid), status, body)


def _records(*dates):
    # Made-up records; one omits a key, one sends an unquoted number.
    recs = [{"sale_date": d, "sale_price": "5", "address": 'A "B", C'} for d in dates]
    if recs:
        recs[0]["total_units"] = 3
    return json.dumps(recs)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        _page(1, 100, 0, _records("2025-01-01", "2025-02-01")), _page(2, 100, 2, _records("2025-03-01")),
        _page(3, 100, 4, "[]"),
        _page(4, 200, 0, _records("2025-04-01", "2025-05-01")), _page(5, 200, 2, '{"error": true}', 500),
        _page(6, 300, 0, _records("2025-06-01", "")), _page(7, 300, 2, '[{"sale_date": "2025-0'),
        _page(8, 400, 0, "[]"),
        _page(9, 500, 0, _records("2025-07-01", "N/A")), _page(10, 500, 2, "[]"),
    ]
    return spark.createDataFrame(rows, PAGE_COLS)


def test_bad_pages(pages):
    assert {(r.page_id, r.reason) for r in page_source.bad_pages(pages).collect()} == {(5, "status"), (7, "malformed")}


@pytest.mark.parametrize("body, usable", [
    ('[{"a":"1"}]\n', True), (" \n[ ]\r\n", True), ('[{"a":"1"}] x]', False), ('[{"a":"1"}]]', False), ('[{"a":"1"}]}]', False),
    ('[{"a":"1"}],"b":[2]', False), ("[1]", False), ('{"a":[]}', False), ("", False), (None, False), ('[{"a":', False),
])
def test_only_complete_arrays_of_objects_are_usable(spark, body, usable):
    page = spark.createDataFrame([_page(1, 1, 0, body)], PAGE_COLS)
    assert page_source.classify_pages(page).first()["usable"] == usable
