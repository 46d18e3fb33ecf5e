"""The paged REST source, replaying recorded responses offline."""

from __future__ import annotations

import io
import urllib.error
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import GreaterThan, IsNotNull

from deedstream.session import shared_root
from deedstream.sources import pages as page_source
from deedstream.sources import rest
from deedstream.sources.tables import read_feed_pages


def test_cursor_filter_is_pushed_and_rechecked():
    reader = rest.PagedRestReader({"transport": "recorded", "path": "unused", "run_id": "1"})
    gt, nn = GreaterThan(("sale_date",), "2024-06-30T00:00:00.000"), IsNotNull(("zip_code",))
    assert list(reader.pushFilters([gt, nn])) == [gt, nn]
    assert reader.where == "sale_date > '2024-06-30T00:00:00.000'"


def test_failed_requests_are_sent_again(monkeypatch):
    """Made-up answers in place of a server: an error, a cut-off body, then the records."""
    pauses, answers = [], [urllib.error.HTTPError("u", 503, "busy", {}, None), io.BytesIO(b'[{"a"'), io.BytesIO(b'[{"a": 1}]')]

    def answer(request, timeout):
        if isinstance(found := answers.pop(0), Exception):
            raise found
        return found

    monkeypatch.setattr(rest.urllib.request, "urlopen", answer)
    monkeypatch.setattr(rest.time, "sleep", pauses.append)
    transport = rest.HttpTransport("https://example.org/records", None, 5)
    assert transport.page(None, "sale_date", 10, 0) == [{"a": 1}]
    assert pauses == list(rest.RETRY_SECONDS[:2])
    answers.append(urllib.error.HTTPError("u", 400, "bad filter", {}, None))
    with pytest.raises(urllib.error.HTTPError):
        transport.count("?")


def test_known_record_count_plans_pages_without_reading_them():
    reader = rest.PagedRestReader(
        {"transport": "recorded", "path": "/no/such/table", "run_id": "1", "page_size": "1000", "records": "2500"})
    assert [p.offset for p in reader.partitions()] == [0, 1000, 2000]


@pytest.mark.parametrize("cursor", [None, "2024-01-01T00:00:00.000"])
def test_recorded_scan_equals_parsed_pages(spark, small_dir, cursor):
    rest.register(spark)
    df = (spark.read.format(rest.FORMAT_NAME).option("transport", "recorded")
          .option("path", f"{small_dir}/feed_pages.parquet").option("run_id", "4100")
          .option("page_size", "1000").load())
    expected = page_source.page_records(read_feed_pages(spark, small_dir)).where("run_id = 4100").drop(
        "page_id", "run_id")
    if cursor:
        df = df.where(F.col("sale_date") > F.lit(cursor))
        expected = expected.where(F.col("sale_date") > F.lit(cursor))
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert len(got) > 0


def test_replaying_a_page_reads_only_that_page(spark):
    # Made-up responses: the second page's file is spoilt after it was recorded.
    path = f"{shared_root(spark)}/recorded-{uuid.uuid4().hex[:8]}"
    pages = spark.createDataFrame(
        [(1, 0, 200, '[{"lot": "1"}]'), (1, 1000, 200, '[{"lot": "2"}]'), (2, 0, 200, '[{"lot": "3"}]')],
        "run_id bigint, page_offset bigint, http_status int, body string")
    rest.record_pages(pages, path)
    replay = rest.RecordedTransport(path, 1, by_page=True)
    assert replay.count(None) == 2
    for file in Path(path.removeprefix("file:"), "run=1", "offset=1000").glob("*.parquet"):
        file.write_bytes(b"spoilt")
    assert replay.page(None, None, 1000, 0) == [{"lot": "1"}]
    assert replay.page(None, None, 1000, 2000) == []


def test_failed_run_is_an_error(spark, small_dir):
    rest.register(spark)
    df = (spark.read.format(rest.FORMAT_NAME).option("transport", "recorded")
          .option("path", f"{small_dir}/feed_pages.parquet").option("run_id", "4200")
          .option("page_size", "1000").load())
    with pytest.raises(Exception):
        df.count()
