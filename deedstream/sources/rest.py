"""Paged REST scan as a Spark Python data source.

The open-data endpoint serves records by ``$where``, ``$order``, ``$limit`` and
``$offset``. The driver asks the server for the record count, plans one input
partition per page, and executors fetch their pages in parallel, so the extract is
no longer one serial download loop. A filter ``sale_date > '<cursor>'`` is pushed to
the server as ``$where``; Spark still re-checks it. Pages are requested in a stable
order so that they are disjoint and complete. A count beyond the page cap is an error
instead of a silent truncation.

Transports:

* ``http`` (default): HTTPS requests with an optional app token header;
* ``recorded``: replays recorded responses from a Parquet table of pages
  (``run_id``, ``page_offset``, ``http_status``, ``body``), for offline runs. With the
  option ``records``, the run's record count, only executors read the bodies. With
  ``by_page``, the path is one that ``record_pages`` wrote, where each page is found alone.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, GreaterThan, InputPartition

from deedstream.schema import SOURCE_FIELDS

FORMAT_NAME = "deedstream_paged_rest"
SCHEMA = "_row_pos bigint, " + ", ".join(f"{f} string" for f in SOURCE_FIELDS)

DEFAULT_PAGE_SIZE = 50_000
DEFAULT_MAX_OFFSET = 500_000
DEFAULT_TIMEOUT = 60
# Pauses before a failed request is sent again. Requests that the server refuses aren't.
RETRY_SECONDS = (1, 4, 16)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


class HttpTransport:
    def __init__(self, url: str, token: str | None, timeout: float):
        self.url, self.token, self.timeout = url, token, timeout

    def _get(self, params: dict):
        q = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        req = urllib.request.Request(f"{self.url}?{q}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        for wait in (*RETRY_SECONDS, None):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return json.loads(resp.read().decode("utf-8"))
            except (OSError, ValueError) as error:  # no answer, or one that was cut off
                refused = isinstance(error, urllib.error.HTTPError) and error.code < 500 and error.code not in (408, 429)
                if wait is None or refused:
                    raise
                time.sleep(wait)

    def count(self, where):
        rows = self._get({"$select": "count(*)", "$where": where})
        return int(next(iter(rows[0].values()))) if rows else 0

    def page(self, where, order, limit, offset):
        return self._get({"$where": where, "$order": order, "$limit": limit, "$offset": offset})


class RecordedTransport:
    """Replays one run's recorded page responses; failed responses raise."""

    def __init__(self, path: str, run_id: int, records: int | None = None, by_page: bool = False):
        self.path, self.run_id, self.records, self.by_page = path, run_id, records, by_page

    def _pages(self, offset=None):
        import pyarrow.dataset as ds

        flt = ds.field("run_id") == self.run_id
        if offset is not None:
            flt = flt & (ds.field("page_offset") == offset)
        path = self.path.removeprefix("file:")
        if self.by_page:
            path += f"/run={self.run_id}" + ("" if offset is None else f"/offset={offset}")
        try:
            pages = ds.dataset(path, format="parquet")
        except FileNotFoundError:
            if self.by_page:  # a page that was never recorded
                return []
            raise
        t = pages.to_table(columns=["page_offset", "http_status", "body"], filter=flt)
        return sorted(zip(*[t.column(c).to_pylist() for c in ("page_offset", "http_status", "body")]))

    def count(self, where):
        if self.records is not None:
            return self.records
        total = 0
        for _, status, body in self._pages():
            if status != 200:
                raise RuntimeError(f"recorded page failed with status {status}")
            recs = json.loads(body)
            if not recs:
                break
            total += len(recs)
        return total

    def page(self, where, order, limit, offset):
        pages = self._pages(offset)
        if not pages:
            return []
        _, status, body = pages[0]
        if status != 200:
            raise RuntimeError(f"recorded page at offset {offset} failed with status {status}")
        return json.loads(body)


class PagePartition(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.where = None
        self.cursor_field = self.options.get("cursor_field", "sale_date")

    def _transport(self):
        o = self.options
        if o.get("transport", "http") == "recorded":
            return RecordedTransport(o["path"], int(o["run_id"]), int(o["records"]) if "records" in o else None,
                                     o.get("by_page", "false") == "true")
        return HttpTransport(o["url"], o.get("app_token"), float(o.get("timeout", DEFAULT_TIMEOUT)))

    def pushFilters(self, filters):
        for f in filters:
            if (isinstance(f, GreaterThan) and f.attribute == (self.cursor_field,)
                    and isinstance(f.value, str) and "'" not in f.value):
                self.where = f"{self.cursor_field} > '{f.value}'"
            # Every filter is also returned, so Spark re-checks it after the scan.
            yield f

    def partitions(self):
        size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        cap = int(self.options.get("max_offset", DEFAULT_MAX_OFFSET))
        total = self._transport().count(self.where)
        if total > cap + size:
            raise RuntimeError(f"{total} records exceed the page cap (offset {cap}); refusing to truncate")
        return [PagePartition(off) for off in range(0, total, size)] or [PagePartition(0)]

    def read(self, partition):
        size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        order = self.options.get("order", ":id")
        records = self._transport().page(self.where, order, size, partition.offset)
        for i, rec in enumerate(records):
            yield (partition.offset + i, *[_text(rec.get(f)) for f in SOURCE_FIELDS])


class PagedRestSource(DataSource):
    """``spark.read.format('deedstream_paged_rest')`` over a paged open-data endpoint."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedRestReader(self.options)


def record_pages(pages, path: str) -> None:
    """Write recorded responses with a folder for each page, so that replaying a page
    reads that page only and not the whole table."""
    kept = pages.select("run_id", "page_offset", "http_status", "body", pages.run_id.alias("run"), pages.page_offset.alias("offset"))
    kept.repartition("run", "offset").write.partitionBy("run", "offset").parquet(path)


def register(spark) -> None:
    """Register the data source and enable Python filter pushdown for it.

    The source's classes are shipped to the Python workers by value, so executors do
    not need this package installed to run the scan.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedRestSource)
