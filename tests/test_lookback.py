"""A cursor that looks back: late sales, mistyped years, reruns and its own log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from deedstream.plans.lookback import refresh_with_lookback
from deedstream.session import shared_root

COLS = "_batch_id bigint, _row_pos bigint, _landed_at timestamp, block string, lot string, sale_date string, sale_price string"
LANDED = dt.datetime(2025, 7, 1)
# Made-up sales. The second batch of source 1 holds one sale that is 31 days late.
ROWS = [
    (101, 0, LANDED, "1", "1", "2025-06-01", "5"),
    (101, 1, LANDED, "1", "2", "2095-06-01", "5"),
    (102, 0, LANDED, "2", "1", "2020-01-01", "5"),
    (201, 0, LANDED, "1", "3", "2025-05-01", "5"),
    (201, 1, LANDED, "1", "4", "2025-06-02", "0"),
    (201, 2, LANDED, "1", "5", None, "5"),
    (301, 0, LANDED, "1", "6", "2025-06-02", "5"),
]


def _lots(table):
    return sorted(r.block + r.lot for r in table.collect())


def test_lookback_takes_late_sales(spark):
    raw, root = spark.createDataFrame(ROWS, COLS), f"{shared_root(spark)}/lookback-{uuid.uuid4().hex[:8]}"
    assert _lots(refresh_with_lookback(spark, raw, f"{root}/strict", 0)) == ["11", "12", "21"]
    assert _lots(refresh_with_lookback(spark, raw, f"{root}/month", 31)) == ["11", "12", "16", "21"]
    whole = refresh_with_lookback(spark, raw, f"{root}/whole", 32)
    assert _lots(whole) == ["11", "12", "13", "16", "21"]
    log = spark.read.parquet(f"{root}/strict/refreshes").orderBy("_batch_id").collect()
    assert [(r._batch_id, r.cursor.day, r.rows_taken, r.rows_left_out) for r in log] == [
        (101, 1, 2, 0), (102, 1, 1, 0), (201, 2, 1, 2), (301, 2, 0, 1)]


def test_refreshes_continue_from_the_log(spark):
    raw, root = spark.createDataFrame(ROWS, COLS), f"{shared_root(spark)}/lookback-{uuid.uuid4().hex[:8]}"
    refresh_with_lookback(spark, raw.where(F.col("_batch_id") < 201), root, 0)
    first = _lots(refresh_with_lookback(spark, raw, root, 0))
    assert first == _lots(refresh_with_lookback(spark, raw, root, 0)) == ["11", "12", "21"]
    assert spark.read.parquet(f"{root}/refreshes").count() == 4
