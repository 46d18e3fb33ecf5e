"""Refresh the sales table through a date cursor that looks back some days.

A strict cursor fetches only sales dated after the latest one seen, so a sale published
late is lost. Here each landing source has a cursor, and a refresh takes the sales dated
after the cursor less a number of days; the merge makes taking a sale twice harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedstream.functions.parsing import parse_timestamp
from deedstream.operators.cleaning import clean_sales
from deedstream.plans.store import SalesStore
from deedstream.sources.tables import read_if_written

REFRESH_SCHEMA = "_batch_id bigint, source bigint, cursor timestamp_ntz, rows_taken bigint, rows_left_out bigint"


def batch_cursors(raw: DataFrame, earlier: DataFrame) -> DataFrame:
    """``_batch_id, source, since, cursor``: each batch's cursor before and after it.

    ``earlier`` has the refreshes already made. The cursor is the latest sale date of the
    source that isn't after the row's own landing, so a mistyped year can't block later
    sales. Rows that a refresh leaves out are older than its cursor and can't move it,
    so a running maximum over the batches gives every cursor at once.
    """
    date, landed = parse_timestamp(F.col("sale_date")), F.col("_landed_at").cast("timestamp_ntz")
    latest = F.max(F.when(F.coalesce(date <= landed, F.lit(True)), date)).alias("latest")
    batches = raw.groupBy("_batch_id").agg(latest).withColumn("source", F.col("_batch_id") % 100)
    known = earlier.groupBy("source").agg(F.max("cursor").alias("known"))
    in_order = Window.partitionBy("source").orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("known", F.max("latest").over(in_order)).alias("since")
    cursors = batches.join(known, "source", "left").select("_batch_id", "source", since, "latest")
    return cursors.select("_batch_id", "source", "since", F.greatest("since", "latest").alias("cursor"))


def refresh_with_lookback(spark: SparkSession, raw: DataFrame, root: str, lookback_days: int = 90) -> DataFrame:
    """Take what each new batch of ``raw`` holds after its cursor; return the sales table.

    ``<root>/refreshes`` keeps a row per batch (``REFRESH_SCHEMA``). It is written after
    the merge, so a stopped refresh is made again, and one made before is skipped.
    """
    log, store = f"{root}/refreshes", SalesStore(spark, f"{root}/store")
    earlier = read_if_written(spark, log, REFRESH_SCHEMA)
    pending = raw.join(earlier.select("_batch_id"), "_batch_id", "left_anti")
    if pending.isEmpty():
        return store.read()
    oldest = F.col("since") - F.make_dt_interval(F.lit(lookback_days))
    taken = F.col("since").isNull() | F.coalesce(parse_timestamp(F.col("sale_date")) > oldest, F.lit(False))
    rows = pending.join(batch_cursors(pending, earlier), "_batch_id").withColumn("taken", taken)
    store.merge(clean_sales(rows.where("taken")), batches=[])
    counts = [F.count_if("taken").alias("rows_taken"), F.count_if(~F.col("taken")).alias("rows_left_out")]
    rows.groupBy("_batch_id", "source", "cursor").agg(*counts).coalesce(1).write.mode("append").parquet(log)
    return store.read()
