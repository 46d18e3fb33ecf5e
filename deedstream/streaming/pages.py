"""Land ingest runs from a stream of raw page responses.

Pages arrive in request order. Each micro-batch's pages are appended to a table of
pages seen so far (deduplicated by page id when read, so a replayed micro-batch adds
nothing new), with what their bodies hold: whether a run is decided is told without
parsing its earlier pages again. A run is decided once its terminal empty page has arrived together with
every page before it, or once one of its pages failed; decided runs are then landed
exactly as the batch ingest lands them, and recorded in a table of decided runs so
that they are never landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstream.plans import ingest as ingest_plan
from deedstream.session import configure
from deedstream.sources.pages import classify_pages
from deedstream.sources.tables import read_if_written

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, page_offset bigint, page_limit int, "
    "requested_at timestamp, http_status int, body string"
)
# A page as it was seen: whether it can be used, and its number of records.
SEEN_SCHEMA = f"{PAGE_SCHEMA}, usable boolean, records int"
DECIDED_SCHEMA = "run_id bigint, outcome string"


def seen_pages(pages: DataFrame) -> DataFrame:
    """Pages with what their bodies hold, as ``SEEN_SCHEMA``."""
    return classify_pages(pages).select(*pages.columns, "usable", F.size("_recs").alias("records"))


def decided_runs(seen: DataFrame) -> DataFrame:
    """Runs whose outcome can no longer change: one row per run whose seen pages settle it."""
    per_run = seen.groupBy("run_id").agg(
        F.min(F.when(F.col("usable") & (F.col("records") == 0), F.col("page_offset"))).alias("_stop"),
        F.min(F.when(~F.col("usable"), F.col("page_offset"))).alias("_fail"),
        F.max("page_limit").alias("_limit"),
        F.count_distinct("page_offset").alias("_pages"),
    )
    # Pages up to the terminal empty one: offsets 0, limit, ..., stop.
    complete = F.col("_stop").isNotNull() & (
        F.col("_pages") >= (F.col("_stop") / F.col("_limit") + 1)
    )
    failed = F.col("_fail").isNotNull() & (F.col("_stop").isNull() | (F.col("_fail") <= F.col("_stop")))
    return per_run.where(complete | failed).select("run_id")


def stream_land_pages(spark: SparkSession, pages_dir: str, root: str,
                      pages_per_trigger: int = 4) -> DataFrame:
    """Land every decided run from a stream of page files; returns the landed rows."""
    configure(spark)
    seen_path, decided_path = f"{root}/pages_seen", f"{root}/runs_decided"
    landing, cursor = f"{root}/batches", f"{root}/cursor"

    def handle(pages: DataFrame, epoch_id: int) -> None:
        seen_pages(pages).write.mode("append").parquet(seen_path)
        done = read_if_written(spark, decided_path, DECIDED_SCHEMA).select("run_id")
        seen = read_if_written(spark, seen_path, SEEN_SCHEMA)
        open_pages = seen.drop("body").join(done, "run_id", "left_anti").dropDuplicates(["page_id"])
        ready_ids = sorted(r.run_id for r in decided_runs(open_pages).collect())
        if not ready_ids:
            return
        run_pages = seen.drop("usable", "records").where(F.col("run_id").isin(ready_ids)).dropDuplicates(["page_id"])
        outcomes = ingest_plan.run_outcomes(run_pages).cache()
        try:
            ingest_plan.land_runs(spark, run_pages, outcomes, landing, cursor)
            outcomes.select("run_id", "outcome").write.mode("append").parquet(decided_path)
        finally:
            outcomes.unpersist()

    query = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", pages_per_trigger)
        .parquet(pages_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest_plan.read_landed(spark, landing)
