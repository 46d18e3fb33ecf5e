"""A gate in front of the merge: runs that stopped sending a field are held back.

A source that drops a field would otherwise replace good copies of sales by poorer ones. A
held run stays landed and is noted in ``<root>/gate``, so it can be released later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstream.operators.cleaning import clean_sales
from deedstream.plans.store import SalesStore
from deedstream.schema import SOURCE_FIELDS
from deedstream.sources.tables import read_if_written

GATE_SCHEMA = "run_id bigint, status string, records bigint, missing_fields array<string>, sales_rows bigint"


def field_shares(rows: DataFrame, *by: str) -> DataFrame:
    """The share of rows that carry each source field: neither null nor blank."""
    def share(name: str):
        carried = F.coalesce(F.col(name).rlike(r"\S"), F.lit(False)) if name in rows.columns else F.lit(False)
        return F.avg(carried.cast("double")).alias(name)

    return rows.groupBy(*by).agg(F.count("*").alias("records"), *[share(f) for f in SOURCE_FIELDS])


def missing_fields(run, history) -> list[str]:
    """Fields that at least half of the history carries, and this run less than half as often."""
    return sorted(f for f in SOURCE_FIELDS if (history[f] or 0) >= 0.5 and run[f] < 0.5 * history[f])


def refresh_through_gate(spark: SparkSession, history: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Merge the sound runs of ``landed`` on top of ``history``, in order; hold the others.

    ``GATE_SCHEMA``, a row per run. Runs that were merged or held before are left as they are.
    """
    store, gate = SalesStore(spark, f"{root}/store"), f"{root}/gate"
    if not store.history():
        store.merge(clean_sales(history), [r[0] for r in history.select("_batch_id").distinct().collect()])
    usual, decided = field_shares(history).first(), {r.run_id for r in read_if_written(spark, gate, GATE_SCHEMA).collect()}
    runs = [r for r in field_shares(landed, "_batch_id").collect() if r["_batch_id"] not in decided]  # one row per run
    missing = {r["_batch_id"]: missing_fields(r, usual) for r in runs}
    if sound := [run_id for run_id, fields in missing.items() if not fields]:
        store.merge_batches(clean_sales(landed.where(F.col("_batch_id").isin(sound))), sound)
    # The table's size after a run is that after all of them, less what later runs inserted.
    commits = [c for c in store.history() if not missing.keys().isdisjoint(c.batches)]
    inserts = store.changed_rows(commits).where("_change = 'insert'").groupBy("_batch_id").count().collect()
    inserted, size, rows = {r["_batch_id"]: r["count"] for r in inserts}, store.read().count(), []
    for run in sorted(runs, key=lambda r: r["_batch_id"], reverse=True):
        run_id = run["_batch_id"]
        rows.append((run_id, "held" if missing[run_id] else "merged", run["records"], missing[run_id], size))
        size -= inserted.get(run_id, 0)
    if rows:
        spark.createDataFrame(rows, GATE_SCHEMA).coalesce(1).write.mode("append").parquet(gate)
    return read_if_written(spark, gate, GATE_SCHEMA)


def release_runs(spark: SparkSession, landed: DataFrame, runs: Iterable[int], root: str) -> list[int]:
    """Merge held runs after all; returns those merged now."""
    store, gate = SalesStore(spark, f"{root}/store"), read_if_written(spark, f"{root}/gate", GATE_SCHEMA)
    held = [r.run_id for r in gate.where((F.col("status") == "held") & F.col("run_id").isin(*runs)).collect()]
    return store.merge_batches(clean_sales(landed), held)
