"""Runs that stopped sending a field are held, kept, and merged once released."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from deedstream.operators import cleaning, dedupe
from deedstream.plans.gate import refresh_through_gate, release_runs
from deedstream.plans.store import SALES_COLUMNS, SalesStore, conform
from deedstream.session import shared_root

from .test_golden import COLS, ROWS


def _rows(df):
    return sorted(map(str, df.select(*SALES_COLUMNS).collect()))


def test_a_run_without_a_usual_field_waits_for_its_release(spark):
    history = spark.createDataFrame(ROWS, COLS).withColumn("sale_date", F.coalesce("sale_date", F.lit("2025-01-01")))
    again = history.where("_batch_id = 1")
    landed = again.withColumn("_batch_id", F.lit(11).cast("bigint")).unionByName(
        again.withColumn("_batch_id", F.lit(12).cast("bigint")).withColumn("address", F.lit(" \t")))
    root = f"{shared_root(spark)}/gate-{uuid.uuid4().hex[:8]}"
    gate = {r.run_id: r for r in refresh_through_gate(spark, history, landed, root).collect()}
    assert [(r.status, r.missing_fields) for r in (gate[11], gate[12])] == [("merged", []), ("held", ["address"])]
    assert gate[11].sales_rows == gate[12].sales_rows == SalesStore(spark, f"{root}/store").read().count()
    assert refresh_through_gate(spark, history, landed, root).count() == 2  # decided before
    assert release_runs(spark, landed, [11, 12], root) == [12]
    expected = conform(dedupe.keep_latest(cleaning.clean_sales(history.unionByName(landed))))
    assert _rows(SalesStore(spark, f"{root}/store").read()) == _rows(expected)


def test_each_run_reports_the_size_that_it_leaves(spark):
    history = spark.createDataFrame(ROWS, COLS).withColumn("sale_date", F.coalesce("sale_date", F.lit("2025-01-01")))
    # Made-up runs: the usual records again, as sales of other lots.
    runs = [history.where("_batch_id = 1").withColumns({"_batch_id": F.lit(n).cast("bigint"), "lot": F.lit(f"new {n}")}) for n in (11, 12)]
    root = f"{shared_root(spark)}/gate-{uuid.uuid4().hex[:8]}"
    gate = refresh_through_gate(spark, history, runs[1].unionByName(runs[0]), root).collect()
    store = SalesStore(spark, f"{root}/store")
    assert {r.run_id: r.sales_rows for r in gate} == {11: store.read(as_of=2).count(), 12: store.read().count()}
    assert len({r.sales_rows for r in gate}) == 2
