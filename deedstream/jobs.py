"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``sale_feed``, ``feed_pages``, ``zip_views`` as Parquet) and returns a DataFrame.

Jobs that must persist something (the sales table, metric tables, landed batches,
exports) write below a fresh folder in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back from storage.
"""

from __future__ import annotations

import logging
import warnings
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstream.functions.parsing import month_start
from deedstream.operators import analytics, audits, cleaning, dedupe, explore, metrics, valuation
from deedstream.operators.metrics import PPSF, PRICE
from deedstream.plans import ingest as ingest_plan
from deedstream.plans.gate import refresh_through_gate
from deedstream.plans.lookback import refresh_with_lookback
from deedstream.plans.incremental_metrics import MetricTables, incremental_refresh
from deedstream.plans.materialize import materialize_metrics, read_metrics, refresh_metrics
from deedstream.plans.store import SALES_COLUMNS, SalesStore, conform
from deedstream.schema import ARRIVAL, SALE_KEY
from deedstream.session import configure, new_folder
from deedstream.sinks import files
from deedstream.sources import pages as page_source
from deedstream.sources.json_files import read_json_increments
from deedstream.sources.tables import read_feed_pages, read_sale_feed, read_zip_views


# ---- shared building blocks ------------------------------------------------------
def _raw(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_sale_feed(spark, folder)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(_raw(spark, folder))


def sales_rows(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The deduplicated sales rows as a plan (not written).

    With ``columns``, only those columns (besides the sale key and arrival order) are
    carried through the merge, so the scan reads just what the caller uses.
    """
    clean = clean_rows(spark, folder)
    if columns:
        keep = list(dict.fromkeys([*ARRIVAL, *SALE_KEY, *columns]))
        return dedupe.keep_latest(clean.select(*keep))
    return conform(dedupe.keep_latest(clean))


# Columns each measure reads besides the sale key.
MEASURE_COLUMNS = {"sale_price": (), "ppsf": ("gross_sqft",)}


def _metric_input(spark, folder, measure, groups=()):
    return sales_rows(spark, folder, *groups, *MEASURE_COLUMNS[measure.value])


def _zip_price(spark, folder):
    return metrics.monthly_table(_metric_input(spark, folder, PRICE, ["zip_code"]), PRICE, ["zip_code"])


def _zip_ppsf(spark, folder):
    return metrics.monthly_table(_metric_input(spark, folder, PPSF, ["zip_code"]), PPSF, ["zip_code"])


def _zip_months(spark, folder):
    """Each ZIP's months with sales."""
    sales = metrics.with_month(sales_rows(spark, folder, "zip_code"))
    return sales.where(F.col("zip_code").isNotNull()).select("zip_code", "month").distinct()


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return files.write_and_read_parquet(spark, df, f"{new_folder(spark, name)}/{name}")


# ---- cleaning ----------------------------------------------------------------------
def canonical_projection(spark, folder):
    return cleaning.canonical_projection(_raw(spark, folder))


def clean_sales(spark, folder):
    return clean_rows(spark, folder)


def rejected_rows(spark, folder):
    return cleaning.rejected_rows(_raw(spark, folder))


def parse_sale_date(spark, folder):
    return cleaning.parse_sale_date(_raw(spark, folder))


def parse_numeric_fields(spark, folder):
    return cleaning.parse_numeric_fields(_raw(spark, folder))


def field_parse_failures(spark, folder):
    return cleaning.field_parse_failures(_raw(spark, folder))


def records_after_cursor(spark, folder, cursor: str = "2024-06-30T00:00:00.000"):
    from deedstream.functions.parsing import parse_timestamp

    return clean_rows(spark, folder).where(F.col("sale_date") > parse_timestamp(F.lit(cursor)))


def offset_month_shifts(spark, folder):
    from deedstream.functions.parsing import parse_numeric, parse_timestamp

    rows = _raw(spark, folder).select(
        "_batch_id", "_row_pos", F.col("sale_date").alias("sale_date_raw"),
        parse_timestamp(F.col("sale_date")).alias("sale_date"),
        parse_numeric(F.col("sale_price")).alias("sale_price"),
    ).where(cleaning.valid_sale(F.col("sale_date"), F.col("sale_price")))
    return audits.offset_month_shifts(rows)


# ---- merge -------------------------------------------------------------------------
def build_sales_table(spark, folder):
    """Merge every landed batch into the month-partitioned sales table (written)."""
    store = SalesStore(spark, new_folder(spark, "sales_store"))
    clean = clean_rows(spark, folder)
    store.merge(clean, batches=[])
    return store.read()


def sales_optional_formats(spark, folder):
    """The sales table where dates as MM/DD/YYYY and numbers with separators count too."""
    clean = cleaning.clean_sales(_raw(spark, folder), us_dates=True, grouped_numbers=True)
    return metrics.with_ppsf(conform(dedupe.keep_latest(clean)), grouped_numbers=True)


def sales_refresh_lookback(spark, folder, lookback_days: int = 90):
    """The sales table as a cursor that looks back ``lookback_days`` keeps it."""
    return refresh_with_lookback(spark, _raw(spark, folder), new_folder(spark, "lookback"), lookback_days)


def load_json_increments(spark, path: str, root: str) -> DataFrame:
    """Merge increment files into the sales table below ``root`` and return it.

    Without files the table stays as it is, and a warning says so.
    """
    store, rows = SalesStore(spark, root), read_json_increments(spark, path)
    if rows.isEmpty():
        warnings.warn(f"no increments below {path}; the sales table is unchanged", stacklevel=2)
    else:
        store.merge(cleaning.clean_sales(rows), batches=[])
    return store.read()


def sales_table_readback(spark, folder):
    store = SalesStore(spark, new_folder(spark, "sales_store"))
    store.merge(clean_rows(spark, folder), batches=[])
    stored = store.read_stored()
    return stored.select(*SALES_COLUMNS, F.col("sale_month").cast("timestamp_ntz").alias("sale_month"))


def _batch_ids(clean: DataFrame) -> list[int]:
    # One row per landed batch: a small list of batch ids, never the records.
    return [r._batch_id for r in clean.select("_batch_id").distinct().collect()]


def upsert_sales_incremental(spark, folder, store_root: str | None = None):
    """Merge batch by batch in ascending batch id, committing each; restartable."""
    store = SalesStore(spark, store_root or new_folder(spark, "sales_store"))
    raw = _raw(spark, folder)
    clean = cleaning.clean_sales(raw)
    store.merge_batches(clean, _batch_ids(raw.select("_batch_id")))
    return store.read()


def concurrent_refresh(spark, folder):
    """Two writers merge the landed batches, dealt in turn, into one store at the same time.

    Each commits batch by batch without waiting for the other; the metric tables follow.
    """
    root, raw = new_folder(spark, "concurrent"), _raw(spark, folder)
    clean, batches = cleaning.clean_sales(raw), sorted(_batch_ids(raw.select("_batch_id")))

    def write(own):
        SalesStore(spark, f"{root}/store").merge_batches(clean, own)

    with ThreadPoolExecutor(2) as writers:
        for done in [writers.submit(inheritable_thread_target(spark)(write), batches[n::2]) for n in (0, 1)]:
            done.result()
    store = SalesStore(spark, f"{root}/store")
    MetricTables(spark, f"{root}/metrics").refresh(store)
    return store.read()


def withdraw_batch(spark, folder, batches=(2000,)):
    """Take landed batches back out of the stored sales table and correct its metrics."""
    root, raw = new_folder(spark, "withdrawal"), _raw(spark, folder)
    clean, store = cleaning.clean_sales(raw), SalesStore(spark, f"{root}/store")
    tables = MetricTables(spark, f"{root}/metrics")
    store.merge(clean, _batch_ids(raw.select("_batch_id")))
    tables.refresh(store)
    store.withdraw(clean, batches)
    tables.refresh(store)
    return store.read()


def sales_change_feed(spark, folder, store_root: str | None = None):
    """Per batch, the sales the merge inserts or updates (written with each commit)."""
    store = SalesStore(spark, store_root or new_folder(spark, "sales_store"))
    raw = _raw(spark, folder)
    store.merge_batches(cleaning.clean_sales(raw), _batch_ids(raw.select("_batch_id")))
    return store.read_changes()


def sales_as_of_batch(spark, folder, as_of: int = 2000):
    return conform(dedupe.keep_latest(clean_rows(spark, folder).where(F.col("_batch_id") <= as_of)))


def dedupe_audit(spark, folder):
    return dedupe.dedupe_audit(clean_rows(spark, folder))


def resend_field_changes(spark, folder):
    return dedupe.resend_field_changes(clean_rows(spark, folder))


def price_corrections(spark, folder):
    return dedupe.price_corrections(sales_rows(spark, folder, *ARRIVAL))


# ---- metrics -----------------------------------------------------------------------
def metrics_overall_monthly(spark, folder):
    return _written(spark, metrics.monthly_table(_metric_input(spark, folder, PRICE), PRICE), "metrics_overall_monthly")


def metrics_zip_monthly(spark, folder):
    return _written(spark, _zip_price(spark, folder), "metrics_zip_monthly")


def metrics_ppsf_monthly(spark, folder):
    return _written(spark, metrics.monthly_table(_metric_input(spark, folder, PPSF), PPSF), "metrics_ppsf_monthly")


def metrics_ppsf_zip_monthly(spark, folder):
    return _written(spark, _zip_ppsf(spark, folder), "metrics_ppsf_zip_monthly")


def _group_table(spark, folder, measure, group):
    return metrics.monthly_table(_metric_input(spark, folder, measure, [group]), measure, [group])


def metrics_borough_monthly(spark, folder):
    return _group_table(spark, folder, PRICE, "borough")


def metrics_neighborhood_monthly(spark, folder):
    return _group_table(spark, folder, PRICE, "neighborhood")


def metrics_building_class_monthly(spark, folder):
    return _group_table(spark, folder, PRICE, "building_class")


def metrics_ppsf_borough_monthly(spark, folder):
    return _group_table(spark, folder, PPSF, "borough")


def metrics_ppsf_neighborhood_monthly(spark, folder):
    """Price per square foot by neighborhood label: count, exact median and rolling medians."""
    return _group_table(spark, folder, PPSF, "neighborhood")


def zip_month_sales_forecast_inputs(spark, folder):
    """Rolling median price and sales count per ZIP and month, for seasonal models."""
    return metrics.forecast_inputs(_zip_price(spark, folder))


def metrics_zip_calendar_rolling(spark, folder):
    return metrics.calendar_rolling(_zip_price(spark, folder))


def approx_median_price_monthly(spark, folder):
    return metrics.approx_monthly_table(_metric_input(spark, folder, PRICE, ()), PRICE)


def approx_median_price_zip_monthly(spark, folder):
    return metrics.approx_monthly_table(_metric_input(spark, folder, PRICE, ["zip_code"]), PRICE, ["zip_code"])


def approx_median_ppsf_monthly(spark, folder):
    return metrics.approx_monthly_table(_metric_input(spark, folder, PPSF, ()), PPSF)


def approx_median_ppsf_zip_monthly(spark, folder):
    return metrics.approx_monthly_table(_metric_input(spark, folder, PPSF, ["zip_code"]), PPSF, ["zip_code"])


def sale_ppsf(spark, folder):
    rows = metrics.ppsf_rows(sales_rows(spark, folder, "zip_code", "gross_sqft"))
    return rows.select(
        "block", "lot", "sale_date", "sale_price", "zip_code",
        month_start(F.col("sale_date")).alias("month"), "area", "ppsf",
    )


def metrics_incremental_refresh(spark, folder):
    """Merge batch by batch and update only the metric rows each batch can change."""
    raw = _raw(spark, folder)
    tables = incremental_refresh(
        spark, cleaning.clean_sales(raw), _batch_ids(raw.select("_batch_id")),
        new_folder(spark, "incremental_metrics"),
    )
    return tables.read("metrics_zip_monthly")


def metrics_materialize(spark, folder):
    root = new_folder(spark, "metrics")
    written = materialize_metrics(spark, sales_rows(spark, folder, "zip_code", "gross_sqft"), root)
    return spark.createDataFrame(written, "table_name string, row_count bigint")


# ---- serving -----------------------------------------------------------------------
def distinct_zips(spark, folder):
    return explore.distinct_zips(sales_rows(spark, folder, "zip_code"))


def default_zip(spark, folder):
    return explore.default_zip(explore.distinct_zips(sales_rows(spark, folder, "zip_code")))


def _view_tables(spark, folder):
    """Saved views, and the price and PPSF tables of the ZIPs that they select."""
    views = read_zip_views(spark, folder)
    sales = explore.selected_sales(views, sales_rows(spark, folder, "zip_code", "gross_sqft"))
    return views, metrics.monthly_table(sales, PRICE, ["zip_code"]), metrics.monthly_table(sales, PPSF, ["zip_code"])


def zip_series(spark, folder):
    return explore.zip_series(*_view_tables(spark, folder))


def zip_series_selected_window_all(spark, folder):
    return explore.zip_series_all_windows(*_view_tables(spark, folder))


def view_latest_window_values(spark, folder):
    return explore.latest_window_values(*_view_tables(spark, folder))


def zip_transactions(spark, folder):
    return explore.transactions(read_zip_views(spark, folder), sales_rows(spark, folder))


def view_transaction_counts(spark, folder):
    views, sales = read_zip_views(spark, folder), sales_rows(spark, folder, "zip_code")
    drill = explore.transactions(views, sales, columns=())
    return explore.view_transaction_counts(views, explore.distinct_zips(sales), drill)


def transactions_csv_export(spark, folder):
    path = f"{new_folder(spark, 'exports')}/transactions"
    drill = explore.transactions(read_zip_views(spark, folder), sales_rows(spark, folder))
    files.export_transactions_csv(drill, path)
    return files.read_transactions_csv(spark, path)


def sales_page_offset(spark, folder, page_offset: int = 0, page_limit: int = 50_000):
    return explore.page(sales_rows(spark, folder), page_offset, page_limit)


# ---- audits and analytics ----------------------------------------------------------
def batch_high_water_marks(spark, folder):
    return audits.batch_high_water_marks(_raw(spark, folder))


def batch_row_counts(spark, folder):
    raw = _raw(spark, folder)
    clean = cleaning.clean_sales(raw)
    return audits.batch_row_counts(raw, clean, dedupe.keep_latest(clean))


def late_row_audit(spark, folder):
    return audits.late_row_audit(clean_rows(spark, folder))


def field_presence_by_batch(spark, folder):
    return audits.field_presence_by_batch(_raw(spark, folder))


def zip_count_reconciliation(spark, folder):
    sales = sales_rows(spark, folder, "zip_code")
    return audits.zip_count_reconciliation(
        sales, metrics.monthly_table(sales, PRICE), metrics.monthly_table(sales, PRICE, ["zip_code"])
    )


def ppsf_coverage_monthly(spark, folder):
    sales = sales_rows(spark, folder, "gross_sqft")
    return audits.ppsf_coverage_monthly(metrics.monthly_table(sales, PRICE), metrics.monthly_table(sales, PPSF))


def neighborhood_text_variants(spark, folder):
    return audits.neighborhood_text_variants(sales_rows(spark, folder, "neighborhood"))


def zip_borough_conflicts(spark, folder):
    return audits.zip_borough_conflicts(sales_rows(spark, folder, "zip_code", "borough"))


def sales_month_partition_stats(spark, folder):
    return audits.sales_month_partition_stats(sales_rows(spark, folder, *ARRIVAL))


def zip_month_gaps(spark, folder):
    return audits.zip_month_gaps(_zip_months(spark, folder))


def late_sales_by_lag(spark, folder):
    raw = _raw(spark, folder)
    return audits.late_sales_by_lag(conform(dedupe.keep_latest(cleaning.clean_sales(raw))), raw)


def top_zips_per_month(spark, folder, k: int = 5):
    return analytics.top_zips_per_month(_zip_price(spark, folder), k)


def zip_yoy_change(spark, folder):
    return analytics.zip_yoy_change(_zip_price(spark, folder))


def top_zip_price_growth(spark, folder, year_from=2022, year_to=2023, min_sales=20, k=10):
    return analytics.top_zip_price_growth(sales_rows(spark, folder, "zip_code"), year_from, year_to, min_sales, k)


def repeat_sale_pairs(spark, folder):
    return analytics.repeat_sale_pairs(sales_rows(spark, folder, "borough"))


def price_band_monthly(spark, folder):
    return analytics.price_band_monthly(sales_rows(spark, folder, *ARRIVAL))


def zip_share_yearly(spark, folder):
    return analytics.zip_share_yearly(sales_rows(spark, folder, "zip_code"))


def approx_distinct_properties_zip(spark, folder):
    return analytics.approx_distinct_properties_zip(sales_rows(spark, folder, "zip_code", "borough"))


def approx_top_zips(spark, folder):
    return analytics.approx_top_zips(sales_rows(spark, folder, "zip_code"))


def approx_price_deciles_borough(spark, folder):
    return analytics.approx_price_deciles_borough(sales_rows(spark, folder, "borough"))


def repeat_sales_price_index(spark, folder):
    """Monthly price level from properties sold more than once."""
    return valuation.repeat_sales_index(repeat_sale_pairs(spark, folder))


def comparable_sales_estimate(spark, folder):
    """What each sale should have fetched by its latest earlier comparables."""
    sales = metrics.ppsf_rows(sales_rows(spark, folder, "zip_code", "building_class", "gross_sqft"))
    return valuation.comparable_estimates(sales)


def unusual_sale_prices(spark, folder):
    """Sales whose price doesn't fit their ZIP and year."""
    return valuation.unusual_prices(sales_rows(spark, folder, "zip_code"))


def zip_price_forecast(spark, folder, first_month: datetime = datetime(2023, 1, 1), horizon: int = 12):
    """Median prices of the coming months per ZIP; logs how far off they are where prices are known."""
    monthly = metrics_zip_monthly(spark, folder)
    forecast = _written(spark, valuation.forecast_prices(monthly, first_month, horizon), "zip_price_forecast")
    errors = valuation.forecast_errors(forecast, monthly).first()
    logging.getLogger(__name__).info("mean log error over %s rows: forecast %s, price a year before %s", *errors)
    return forecast


# ---- API pages and ingest ----------------------------------------------------------
def _pages(spark, folder):
    configure(spark)
    return read_feed_pages(spark, folder)


def page_records(spark, folder):
    return page_source.page_records(_pages(spark, folder))


def bad_pages(spark, folder):
    return page_source.bad_pages(_pages(spark, folder))


def schema_keys(spark, folder):
    return page_source.schema_keys(_pages(spark, folder))


def schema_keys_by_run(spark, folder):
    return page_source.schema_keys_by_run(_pages(spark, folder))


def run_overlap(spark, folder):
    return page_source.run_overlap(_pages(spark, folder))


def paged_rest_scan(spark, folder):
    """Each landed run read through the paged REST source (replaying its recorded
    responses), with the cursor saved before the run pushed as the server filter."""
    from deedstream.sources import rest

    pages = _pages(spark, folder)
    rest.register(spark)
    hist = ingest_plan.cursor_history(ingest_plan.run_outcomes(pages)).orderBy("run_id").collect()
    recorded = f"{new_folder(spark, 'recorded')}/pages"
    rest.record_pages(pages.where(F.col("run_id").isin([r.run_id for r in hist if r.outcome == "landed"])), recorded)
    parts, cursor = [], None
    for run in hist:  # one row per run: a bounded list of runs, not records
        if run.outcome == "landed":
            df = (spark.read.format(rest.FORMAT_NAME).option("transport", "recorded")
                  .option("path", recorded).option("by_page", "true")
                  .option("run_id", str(run.run_id)).option("records", str(run.records))
                  .option("page_size", "1000").load())
            if cursor is not None:
                df = df.where(F.col("sale_date") > F.lit(cursor))
            parts.append(df.select(F.lit(run.run_id).cast("bigint").alias("_batch_id"), "*"))
        cursor = run.last_date
    out = spark.createDataFrame([], f"_batch_id bigint, {rest.SCHEMA}")
    for p in parts:
        out = out.unionByName(p)
    return out


def ingest_cursor_history(spark, folder):
    return ingest_plan.cursor_history(ingest_plan.run_outcomes(_pages(spark, folder)))


def _land(spark, folder, root=None):
    root = root or new_folder(spark, "landing")
    landing, cursor = f"{root}/batches", f"{root}/cursor"
    ingest_plan.ingest(spark, _pages(spark, folder), landing, cursor)
    return landing, cursor


def ingest_increment(spark, folder):
    landing, _ = _land(spark, folder)
    return ingest_plan.read_landed(spark, landing)


def landed_batches_readback(spark, folder):
    landing, _ = _land(spark, folder)
    return ingest_plan.read_landed(spark, landing)


def _with_landed(spark, folder, landing):
    feed = _raw(spark, folder).drop("_landed_at")
    landed = ingest_plan.read_landed(spark, landing)
    return feed.unionByName(landed, allowMissingColumns=True)


def sales_after_pending_runs(spark, folder):
    landing, _ = _land(spark, folder)
    return conform(dedupe.keep_latest(cleaning.clean_sales(_with_landed(spark, folder, landing))))


def refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Land pending runs, merge all batches not yet merged, rewrite the metric tables.

    Batches already committed to the store are skipped, so a rerun without new runs
    leaves every table as it was. A run that was landed anew since replaces its first landing. Returns (table_name, row_count) of written tables.
    """
    landing, cursor = _land(spark, folder, f"{root}/landing")
    store = SalesStore(spark, f"{root}/store")
    union = _with_landed(spark, folder, landing)
    clean = cleaning.clean_sales(union)
    committed = store.committed_batches()
    landed = {r._batch_id: str(r.last_refresh_utc) for r in ingest_plan.read_cursor(spark, cursor).collect()}
    if pending := sorted(set(_batch_ids(union.select("_batch_id"))) - committed):
        first = {b: at for b, at in landed.items() if b in pending}
        store.merge(clean.where(F.col("_batch_id").isin(pending)), batches=pending, landings=first)
    merged = {b: at for c in store.history() for b, at in c.landings.items()}
    store.replace(clean, {b: at for b, at in landed.items() if b in committed - store.withdrawn_batches() and merged.get(b) != at})
    written = [("sales", store.read().count())] + refresh_metrics(spark, store, f"{root}/metrics")
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def gated_refresh(spark, folder):
    """Merge the pending runs that send all usual fields; hold back the others."""
    root = new_folder(spark, "gated")
    landing, _ = _land(spark, folder, f"{root}/landing")
    return refresh_through_gate(spark, _raw(spark, folder), ingest_plan.read_landed(spark, landing), root)


def view_transaction_alerts(spark, folder):
    """What a refresh with the pending runs adds, changes or removes in each saved view."""
    root = new_folder(spark, "alerts")
    store, feed = SalesStore(spark, f"{root}/store"), _raw(spark, folder)
    store.merge(cleaning.clean_sales(feed), _batch_ids(feed.select("_batch_id")))
    before = len(store.history())
    landing, _ = _land(spark, folder, f"{root}/landing")
    landed = ingest_plan.read_landed(spark, landing)
    if batches := _batch_ids(landed.select("_batch_id")):
        store.merge(cleaning.clean_sales(landed), batches)
    return explore.transaction_alerts(read_zip_views(spark, folder), *store.compare(before, len(store.history())))


def nightly_refresh(spark, folder):
    return refresh(spark, folder, new_folder(spark, "refresh"))


def metrics_change_after_refresh(spark, folder):
    root = new_folder(spark, "refresh")
    refresh(spark, folder, root)
    before = _zip_price(spark, folder)
    after = read_metrics(spark, f"{root}/metrics", "metrics_zip_monthly")
    return metrics_diff(before, after)


def metrics_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per-ZIP monthly rows added, removed or changed between two versions of the table."""
    vals = [c for c in before.columns if c not in ("zip_code", "month")]
    b = before.select("zip_code", "month", *[F.col(c).alias(f"b_{c}") for c in vals], F.lit(1).alias("_b"))
    a = after.select("zip_code", "month", *[F.col(c).alias(f"a_{c}") for c in vals], F.lit(1).alias("_a"))
    j = b.join(a, ["zip_code", "month"], "full")
    same = None
    for c in vals:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return j.where(F.col("_b").isNull() | F.col("_a").isNull() | ~same).select(
        "zip_code", "month", change.alias("change"),
        F.col("b_sales_count").alias("before_count"), F.col("a_sales_count").alias("after_count"),
        F.col("b_median_price").alias("before_median"), F.col("a_median_price").alias("after_median"),
    )
