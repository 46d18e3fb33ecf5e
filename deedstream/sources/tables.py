"""Readers for the raw input tables: landed sale records, API pages and saved views."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sale_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw sale records: ``_batch_id``, ``_row_pos``, ``_landed_at`` and text fields."""
    return read_table(spark, folder, "sale_feed")


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw API page responses of pending ingest runs."""
    return read_table(spark, folder, "feed_pages")


def read_zip_views(spark: SparkSession, folder: str) -> DataFrame:
    """Saved dashboard views: selected ZIPs, metric and rolling window."""
    return read_table(spark, folder, "zip_views")


def read_if_written(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table that earlier runs may have written; empty if its path doesn't exist.

    Every other error is raised: a table that can't be read isn't an empty one.
    """
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
