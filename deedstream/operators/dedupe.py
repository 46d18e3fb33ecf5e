"""Keep-last deduplication of sales and audits of repeated deliveries.

A sale is identified by (block, lot, sale_date, sale_price) with null equal to null;
of all copies the latest arrival wins, latest meaning the greatest (_batch_id,
_row_pos). The merge is a single aggregation keyed by the sale key: each map task
keeps only its latest copy per key before the shuffle (partial aggregation), so a
key repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstream.schema import ARRIVAL, SALE_KEY


def present_keys(df: DataFrame, keys=SALE_KEY) -> list[str]:
    """The key columns that exist; a key absent from every input is ignored."""
    return [k for k in keys if k in df.columns]


def keep_latest(clean: DataFrame, keys=SALE_KEY) -> DataFrame:
    """One row per sale key: the whole row of its latest arrival.

    Output columns: the input's non-arrival columns in input order, then
    ``_batch_id`` and ``_row_pos``.
    """
    keys = present_keys(clean, keys)
    payload = [c for c in clean.columns if c not in keys and c not in ARRIVAL]
    latest = F.max(F.struct(*ARRIVAL, *payload)).alias("_latest")
    merged = clean.groupBy(*keys).agg(latest)
    out = [c for c in clean.columns if c not in ARRIVAL] + ARRIVAL
    return merged.select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in out]
    )


def dedupe_audit(clean: DataFrame, keys=SALE_KEY) -> DataFrame:
    """Sale keys held by more than one clean row, with copy counts and the kept copy."""
    keys = present_keys(clean, keys)
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_batch_id").alias("batches"),
            F.min("_batch_id").alias("first_batch_id"),
            F.max(F.struct(*ARRIVAL)).alias("_kept"),
        )
        .where(F.col("copies") > 1)
        .select(
            *keys,
            "copies",
            "batches",
            "first_batch_id",
            F.col("_kept._batch_id").alias("kept_batch_id"),
            F.col("_kept._row_pos").alias("kept_row_pos"),
        )
    )


def resend_field_changes(clean: DataFrame, keys=SALE_KEY) -> DataFrame:
    """Per stored column: sale keys, and (copy, column) pairs, where an older copy
    differs from the kept one (null equal to null).

    The kept copy is joined back to its older copies on the sale key; both sides are
    partitioned by that key, so the join needs no extra shuffle of the copies.
    """
    keys = present_keys(clean, keys)
    compared = [c for c in clean.columns if c not in keys and c not in ARRIVAL]
    kept = keep_latest(clean, keys)
    older = clean.alias("o").join(
        kept.alias("k"),
        on=[F.col(f"o.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys],
        how="inner",
    ).where(
        ~((F.col("o._batch_id") == F.col("k._batch_id")) & (F.col("o._row_pos") == F.col("k._row_pos")))
    )
    diffs = older.select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (~F.col(f"o.{c}").eqNullSafe(F.col(f"k.{c}"))).alias("differs"),
                    )
                    for c in compared
                ]
            )
        ).alias("d"),
    ).where(F.col("d.differs"))
    per_key = diffs.groupBy(F.col("d.column").alias("column"), *keys).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    return per_key.groupBy("column").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("pairs").cast("bigint").alias("rows")
    )


def price_corrections(sales: DataFrame) -> DataFrame:
    """(block, lot, sale_date) stored with more than one distinct price."""
    return (
        sales.where(F.col("block").isNotNull() & F.col("lot").isNotNull())
        .groupBy("block", "lot", "sale_date")
        .agg(
            F.count_distinct("sale_price").alias("prices"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
            F.max(F.struct(*ARRIVAL, "sale_price")).alias("_latest"),
        )
        .where(F.col("prices") > 1)
        .select(
            "block", "lot", "sale_date", "prices", "min_price", "max_price",
            F.col("_latest.sale_price").alias("latest_price"),
        )
    )
