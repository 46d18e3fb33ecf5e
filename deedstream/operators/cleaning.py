"""Conform raw landed records to the canonical sales columns and drop invalid rows.

All functions are narrow projections and filters: no shuffle, and every parser is
a built-in expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstream.functions.parsing import (
    is_numeric_text,
    month_start,
    parse_numeric,
    parse_timestamp,
)
from deedstream.schema import ARRIVAL, CANONICAL_COLUMNS

REQUIRED = ("sale_date", "sale_price")


def _present_canonical(raw: DataFrame) -> list[tuple[str, str]]:
    """(canonical name, source field) pairs whose source field exists, in table order."""
    have = set(raw.columns)
    return [(name, src) for name, src in CANONICAL_COLUMNS.items() if src in have]


def canonical_projection(raw: DataFrame) -> DataFrame:
    """Rename and keep the canonical columns, values untouched (text stays text)."""
    cols = [F.col(c) for c in ARRIVAL if c in raw.columns]
    cols += [F.col(src).alias(name) for name, src in _present_canonical(raw)]
    return raw.select(*cols)


def _require(raw: DataFrame) -> None:
    missing = [c for c in REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError(f"raw records lack required column(s): {', '.join(missing)}")


def typed_projection(raw: DataFrame, us_dates: bool = False, grouped_numbers: bool = False) -> DataFrame:
    """The canonical projection with sale_date and sale_price parsed (rows not filtered)."""
    _require(raw)
    cols = [F.col(c) for c in ARRIVAL if c in raw.columns]
    for name, src in _present_canonical(raw):
        if name == "sale_date":
            cols.append(parse_timestamp(F.col(src), us_dates).alias(name))
        elif name == "sale_price":
            cols.append(parse_numeric(F.col(src), grouped_numbers).alias(name))
        else:
            cols.append(F.col(src).alias(name))
    return raw.select(*cols)


def valid_sale(sale_date: Column, sale_price: Column) -> Column:
    """A sale is kept when it has a parsed date and a positive parsed price."""
    return sale_date.isNotNull() & sale_price.isNotNull() & (sale_price > 0)


def clean_sales(raw: DataFrame, us_dates: bool = False, grouped_numbers: bool = False) -> DataFrame:
    """Typed, renamed and filtered sales rows, repeats kept, arrival columns first.

    ``us_dates`` also accepts dates as MM/DD/YYYY, and ``grouped_numbers`` prices with
    thousands separators; otherwise such rows are dropped.
    """
    typed = typed_projection(raw, us_dates, grouped_numbers)
    return typed.where(valid_sale(F.col("sale_date"), F.col("sale_price")))


def rejection_reason(raw_date: Column, raw_price: Column) -> Column:
    """The first cleaning rule a raw row fails, or null when it is kept."""
    price = parse_numeric(raw_price)
    return (
        F.when(parse_timestamp(raw_date).isNull(), F.lit("bad_date"))
        .when(price.isNull(), F.lit("bad_price"))
        .when(price <= 0, F.lit("nonpositive_price"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with raw date and price text and the reason."""
    _require(raw)
    reason = rejection_reason(F.col("sale_date"), F.col("sale_price"))
    return raw.select(
        "_batch_id", "_row_pos", "sale_date", "sale_price", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def parse_sale_date(raw: DataFrame) -> DataFrame:
    """Each row's parsed UTC sale timestamp and its month bucket."""
    ts = parse_timestamp(F.col("sale_date"))
    return raw.select(
        "_batch_id", "_row_pos", ts.alias("sale_ts"), month_start(ts).alias("sale_month")
    )


# Raw numeric text fields and the names they are reported under.
NUMERIC_FIELDS = {
    "sale_price": "sale_price",
    "gross_sqft": "gross_square_feet",
    "land_sqft": "land_square_feet",
    "residential_units": "residential_units",
    "commercial_units": "commercial_units",
    "total_units": "total_units",
    "year_built": "year_built",
}


def parse_numeric_fields(raw: DataFrame) -> DataFrame:
    """Each row's numeric text fields parsed leniently to doubles (no range check)."""
    cols = [
        (parse_numeric(F.col(src)) if src in raw.columns else F.lit(None).cast("double")).alias(name)
        for name, src in NUMERIC_FIELDS.items()
    ]
    return raw.select("_batch_id", "_row_pos", *cols)


def field_parse_failures(raw: DataFrame) -> DataFrame:
    """Per batch and parsed field: rows, null values and non-null values that fail to parse."""
    checks = {
        "sale_date": parse_timestamp(F.col("sale_date")).isNotNull(),
        "sale_price": is_numeric_text(F.col("sale_price")),
        "gross_square_feet": is_numeric_text(F.col("gross_square_feet")),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field, ok in checks.items():
        aggs.append(F.count_if(F.col(field).isNull()).alias(f"{field}__null"))
        aggs.append(F.count_if(F.col(field).isNotNull() & ~ok).alias(f"{field}__bad"))
    per_batch = raw.groupBy("_batch_id").agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field).alias("field"),
                    F.col(f"{field}__null").alias("null_count"),
                    F.col(f"{field}__bad").alias("bad_count"),
                )
                for field in checks
            ]
        )
    )
    return per_batch.select("_batch_id", "rows", stack.alias("f")).select(
        "_batch_id", "f.field", "rows", "f.null_count", "f.bad_count"
    )
