"""Parse raw paged-API responses into records, and classify unusable pages.

A page row holds the HTTP status and the response body as text. A usable page has
status 200 and a body that is a complete JSON array of objects. Bodies are parsed
with Spark's JSON reader into ``array<map<string,string>>``: every value stays text
(an unquoted number becomes its JSON text, JSON null becomes null), and the key set
may differ from record to record. A truncated body parses to null, so it is caught
here instead of silently losing records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedstream.schema import SOURCE_FIELDS

RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def parsed_records(body: Column) -> Column:
    """The body's records, or null when it is not a complete JSON array of objects."""
    # Inside an object, an array that ends early or late spoils the keys around it.
    whole = F.concat(F.lit('{"records":'), body, F.lit(',"end":1}'))
    records = F.from_json(whole, T.StructType([T.StructField("records", RECORDS)]))["records"]
    closed = F.json_object_keys(whole) == F.array(F.lit("records"), F.lit("end"))
    return F.when(closed & ~F.exists(records, lambda r: r.isNull()), records)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_recs`` (parsed records or null), ``usable`` and ``reason``."""
    recs = F.when(F.col("http_status") == 200, parsed_records(F.col("body")))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("_recs").isNull(), F.lit("malformed"))
    )
    return (
        pages.withColumn("_recs", recs)
        .withColumn("reason", reason)
        .withColumn("usable", F.col("reason").isNull())
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Quarantine list: pages that failed or whose body cannot be used."""
    return classify_pages(pages).where(~F.col("usable")).select(
        "page_id", "run_id", "page_offset", "http_status", "reason"
    )


def field_columns(rec: Column, fields=SOURCE_FIELDS) -> list[Column]:
    """One text column per source field, taken from a record map."""
    return [rec.getItem(f).alias(f) for f in fields]


def explode_records(classified: DataFrame) -> DataFrame:
    """One row per record of usable pages: page columns, ``_row_pos`` and ``_rec``."""
    return classified.where(F.col("usable")).select(
        "page_id", "run_id", "page_offset", "requested_at",
        F.posexplode("_recs").alias("_idx", "_rec"),
    ).withColumn("_row_pos", F.col("page_offset") + F.col("_idx"))


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of every usable page, fields as text."""
    recs = explode_records(classify_pages(pages))
    return recs.select("page_id", "run_id", "_row_pos", *field_columns(F.col("_rec")))


def record_keys(pages: DataFrame) -> DataFrame:
    """One row per (record, key present in it), with the record's run."""
    recs = explode_records(classify_pages(pages))
    return recs.select("run_id", "page_id", "_row_pos", F.explode(F.map_keys("_rec")).alias("key"))


def schema_keys(pages: DataFrame) -> DataFrame:
    """Distinct key names across all usable records and how many records hold each."""
    return record_keys(pages).groupBy("key").agg(F.count(F.lit(1)).alias("records")).orderBy("key")


def schema_keys_by_run(pages: DataFrame) -> DataFrame:
    """Per run and key: records holding it and all records of the run."""
    classified = classify_pages(pages)
    run_records = classified.where(F.col("usable")).groupBy("run_id").agg(
        F.sum(F.size("_recs")).cast("bigint").alias("run_records")
    )
    per_key = record_keys(pages).groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("records"))
    return per_key.join(run_records, "run_id").select("run_id", "key", "records", "run_records")


def run_overlap(pages: DataFrame) -> DataFrame:
    """Per run: records, how many equal (all fields, null equal to null) a record of an
    earlier run, and the earliest such run.

    Records are grouped by their full field tuple (a hash shuffle on the fields, with
    nulls forming ordinary groups); within a group the smallest run id is the first
    delivery, so no pairs are ever formed.
    """
    recs = page_records(pages)
    fields = list(SOURCE_FIELDS)
    first = recs.groupBy(*fields).agg(F.min("run_id").alias("_first"))
    # Null-safe equality on every field: group keys treat null as equal, so joining on
    # a hash of the tuple plus null-safe comparisons finds each record's group.
    j = recs.alias("r").join(
        first.alias("f"), on=[F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in fields], how="inner"
    )
    flagged = j.select(
        F.col("r.run_id").alias("run_id"),
        F.when(F.col("f._first") < F.col("r.run_id"), F.col("f._first")).alias("_earlier"),
    )
    return flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_earlier").alias("repeated"),
        F.min("_earlier").alias("earliest_run"),
    )
