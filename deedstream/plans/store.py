"""The stored sales table: Parquet partitioned by sale month, merged batch by batch.

Layout under a root folder (on the cluster's shared storage):

* ``sales/version=<name>/sale_month=YYYY-MM-DD/``  months as one commit left them, whole;
* ``changes/version=<name>/merged=<batch>/``       only the sales that a batch changed;
* ``_commits/``                                    a log with one small entry per commit.

A commit of many rows at once merges them into the months they touch and writes those
months whole. Batches that are committed one by one would write the same months again and
again, so they write only what they change: one pass over the pending batches finds, for
each of them, the sales it inserts or updates on top of those before it. Either way one
entry in the log makes a commit current, all months at once. Readers take each month from
the latest commit that holds it whole, and the latest copies among the changes since. A job
stopped before that entry leaves the previous commit as it was, and a restart merges the
batch again. The sale key includes sale_date, so copies of one sale always share a month
and merging month by month is exact.

Several writers may merge at the same time. Each prepares its commits without waiting, and
only one of them can append the next entry. The others then merge again what the winner's
commit met. Since the latest arrival wins whatever the order of the commits, the table
always equals one merge of all batches committed so far.

A stored row says what its commit did to the sale (``_change``) and which copy stood there
before (``_old``), so change feeds and metrics read the changed rows instead of comparing
two versions of a month. Whole months are ordered by ZIP and carry Bloom filters on it: a
lookup of a few ZIPs skips files and row groups without them.

Writes use Spark's ``rebalance`` hint on the partition column: adaptive execution
sizes the write tasks and splits a month or batch that is much larger than the others, so a
hot one is written by many tasks instead of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedstream.functions.parsing import month_start
from deedstream.plans.commit_log import CommitLog
from deedstream.schema import ARRIVAL, CANONICAL_COLUMNS, SALE_KEY

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("sale_price", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in list(CANONICAL_COLUMNS)[2:]]
    + [T.StructField("_batch_id", T.LongType()), T.StructField("_row_pos", T.LongType())]
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()
STORED_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("sale_month", T.DateType())])
# What a sale's replaced copy still has to say: its arrival, and the values that metrics count.
OLD_COLUMNS = [*ARRIVAL, "zip_code", "gross_sqft"]
VERSION_SCHEMA = T.StructType(
    [
        *SALES_SCHEMA.fields,
        T.StructField("_change", T.StringType()),
        T.StructField("_old", T.StructType([SALES_SCHEMA[c] for c in OLD_COLUMNS])),
        T.StructField("version", T.StringType()),
        T.StructField("sale_month", T.DateType()),
    ]
)
CHANGED_COLUMNS = [c for c in VERSION_SCHEMA.fieldNames() if c != "version"]
CHANGES_SCHEMA = T.StructType([VERSION_SCHEMA[c] for c in CHANGED_COLUMNS])
# The columns of a sale's copy in the order that decides which copy is the latest.
COPY_COLUMNS = [*ARRIVAL, *(c for c in SALES_COLUMNS if c not in SALE_KEY and c not in ARRIVAL)]


@dataclass(frozen=True)
class Commit:
    """One entry of the log.

    ``months`` names the version that holds each month the commit merged: ``whole``, or only
    the sales it changed. ``withdrawn`` lists batches that it took out of the table,
    ``landings`` when its batches were landed, where that is known.
    """

    commit: int
    batches: list[int]
    months: dict[date, str]
    withdrawn: list[int] = field(default_factory=list)
    landings: dict[int, str] = field(default_factory=dict)
    at: str = ""
    whole: bool = True


def _commit(number: int, entry: dict) -> Commit:
    months = {date.fromisoformat(m): v for m, v in entry["months"].items()}
    landings = {int(b): at for b, at in entry["landings"].items()}
    return Commit(number, entry["batches"], months, entry["withdrawn"], landings, entry["at"], entry.get("whole", True))


def conform(clean: DataFrame) -> DataFrame:
    """Clean rows in the stored column order; canonical columns an input lacks are null."""
    cols = []
    for f in SALES_SCHEMA.fields:
        cols.append(F.col(f.name) if f.name in clean.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return clean.select(*cols)


def _month_of(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_month", month_start(F.col("sale_date")).cast("date"))


def _distinct_months(df: DataFrame) -> set[date]:
    # Bounded by the calendar, whatever the number of sales.
    return {r.sale_month for r in df.select("sale_month").distinct().collect()}


def merge_copies(stored: DataFrame, new: DataFrame, without: Iterable[int] = ()) -> DataFrame:
    """One row per sale of both inputs: its latest copy, with ``_change`` and ``_old``.

    Stored copies that came from the batches in ``without`` don't count. A sale without any
    other copy stays as a row whose ``_change`` is 'delete'. Every map task keeps at most
    two copies of a sale before the shuffle.
    """
    copy = F.struct(*COPY_COLUMNS)
    counts = ~F.col("_stored") | ~F.col("_batch_id").isin(*without) if without else F.lit(True)
    both = stored.select(*SALES_COLUMNS, F.lit(True).alias("_stored")).unionByName(new.select(*SALES_COLUMNS, F.lit(False).alias("_stored")))
    merged = both.groupBy(*SALE_KEY).agg(F.max(F.when(counts, copy)).alias("latest"), F.max(F.when(F.col("_stored"), copy)).alias("old"))
    change = F.when(F.col("latest").isNull(), "delete").when(F.col("old").isNull(), "insert").when(F.col("latest") != F.col("old"), "update")
    # Two structs that hold nulls in the same fields are equal, unlike two null columns.
    shown = F.coalesce("latest", "old")
    columns = [F.col(c) if c in SALE_KEY else shown[c].alias(c) for c in SALES_COLUMNS]
    old = F.when(change.isNotNull() & F.col("old").isNotNull(), F.struct(*[F.col("old")[c].alias(c) for c in OLD_COLUMNS]))
    return merged.select(*columns, change.alias("_change"), old.alias("_old"))


def batch_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """What each batch of ``new`` changes, merged in ascending order on top of ``stored``.

    Of the stored copies, which come from other batches, only ``OLD_COLUMNS`` have to be filled.

    ``CHANGED_COLUMNS`` and ``merged``, the batch: a row per sale that the batch inserts or
    updates. A sale's copies are first reduced to one per batch, so that a sale repeated many
    times doesn't meet in one task.
    """
    rows = stored.select(*SALES_COLUMNS, F.lit(None).cast("bigint").alias("merged"))
    rows = rows.unionByName(new.select(*SALES_COLUMNS, F.col("_batch_id").alias("merged")))
    copies = rows.groupBy(*SALE_KEY, "merged").agg(F.max(F.struct(*COPY_COLUMNS)).alias("copy"))
    # Null comes first: the stored copy.
    before = Window.partitionBy(*SALE_KEY).orderBy("merged").rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.withColumn("old", F.max("copy").over(before)).where("merged is not null and (old is null or copy > old)")
    columns = [F.col(c) if c in SALE_KEY else F.col("copy")[c].alias(c) for c in SALES_COLUMNS]
    change = F.when(F.col("old").isNull(), "insert").otherwise("update").alias("_change")
    old = F.when(F.col("old").isNotNull(), F.struct(*[F.col("old")[c].alias(c) for c in OLD_COLUMNS])).alias("_old")
    return _month_of(copies.select(*columns, change, old, "merged"))


class SalesStore:
    """A month-partitioned, keep-latest sales table with atomic, idempotent commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path, self.changes_path = f"{self.root}/sales", f"{self.root}/changes"
        self._log = CommitLog(spark, f"{self.root}/_commits")

    # ---- reading -------------------------------------------------------------
    def history(self) -> list[Commit]:
        """All commits in order; one small entry each, never the sales themselves."""
        return [_commit(n, e) for n, e in enumerate(self._log.entries(), start=1)]

    def _read_months(self, months: Iterable[tuple[date, str]]) -> DataFrame:
        """Rows of months in given versions, removed sales included."""
        paths = [f"{self.table_path}/version={v}/sale_month={m}" for m, v in sorted(months)]
        if not paths:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).option("basePath", self.table_path).parquet(*paths)

    def _read_changes(self, versions: list[str]) -> DataFrame:
        """Changed sales in given versions, with ``merged``, the batch that changed them."""
        reader = self.spark.read.schema(T.StructType([*CHANGES_SCHEMA.fields, T.StructField("merged", T.LongType())]))
        return reader.option("basePath", self.changes_path).parquet(*[f"{self.changes_path}/{v}" for v in versions])

    def _read_current(self, history: list[Commit], only: set[date] | None = None, needed: Iterable[str] = SALES_COLUMNS) -> DataFrame:
        """The table after these commits: ``needed`` columns (the sale key and arrival at least) and the month."""
        whole, changed, layers = {}, set(), {}
        for c in reversed(history):
            if c.whole:
                whole = c.months | whole
            elif since := c.months.keys() - whole.keys():
                # Commits between the same whole months are read together.
                layers.setdefault(frozenset(whole), []).extend(set(c.months.values()))
                changed |= since
        if only is not None:
            whole, changed = {m: v for m, v in whole.items() if m in only}, changed & only
        columns = [c for c in SALES_COLUMNS if c in needed] + ["sale_month"]
        copy = [c for c in COPY_COLUMNS if c in columns]

        def read_whole(months: set[date]) -> DataFrame:
            rows = self._read_months((m, whole[m]) for m in months)
            return rows.where("_change is null or _change != 'delete'").select(*columns)

        copies = [read_whole(met)] if (met := whole.keys() & changed) else []
        for replaced, versions in layers.items():
            if since := changed - replaced:
                rows = self._read_changes(versions).select(*columns)
                copies.append(rows.where(F.col("sale_month").isin(*since)) if replaced or only is not None else rows)
        rest = whole.keys() - changed
        if not copies:
            return read_whole(rest)
        latest = reduce(DataFrame.unionByName, copies).groupBy("sale_month", *SALE_KEY).agg(F.max(F.struct(*copy)).alias("latest"))
        latest = latest.select(*[F.col("latest")[c].alias(c) if c in copy else F.col(c) for c in columns])
        return latest.unionByName(read_whole(rest)) if rest else latest

    def read_stored(self, as_of: int | None = None) -> DataFrame:
        """Stored rows with the partition column ``sale_month`` (a date).

        ``as_of`` reads the table as the commit of that number left it.
        """
        return self._read_current(self.history()[:as_of])

    def read(self, as_of: int | None = None, needed: Iterable[str] = SALES_COLUMNS) -> DataFrame:
        """The sales table, read from storage, in the sales column order.

        With ``needed``, only those columns besides the sale key and arrival are read and merged.
        """
        needed = [c for c in SALES_COLUMNS if c in {*SALE_KEY, *ARRIVAL, *needed}]
        return self._read_current(self.history()[:as_of], needed=needed).select(*needed)

    def changed_rows(self, commits: list[Commit]) -> DataFrame:
        """Rows that these commits inserted, updated or deleted, with ``_change`` and ``_old``.

        ``commit`` is the number of the commit that changed the row.
        """
        rows = self._read_months(mv for c in commits if c.whole for mv in c.months.items()).where("_change is not null")
        numbers = {v: c.commit for c in commits if c.whole for v in c.months.values()}
        rows = rows.select(*CHANGED_COLUMNS, _looked_up(numbers, F.col("version")).alias("commit"))
        if versions := {v for c in commits if not c.whole for v in c.months.values()}:
            numbers = {b: c.commit for c in commits if not c.whole for b in c.batches}
            changes = self._read_changes(sorted(versions))
            rows = rows.unionByName(changes.select(*CHANGED_COLUMNS, _looked_up(numbers, F.col("merged")).alias("commit")))
        return rows

    def compare(self, before: int, after: int) -> tuple[DataFrame, DataFrame]:
        """The sales as two commits left them, in those months that changed between them."""
        history = self.history()[:after]
        months = {m for c in history[before:] for m in c.months}
        return tuple(self._read_current(h, months).select(*SALES_COLUMNS) for h in (history[:before], history))

    def read_changes(self) -> DataFrame:
        """Per commit, the sales it inserted, updated or deleted, and the copies that stood there."""
        there = F.col("_change") != "delete"
        return self.changed_rows(self.history()).select(
            F.when(there, F.col("_batch_id")).alias("_batch_id"), "block", "lot", "sale_date", "sale_price",
            F.col("_change").alias("change"), F.when(there, F.col("_row_pos")).alias("new_row_pos"),
            F.col("_old._batch_id").alias("old_batch_id"), F.col("_old._row_pos").alias("old_row_pos"),
        )

    def committed_batches(self) -> set[int]:
        """Batches ever merged, those withdrawn since included."""
        return {b for c in self.history() for b in c.batches}

    def withdrawn_batches(self) -> set[int]:
        return _withdrawn(self.history())

    # ---- writing -------------------------------------------------------------
    def write_version(self, new: DataFrame, history: list[Commit], months=None, without=()) -> dict[date, str]:
        """Write the months that clean rows touch, merged with the stored ones.

        Returns the version that holds each month; it isn't current before a commit names
        it. ``months`` are found when not given.
        """
        new, version = _month_of(conform(new)), uuid.uuid4().hex
        folder = f"{self.table_path}/version={version}"
        if months is None and any(c.months for c in history):
            months = _distinct_months(new)
        stored = self._read_current(history, set(months or ()))
        merged = _month_of(merge_copies(stored, new, without)).hint("rebalance", "sale_month")
        writer = merged.sortWithinPartitions("sale_month", "zip_code").write.partitionBy("sale_month")
        writer.option("parquet.bloom.filter.enabled#zip_code", "true").parquet(folder)
        if months is None:
            months = _distinct_months(self.spark.read.schema(VERSION_SCHEMA).parquet(folder))
        return {m: version for m in months}

    def _publish(self, prepare: Callable, batches=(), withdrawn=(), landings=None, again: bool = False) -> bool:
        """Prepare months and commit them, as often as other writers' commits get in between.

        ``prepare(history, months)`` writes the given months, or all it needs, and returns
        their versions. Batches that another writer committed meanwhile are left to its
        commit, unless they are merged ``again`` on purpose. Returns False when none is left.
        """
        history = self.history()
        months = prepare(history, None)
        while True:
            left = [b for b in batches if again or b not in _committed(history)]
            if batches and not left:
                return False
            entry = _entry(left, months, sorted(withdrawn), landings)
            if self._log.append(len(history) + 1, entry):
                return True
            newer = self.history()
            others = newer[len(history):]
            if withdrawn or again or _withdrawn(newer) != _withdrawn(history):
                months = prepare(newer, None)
            elif met := {m for c in others for m in c.months} & months.keys():
                months = months | prepare(newer, met)
            history = newer

    def merge(self, clean: DataFrame, batches: list[int], months=None, landings=None) -> bool:
        """Merge clean rows (of one batch, or many) as one commit.

        Rows of withdrawn batches stay out. False when all ``batches`` are committed already.
        """
        def prepare(history, only):
            out = _withdrawn(history)
            new = clean.where(~F.col("_batch_id").isin(*out)) if out else clean
            if only is None:
                return self.write_version(new, history, months)
            return self.write_version(_month_of(new).where(F.col("sale_month").isin(*only)), history, only)

        return self._publish(prepare, batches, landings=landings)

    def merge_batch(self, clean: DataFrame, batch_id: int) -> bool:
        """Merge one batch's clean rows as its own commit; False when already committed."""
        return bool(self.merge_batches(clean, [batch_id]))

    def write_changes(self, new: DataFrame, history: list[Commit]) -> dict[int, dict[date, str]]:
        """Write what each batch of clean rows changes, merged in ascending order.

        Returns the months that each batch changes and the version that holds its changes,
        which isn't current before a commit names it.
        """
        version = f"version={uuid.uuid4().hex}"
        stored = self._read_current(history, needed=[*SALE_KEY, *OLD_COLUMNS])
        changes = batch_changes(conform(stored), conform(new)).hint("rebalance", "merged")
        changes = changes.sortWithinPartitions("merged", "sale_month", "zip_code")
        changes.write.partitionBy("merged").parquet(f"{self.changes_path}/{version}")
        months: dict[int, dict[date, str]] = {}
        # (batch, month) pairs: bounded by batches x calendar months.
        for r in self._read_changes([version]).select("merged", "sale_month").distinct().collect():
            months.setdefault(r.merged, {})[r.sale_month] = f"{version}/merged={r.merged}"
        return months

    def merge_batches(self, clean: DataFrame, batch_ids, after_commit=None) -> list[int]:
        """Merge the given batches of ``clean`` one at a time in ascending order.

        Batches already committed are skipped (a replay changes nothing). What each pending
        batch changes is found in one pass over all of them, then each gets its own commit.
        If another writer's commit meets the months of those left, they are merged again on
        top of it. ``after_commit(coming)`` runs after each commit, with the commits that are
        prepared to follow it. Returns the batch ids merged.
        """
        history, prepared, merged = self.history(), None, []
        pending = sorted(set(batch_ids) - _committed(history))
        while pending:
            if prepared is None:
                prepared = self.write_changes(clean.where(F.col("_batch_id").isin(pending)), history)
            months = prepared.get(pending[0], {})
            if self._log.append(len(history) + 1, _entry(pending[:1], months, whole=False)):
                merged.append(pending.pop(0))
                history = [*history, self.history()[len(history)]]
                if after_commit is not None:
                    after_commit([Commit(n, [b], prepared.get(b, {}), whole=False) for n, b in enumerate(pending, len(history) + 1)])
                continue
            newer = self.history()
            pending = [b for b in pending if b not in _committed(newer)]
            met = {m for c in newer[len(history):] for m in c.months}
            if any(met & prepared.get(b, {}).keys() for b in pending):
                prepared = None
            history = newer
        return merged

    def withdraw(self, clean: DataFrame, batches: Iterable[int]) -> bool:
        """Take committed batches out of the table; their sales go back to earlier copies.

        ``clean`` has the clean rows of all landed batches, these included or not. Only the
        months that hold rows of the withdrawn batches are written again, and only sales
        that lost their row look for another copy. Later merges leave the batches out until
        they are readmitted. False when there is nothing to withdraw.
        """
        gone = (set(batches) & self.committed_batches()) - self.withdrawn_batches()
        return bool(gone) and self._publish(self._replacing(clean, gone, ()), withdrawn=gone)

    def readmit(self, clean: DataFrame, batches: Iterable[int]) -> bool:
        """Merge withdrawn batches again; ``clean`` has their clean rows."""
        back = sorted(set(batches) & self.withdrawn_batches())
        rows = clean.where(F.col("_batch_id").isin(back))
        return bool(back) and self._publish(lambda history, only: self.write_version(rows, history), back, again=True)

    def replace(self, clean: DataFrame, landings: dict[int, str]) -> bool:
        """Put batches that were landed anew in the place of their earlier landings."""
        again = sorted(landings)
        return bool(again) and self._publish(self._replacing(clean, set(again), again), again, landings=landings, again=True)

    def _replacing(self, clean: DataFrame, gone: set[int], anew: Iterable[int]) -> Callable:
        """Prepare months without the rows stored from ``gone``, with new rows of ``anew``."""
        def prepare(history, only):
            live = _committed(history) - _withdrawn(history) - gone
            lost = self._read_current(history).where(F.col("_batch_id").isin(*gone)).select(*SALE_KEY, "sale_month")
            months = _distinct_months(lost)
            # All copies of a sale share its month: other months needn't meet the lost sales.
            new = conform(clean)
            near = _month_of(new).where(F.col("sale_month").isin(*months)).drop("sale_month")
            same = [F.col(f"c.{k}").eqNullSafe(F.col(f"l.{k}")) for k in SALE_KEY]
            copies = near.where(F.col("_batch_id").isin(*live)).alias("c").join(lost.alias("l"), same, "left_semi")
            if anew:
                rows = new.where(F.col("_batch_id").isin(*anew))
                months, copies = months | _distinct_months(_month_of(rows)), copies.unionByName(rows)
            return self.write_version(copies, history, months, gone) if months else {}

        return prepare


def _entry(batches: list[int], months: dict[date, str], withdrawn=(), landings=None, whole: bool = True) -> dict:
    """A commit as the log keeps it."""
    months, now = {str(m): v for m, v in months.items()}, datetime.now(timezone.utc).isoformat()
    return {"batches": batches, "withdrawn": list(withdrawn), "months": months, "landings": landings or {}, "at": now, "whole": whole}


def _looked_up(numbers: dict, key: Column) -> Column:
    """The number that ``key`` has in a small dictionary."""
    pairs = [F.lit(x) for pair in numbers.items() for x in pair]
    return (F.create_map(*pairs)[key] if pairs else F.lit(None)).cast("bigint")


def _committed(history: list[Commit]) -> set[int]:
    return {b for c in history for b in c.batches}


def _withdrawn(history: list[Commit]) -> set[int]:
    """Batches whose last mention in the log is a withdrawal."""
    out: set[int] = set()
    for c in history:
        out = (out - set(c.batches)) | set(c.withdrawn)
    return out
