"""The month-partitioned sales store: batch-by-batch merging, replays and restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from deedstream.operators import cleaning, dedupe
from deedstream.plans.store import SALES_COLUMNS, SalesStore, conform
from deedstream.schema import ARRIVAL, SALE_KEY
from deedstream.session import shared_root

from .test_golden import COLS, ROWS


def _root(spark):
    return f"{shared_root(spark)}/store-test-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SALES_COLUMNS).collect())


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_sales(spark.createDataFrame(ROWS, COLS))


def test_batch_by_batch_equals_one_merge(spark, clean):
    store = SalesStore(spark, _root(spark))
    assert store.merge_batches(clean, [2, 1]) == [1, 2]
    assert _rows(store.read()) == _rows(conform(dedupe.keep_latest(clean)))
    stored = store.read_stored().collect()
    assert all(r.sale_month.day == 1 and r.sale_month.month == r.sale_date.month for r in stored)


def test_replaying_committed_batches_changes_nothing(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge_batches(clean, [1, 2])
    before = _rows(store.read())
    commits = len(store.history())
    assert store.merge_batches(clean, [1, 2]) == []
    assert _rows(store.read()) == before
    assert len(store.history()) == commits


def test_a_stop_before_the_commit_changes_nothing(spark, clean):
    root = _root(spark)
    store = SalesStore(spark, root)
    store.merge_batches(clean, [1])
    before = _rows(store.read())
    # Stop after writing the months of batch 2, before making them current.
    store.write_version(clean.where("_batch_id = 2"), store.history())
    assert _rows(SalesStore(spark, root).read()) == before
    assert SalesStore(spark, root).read_changes().where("_batch_id = 2").isEmpty()
    restarted = SalesStore(spark, root)
    assert restarted.merge_batches(clean, [1, 2]) == [2]
    assert _rows(restarted.read()) == _rows(conform(dedupe.keep_latest(clean)))


def test_change_feed(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge_batches(clean, [1, 2])
    changes = store.read_changes().collect()
    inserts = [c for c in changes if c.change == "insert"]
    assert len(inserts) == store.read().count()
    updates = [c for c in changes if c.change == "update"]
    assert [(u._batch_id, u.block, u.lot, u.new_row_pos, u.old_batch_id, u.old_row_pos) for u in updates] == [
        (2, "1", "1", 0, 1, 0)
    ]
    # A sale repeated inside one batch (J, K) yields one change row.
    assert sum(1 for c in changes if c.block is None) == 1


def test_two_writers_keep_both_batches(spark, clean):
    """Each writer prepares its months before the other one commits; both commit them."""
    root = _root(spark)
    one, two = SalesStore(spark, root), SalesStore(spark, root)
    write, met = one.write_version, []

    def write_then_lose(new, history, *args):
        months = write(new, history, *args)
        if not met:  # the other writer commits in between
            met.append(two.merge(clean.where("_batch_id = 2"), [2]))
        return months

    one.write_version = write_then_lose
    assert one.merge(clean.where("_batch_id = 1"), [1])
    assert met == [True]
    assert [c.batches for c in two.history()] == [[2], [1]]
    assert _rows(two.read()) == _rows(conform(dedupe.keep_latest(clean)))


def test_a_batch_is_committed_by_one_writer_only(spark, clean):
    root = _root(spark)
    one, two = SalesStore(spark, root), SalesStore(spark, root)
    write = one.write_version

    def write_then_lose(*args):
        two.merge(clean.where("_batch_id = 1"), [1])
        return write(*args)

    one.write_version = write_then_lose
    assert not one.merge(clean.where("_batch_id = 1"), [1])
    assert [c.batches for c in one.history()] == [[1]]


def test_withdrawing_and_readmitting_a_batch(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge_batches(clean, [1, 2])
    whole, first = _rows(store.read()), _rows(conform(dedupe.keep_latest(clean.where("_batch_id = 1"))))
    assert store.withdraw(clean, [2, 77])
    assert _rows(store.read()) == first
    assert not store.withdraw(clean, [2])
    assert store.merge_batches(clean, [1, 2]) == []
    assert _rows(store.read()) == first
    assert {r.change for r in store.changed_rows(store.history()[-1:]).selectExpr("_change as change").collect()} == {"delete", "update"}
    assert store.readmit(clean, [2])
    assert _rows(store.read()) == whole
    assert _rows(store.read(as_of=3)) == first


def test_a_batch_landed_anew_replaces_its_first_landing(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge_batches(clean, [1, 2])
    anew = clean.where("_batch_id = 1 or _row_pos > 0").withColumn("zip_code", F.lit("10001"))
    assert store.replace(anew, {2: "second landing"})
    expected = clean.where("_batch_id = 1").unionByName(anew.where("_batch_id = 2"))
    # Sales of batch 1 that get their row back have the text of the rows given.
    got, wanted = (df.select(*SALE_KEY, *ARRIVAL) for df in (store.read(), dedupe.keep_latest(expected)))
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))
    assert store.history()[-1].landings == {2: "second landing"}


def test_batches_store_only_what_they_change(spark, clean):
    root = _root(spark)
    store = SalesStore(spark, root)
    store.merge_batches(clean, [1, 2])
    written = spark.read.option("recursiveFileLookup", True).parquet(root)
    assert written.count() == store.read_changes().count()


def test_batches_that_meet_another_commit_are_merged_again(spark, clean):
    root = _root(spark)
    one, two = SalesStore(spark, root), SalesStore(spark, root)
    write, met = one.write_changes, []

    def write_then_lose(new, history):
        months = write(new, history)
        if not met:  # the other writer commits in between
            met.extend(two.merge_batches(clean, [1]))
        return months

    one.write_changes = write_then_lose
    assert one.merge_batches(clean, [1, 2]) == [2]
    assert met == [1]
    assert _rows(two.read()) == _rows(conform(dedupe.keep_latest(clean)))
    updates = one.read_changes().where("change = 'update'").collect()
    assert [(u._batch_id, u.old_batch_id) for u in updates] == [(2, 1)]


def test_whole_months_and_later_changes_are_read_together(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge(clean.where("_batch_id = 1"), [1])
    store.merge_batches(clean, [2])
    whole = _rows(store.read())
    assert whole == _rows(conform(dedupe.keep_latest(clean)))
    assert store.withdraw(clean, [2])
    assert _rows(store.read()) == _rows(conform(dedupe.keep_latest(clean.where("_batch_id = 1"))))
    assert _rows(store.read(as_of=2)) == whole


def test_reading_only_the_columns_needed(spark, clean):
    store = SalesStore(spark, _root(spark))
    store.merge(clean.where("_batch_id = 1"), [1])
    store.merge_batches(clean, [2])
    narrow = store.read(needed=["zip_code"])
    assert set(narrow.columns) == {*SALE_KEY, *ARRIVAL, "zip_code"}
    assert sorted(map(str, narrow.collect())) == sorted(map(str, store.read().select(*narrow.columns).collect()))
