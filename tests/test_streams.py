"""Streaming jobs over a change feed that arrives as several files: results equal the batch
answer, and a query restarted from its checkpoint neither loses nor re-applies rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.jobs.oracle import reference_sql
from lakeload.operators.history import snapshot_init
from lakeload.operators.relational import stamp_audit
from lakeload.plans.bronze import SPECS
from lakeload.plans.silver import clean_orders
from lakeload.schemas import ORDER_CHANGES_SCHEMA
from lakeload.sources.storage import Warehouse
from lakeload.streaming import changes as streams
from tests.conftest import assert_same_rows, data_dir, duck

SQL = reference_sql()


def _write_days(spark, shuffled):
    source = data_dir("sf0.001")
    changes = spark.read.parquet(f"{source}/order_changes.parquet")
    days = sorted(r[0] for r in changes.select(F.to_date("captured_at")).distinct().collect())
    if shuffled:
        random.Random(5).shuffle(days)
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for i, day in enumerate(days):
        part = changes.where(F.to_date("captured_at") == F.lit(day))
        part.coalesce(1).write.parquet(f"{folder}/day={i:03d}")
        time.sleep(0.01)
    return folder, len(days)


@pytest.fixture(scope="module")
def feed_dir(spark):
    """The change feed split into one file per capture day, written oldest day first."""
    return _write_days(spark, shuffled=False)


@pytest.fixture(scope="module")
def shuffled_dir(spark):
    """The same files, delivered in any order."""
    return _write_days(spark, shuffled=True)


def _feed(spark, folder, per_batch):
    return streams.read_feed(spark, f"{folder}/day=*", max_files_per_trigger=per_batch)


def _stage(folder, count):
    """A folder holding the first ``count`` day files (as links), to stop the feed part-way."""
    staged = tempfile.mkdtemp(prefix="run-stage-", dir="/tmp")
    for name in sorted(os.listdir(folder))[:count]:
        os.symlink(os.path.join(folder, name), os.path.join(staged, name))
    return staged


def test_current_state_over_many_batches_with_restart(spark, feed_dir):
    folder, days = feed_dir
    source = data_dir("sf0.001")
    warehouse = Warehouse.fresh(spark, "stream-upsert-test")
    checkpoint = f"{warehouse.root}/_checkpoints/upsert"
    initial = spark.read.parquet(f"{source}/shop_orders.parquet").withColumn("captured_at", F.lit(None).cast("timestamp_ntz"))
    staged = _stage(folder, days // 2)
    streams.stream_current_state(warehouse, _feed(spark, staged, 3), initial, checkpoint)
    for name in sorted(os.listdir(folder))[days // 2:]:
        os.symlink(os.path.join(folder, name), os.path.join(staged, name))
    out = streams.stream_current_state(warehouse, _feed(spark, staged, 3), initial, checkpoint)
    assert_same_rows(out.select(*initial.columns), duck(source), SQL["order_changes_stream_upsert"])
    again = streams.stream_current_state(warehouse, _feed(spark, staged, 3), initial, checkpoint)
    assert again.count() == out.count()


def test_dedup_is_exactly_once_across_restarts(spark, feed_dir):
    folder, days = feed_dir
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-dedup-", dir="/tmp")
    staged = _stage(folder, days // 3)
    streams.stream_dedup(spark, _feed(spark, staged, 2), f"{root}/out", f"{root}/ckpt")
    for name in sorted(os.listdir(folder))[days // 3:]:
        os.symlink(os.path.join(folder, name), os.path.join(staged, name))
    out = streams.stream_dedup(spark, _feed(spark, staged, 2), f"{root}/out", f"{root}/ckpt")
    assert_same_rows(out, duck(source), SQL["order_changes_stream_dedup"])


def test_history_over_many_batches(spark, feed_dir):
    folder, _ = feed_dir
    source = data_dir("sf0.001")
    warehouse = Warehouse.fresh(spark, "stream-history-test")
    orders = spark.read.parquet(f"{source}/shop_orders.parquet")
    initial = snapshot_init(clean_orders(stamp_audit(SPECS["orders"].build({"orders": orders}), "2026-03-27 00:30:00")), "order_id")
    out = streams.stream_history(warehouse, _feed(spark, folder, 4), initial, f"{warehouse.root}/_checkpoints/h")
    assert_same_rows(out, duck(source), SQL["fact_orders_stream_history"])


def test_status_counts_over_many_batches(spark, feed_dir):
    folder, _ = feed_dir
    source = data_dir("sf0.001")
    warehouse = Warehouse.fresh(spark, "stream-counts-test")
    out = streams.stream_status_counts(warehouse, _feed(spark, folder, 3), f"{warehouse.root}/_checkpoints/c")
    assert_same_rows(out, duck(source), SQL["order_status_stream_counts"])


def test_quarantine_over_many_batches(spark, feed_dir):
    folder, _ = feed_dir
    source = data_dir("sf0.001")
    warehouse = Warehouse.fresh(spark, "stream-quarantine-test")
    orders = spark.read.parquet(f"{source}/shop_orders.parquet")
    out = streams.stream_quarantine(warehouse, _feed(spark, folder, 5), orders, f"{warehouse.root}/_checkpoints/q")
    assert_same_rows(out, duck(source), SQL["order_changes_quarantine"])


def test_quarantine_skips_copies_but_keeps_late_arrivals(spark):
    """Two feed files: the second re-delivers a row of the first and brings a row captured earlier
    than one already checked. The copy is skipped; the late arrival is judged by its capture time."""
    t = dt.datetime(2026, 4, 1, 0, 30)
    h = dt.timedelta(hours=1)
    # made-up change rows for the test
    first = [("A", 1, None, t - 30 * h, None, "Pending", t - 10 * h, t), ("A", 1, None, t - 30 * h, None, "Completed", t + 10 * h, t + 24 * h)]
    second = [first[0], ("A", 1, None, t - 30 * h, None, "Pending", t - 5 * h, t + 12 * h)]
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    spark.createDataFrame(first, ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/day=000")
    time.sleep(0.05)
    spark.createDataFrame(second, ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/day=001")
    exported = spark.createDataFrame(
        [("A", 1, None, t - 30 * h, None, "Pending", t - 20 * h)], StructType(ORDER_CHANGES_SCHEMA.fields[:7])
    )
    warehouse = Warehouse.fresh(spark, "quarantine-order-test")
    out = streams.stream_quarantine(warehouse, _feed(spark, folder, 1), exported, f"{warehouse.root}/_checkpoints/q")
    rows = sorted((r.captured_at, r.reason) for r in out.collect())
    assert rows == [(t, None), (t + 12 * h, None), (t + 24 * h, None)]


def _initial_orders(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet")
    return orders, orders.withColumn("captured_at", F.lit(None).cast("timestamp_ntz"))


def _initial_history(orders):
    bronze = stamp_audit(SPECS["orders"].build({"orders": orders}), "2026-03-27 00:30:00")
    return snapshot_init(clean_orders(bronze), "order_id")


@pytest.mark.parametrize("name", ["order_status_stream_counts", "order_changes_quarantine", "order_changes_stream_upsert"])
def test_files_in_any_order_then_a_new_checkpoint(spark, shuffled_dir, name):
    """Files delivered in any order give the same rows, and so does reading them all again into the
    same table with a new checkpoint, whose batches are numbered from 0."""
    orders, initial = _initial_orders(spark)
    warehouse = Warehouse.fresh(spark, "any-order-test")
    run = {
        "order_status_stream_counts": lambda feed, c: streams.stream_status_counts(warehouse, feed, c),
        "order_changes_quarantine": lambda feed, c: streams.stream_quarantine(warehouse, feed, orders, c),
        "order_changes_stream_upsert": lambda feed, c: streams.stream_current_state(warehouse, feed, initial, c),
    }[name]
    folder, days = shuffled_dir
    columns = [f.name for f in run(_feed(spark, _stage(folder, days // 2), 8), f"{warehouse.root}/_checkpoints/a").schema]
    out = run(_feed(spark, folder, 12), f"{warehouse.root}/_checkpoints/b")
    assert_same_rows(out.select(*columns), duck(data_dir("sf0.001")), SQL[name])


def test_history_with_a_new_checkpoint(spark, feed_dir):
    folder, days = feed_dir
    orders, _ = _initial_orders(spark)
    warehouse = Warehouse.fresh(spark, "history-again-test")
    history = _initial_history(orders)
    streams.stream_history(warehouse, _feed(spark, _stage(folder, days // 2), 10), history, f"{warehouse.root}/_checkpoints/a")
    out = streams.stream_history(warehouse, _feed(spark, folder, 10), history, f"{warehouse.root}/_checkpoints/b")
    assert_same_rows(out, duck(data_dir("sf0.001")), SQL["fact_orders_stream_history"])


def test_a_late_row_changes_an_earlier_verdict(spark):
    """Made-up rows: the second file brings a row captured before that of the first, with a newer
    update time, so the first row turns out to go backwards."""
    t = dt.datetime(2026, 4, 2)
    h = dt.timedelta(hours=1)
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for i, row in enumerate([("A", 1, None, t, None, "Pending", t - 9 * h, t), ("A", 1, None, t, None, "Pending", t - 8 * h, t - 2 * h)]):
        spark.createDataFrame([row], ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/day={i:03d}")
        time.sleep(0.05)
    exported = spark.createDataFrame([], ORDER_CHANGES_SCHEMA).drop("captured_at")
    warehouse = Warehouse.fresh(spark, "late-verdict-test")
    out = streams.stream_quarantine(warehouse, _feed(spark, folder, 1), exported, f"{warehouse.root}/_checkpoints/q")
    assert sorted((r.captured_at, r.reason) for r in out.collect()) == [(t - 2 * h, None), (t, "backwards")]


def test_dedup_with_a_state_horizon(spark, feed_dir):
    folder, _ = feed_dir
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-dedup-h-", dir="/tmp")
    out = streams.stream_dedup(spark, _feed(spark, folder, 2), f"{root}/out", f"{root}/ckpt", horizon="7 days")
    assert_same_rows(out, duck(source), SQL["order_changes_stream_dedup"])
