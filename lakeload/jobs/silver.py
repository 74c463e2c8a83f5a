"""Silver jobs: the first snapshot of each fact, their histories over later runs, and views over
the orders history (current state, point in time, integrity, status transitions)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import SOURCE_SYSTEM
from lakeload.functions.time import ts
from lakeload.jobs.bronze import CATCH_UP_RUN, CATCH_UP_SINCE, FIRST_LOAD, daily_order_batches, replay_orders
from lakeload.jobs.common import order_changes, order_times, source_frames
from lakeload.jobs.orders import complete_pending
from lakeload.operators.history import (
    advance_many, as_of, current_versions, integrity_problems, merge_late, transitions, value_by_day,
)
from lakeload.plans.bronze import BRONZE, SPECS, load_table, stage_order_times
from lakeload.plans.silver import FACTS, SILVER, clean_orders, open_table, read_history, snapshot_fact, write_history
from lakeload.sources.storage import Warehouse

# Bulk completion between the two loads of the status-history scenario.
COMPLETION_CLOCK = _dt.datetime(2026, 4, 1, 0, 0)
SECOND_RUN = _dt.datetime(2026, 4, 1, 0, 30)
SECOND_SINCE = _dt.datetime(2026, 3, 31, 0, 0)
# Instant of the point-in-time view.
AS_OF = _dt.datetime(2026, 4, 15, 0, 0)


def _init(spark: SparkSession, source_dir: str, fact: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"{fact}-init")
    spec = FACTS[fact]
    load_table(warehouse, SPECS[spec.bronze_table], source_frames(spark, source_dir), FIRST_LOAD, mode="refresh")
    return snapshot_fact(warehouse, fact, FIRST_LOAD)


def fact_orders_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """First silver snapshot of orders: cleaned, typed, each row the open version of its order."""
    return _init(spark, source_dir, "fact_orders")


def fact_order_items_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """First silver snapshot of order lines, keyed by line id, repeated lines kept."""
    return _init(spark, source_dir, "fact_order_items")


def fact_shipping_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """First silver snapshot of shipments, courier and status cleaned to one spelling."""
    return _init(spark, source_dir, "fact_shipping")


def _two_runs(spark: SparkSession, source_dir: str, fact: str) -> DataFrame:
    src = source_frames(spark, source_dir)
    spec = FACTS[fact]
    bronze_spec = SPECS[spec.bronze_table]
    warehouse = Warehouse.fresh(spark, f"{fact}-history")
    load_table(warehouse, bronze_spec, src, FIRST_LOAD, mode="refresh")
    snapshot_fact(warehouse, fact, FIRST_LOAD)
    times = order_times(src["orders"], order_changes(spark, source_dir))
    later = dict(src, orders=stage_order_times(warehouse, times, CATCH_UP_RUN, CATCH_UP_SINCE, [bronze_spec.name]))
    load_table(warehouse, bronze_spec, later, CATCH_UP_RUN, since=CATCH_UP_SINCE)
    warehouse.unstage("order_times", CATCH_UP_RUN)
    return snapshot_fact(warehouse, fact, CATCH_UP_RUN)


def fact_order_items_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of order lines over a first load and a catch-up run: a line gets a new version when
    its order's inherited update time advances."""
    return _two_runs(spark, source_dir, "fact_order_items")


def fact_shipping_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of shipments over a first load and a catch-up run."""
    return _two_runs(spark, source_dir, "fact_shipping")


def _daily_history(spark: SparkSession, source_dir: str, skipped_day=None, warehouse: Warehouse | None = None) -> DataFrame:
    src = source_frames(spark, source_dir)
    warehouse = warehouse or Warehouse.fresh(spark, "fact-orders-history")
    load_table(warehouse, SPECS["orders"], src, FIRST_LOAD, mode="refresh")
    first = snapshot_fact(warehouse, "fact_orders", FIRST_LOAD)
    changes = order_changes(spark, source_dir)
    batches = daily_order_batches(changes)
    if skipped_day is not None:
        batches = _with_next_day(batches, changes, skipped_day)
    bronze_rows = SPECS["orders"].build({"orders": batches}, extra=["run_day"]).withColumns(
        {
            "_ingested_at": F.timestamp_add("MINUTE", F.lit(30), F.col("run_day").cast("timestamp_ntz")),
            "_source_system": F.lit(SOURCE_SYSTEM),
        }
    )
    events = clean_orders(bronze_rows, extra=["run_day"])
    history = advance_many(first, events, "order_id", ["run_day"])
    last = changes.agg(F.max("captured_at")).first()[0]
    run_at = FIRST_LOAD if last is None else _dt.datetime(last.year, last.month, last.day, 0, 30)
    return write_history(warehouse, "fact_orders", history, max(run_at, FIRST_LOAD + _dt.timedelta(days=1)), closed_before=False)


def _with_next_day(batches: DataFrame, changes: DataFrame, day) -> DataFrame:
    """The batches as the history sees them when the silver run of ``day`` is skipped: the next captured day's run
    compares bronze as it then stands, so an order merged on both days shows its later row only."""
    day, captured = F.lit(str(day)).cast("date"), F.to_date("captured_at")
    following = changes.where(captured > day).agg(F.min(captured)).first()[0]
    if following is None:
        return batches.where(F.col("run_day") != day)
    held = batches.where(F.col("run_day") == day)
    replaced = batches.where(F.col("run_day") == F.lit(following)).select("order_id")
    return batches.where(F.col("run_day") != day).unionByName(held.join(replaced, "order_id", "left_anti").select(*batches.columns))


def fact_orders_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of orders over the first load and every captured day's run, in day order.

    Each daily run merges its batch into bronze and advances the history over all of bronze; only
    orders in that day's batch can change, so all runs are applied in one window pass over the
    batches (see :func:`lakeload.operators.history.advance_many`) instead of one rewrite per day.
    """
    return _daily_history(spark, source_dir)


CURRENT_COLUMNS = ["order_id", "user_id", "address_id", "order_date", "total_amount", "order_status", "updated_at"]


def fact_orders_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order: its open version in the orders history."""
    return current_versions(_daily_history(spark, source_dir)).select(*CURRENT_COLUMNS, "valid_from")


def fact_orders_as_of(spark: SparkSession, source_dir: str, instant=AS_OF) -> DataFrame:
    """Each order's version valid at ``instant`` (half-open validity intervals)."""
    return as_of(_daily_history(spark, source_dir), instant).select(*CURRENT_COLUMNS, "valid_from", "valid_to")


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose history breaks an invariant (open_count, chain, empty); none when correct."""
    return integrity_problems(_daily_history(spark, source_dir), "order_id")


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How orders move between cleaned statuses across consecutive versions of their history."""
    return transitions(_daily_history(spark, source_dir), "order_id", "order_status")


def order_status_history_two_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's status history after a first load, a bulk completion of 100 pending orders in
    the source, and a second, incremental load (upsert of the rows changed since the cutoff, then
    one history advance)."""
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "order-status-history")
    spec = SPECS["orders"]
    load_table(warehouse, spec, src, FIRST_LOAD, mode="refresh")
    snapshot_fact(warehouse, "fact_orders", FIRST_LOAD)
    changed_source = complete_pending(src["orders"], clock=COMPLETION_CLOCK).drop("changed")
    load_table(warehouse, spec, dict(src, orders=changed_source), SECOND_RUN, since=SECOND_SINCE)
    return snapshot_fact(warehouse, "fact_orders", SECOND_RUN)


def fact_orders_restart_history(spark: SparkSession, source_dir: str, skipped_day: str = "2026-04-19") -> DataFrame:
    """Type-2 history of orders over all daily runs when the silver run of one day was skipped, as after a failed
    bronze load, and the next captured day's run caught up."""
    warehouse = Warehouse.fresh(spark, "fact-orders-restart")
    history = _daily_history(spark, source_dir, skipped_day, warehouse)
    # Bronze loads every day, the skipped one too.
    first = warehouse.read(BRONZE, "orders", before_run=FIRST_LOAD + _dt.timedelta(days=1))
    last = warehouse.committed_stamp(SILVER, open_table("fact_orders"))
    warehouse.write(replay_orders(first, order_changes(spark, source_dir)), BRONZE, "orders", _dt.datetime.strptime(last, "%Y%m%dT%H%M%S%f"))
    return history


def orders_by_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order backlog: how many orders, worth how much, stood in each status at the start of every day from the day
    after the first load to the last captured day."""
    history = _daily_history(spark, source_dir)
    last = order_changes(spark, source_dir).agg(F.max("captured_at")).first()[0]
    first = FIRST_LOAD.date() + _dt.timedelta(days=1)
    days = value_by_day(history, "order_status", "total_amount", first, last.date() if last else first - _dt.timedelta(days=1))
    return days.select("day", "order_status", F.col("keys").alias("orders"), F.col("amount").alias("total_amount"))


def repair_orders_history(warehouse: Warehouse, changes: DataFrame, run_at) -> DataFrame:
    """Merge order changes, however late and in whatever order they arrive, into the stored orders history and return
    it whole. Closed versions can change, so the history is one table that each repair replaces; the first
    repair starts from the snapshot's history. Rows of the first load come before captured ones of the same time."""
    stored = warehouse.read(SILVER, "fact_orders", before_run=run_at)
    history = read_history(warehouse, "fact_orders") if stored is None else stored
    rows = SPECS["orders"].build({"orders": changes}, extra=["captured_at"]).withColumns(
        {"_ingested_at": F.col("captured_at"), "_source_system": F.lit(SOURCE_SYSTEM)})
    prefer = [F.col("_ingested_at") != ts(FIRST_LOAD), F.col("_ingested_at")]
    return warehouse.write(merge_late(history, clean_orders(rows), "order_id", prefer), SILVER, "fact_orders", run_at)


def fact_orders_late_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of orders in which every captured change has its place in time, however late it arrived."""
    warehouse = Warehouse.fresh(spark, "fact-orders-late")
    load_table(warehouse, SPECS["orders"], source_frames(spark, source_dir), FIRST_LOAD, mode="refresh")
    snapshot_fact(warehouse, "fact_orders", FIRST_LOAD)
    return repair_orders_history(warehouse, order_changes(spark, source_dir), CATCH_UP_RUN)
