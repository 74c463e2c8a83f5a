"""Bronze jobs: full loads of each source table, the daily orders upsert, catch-up runs, the
replay of every daily run, the load-mode decision and the whole-layer load."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.config import FIRST_RUN_AT, SOURCE_SYSTEM
from lakeload.functions.time import day_start, ts
from lakeload.jobs.common import (
    current_orders,
    day_extract,
    order_changes,
    run_time,
    since_for,
    source_frames,
)
from lakeload.operators.merge import upsert, upsert_source_columns
from lakeload.operators.relational import latest_per_key, stamp_audit
from lakeload.plans.bronze import BRONZE, SPECS, load_bronze, load_mode, load_report, load_table
from lakeload.sources.storage import Warehouse

FIRST_LOAD = _dt.datetime.fromisoformat(FIRST_RUN_AT)
# The day after the first load: the first incremental run.
FIRST_INCREMENTAL_DAY = "2026-03-28"
# Catch-up run after a long stop: run time and watermark cutoff.
CATCH_UP_RUN = _dt.datetime(2026, 5, 1, 0, 30)
CATCH_UP_SINCE = _dt.datetime(2026, 3, 27, 0, 0)
# Split of the users table into a first load and an incremental run.
USERS_SPLIT = _dt.datetime(2026, 1, 1, 0, 0)


def _full_load(spark: SparkSession, source_dir: str, table: str, run_at=FIRST_LOAD) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"bronze-{table}")
    load_table(warehouse, SPECS[table], source_frames(spark, source_dir), run_at, mode="refresh")
    return warehouse.read(BRONZE, table)


def bronze_users_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of users into bronze with audit columns (values uncleaned)."""
    return _full_load(spark, source_dir, "users")


def bronze_user_addresses_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of addresses, each with its user's created and updated times; keyed by address."""
    return _full_load(spark, source_dir, "user_addresses")


def bronze_brands_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands are reloaded whole on every run: they have no change timestamp."""
    return _full_load(spark, source_dir, "brands")


def bronze_categories_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories are reloaded whole on every run, names kept as they are."""
    return _full_load(spark, source_dir, "categories")


def bronze_products_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products are reloaded whole on every run, base price as double."""
    return _full_load(spark, source_dir, "products")


def bronze_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First full load of orders, total as double, in the bronze column order."""
    return _full_load(spark, source_dir, "orders")


def bronze_order_items_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of order lines, each inheriting its order's updated_at as change watermark."""
    return _full_load(spark, source_dir, "order_items")


def bronze_payments_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of payments, each inheriting its order's updated_at as change watermark."""
    return _full_load(spark, source_dir, "payments")


def bronze_shipping_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of shipments, cost as double, inheriting the order's updated_at."""
    return _full_load(spark, source_dir, "shipping")


def _orders_upsert(spark: SparkSession, source_dir: str, day, own_columns_only: bool) -> DataFrame:
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "bronze-orders-upsert")
    spec = SPECS["orders"]
    load_table(warehouse, spec, src, FIRST_LOAD, mode="refresh")
    batch = {"orders": day_extract(order_changes(spark, source_dir), day)}
    run_at = run_time(day)
    mode = load_mode(spec, warehouse, run_at)
    columns = src["orders"].columns if own_columns_only else None
    load_table(warehouse, spec, batch, run_at, since=since_for(day), columns=columns, mode=mode)
    return warehouse.read(BRONZE, "orders")


def bronze_orders_upsert(spark: SparkSession, source_dir: str, day: str = FIRST_INCREMENTAL_DAY) -> DataFrame:
    """The daily orders run for ``day``: merge that day's captured order images changed since the
    previous midnight into the first load, by order_id (overwrite or insert, no deletes)."""
    return _orders_upsert(spark, source_dir, day, own_columns_only=False)


def bronze_orders_upsert_own_columns(spark: SparkSession, source_dir: str, day: str = FIRST_INCREMENTAL_DAY) -> DataFrame:
    """The daily orders upsert restricted to the source table's own columns: audit columns keep
    their old values on update and are NULL on insert."""
    return _orders_upsert(spark, source_dir, day, own_columns_only=True)


def bronze_users_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two runs over users: a full load of the users changed before a split time, then an upsert
    of those changed since. Equals one full load up to audit times (NULL watermarks never load)."""
    src = source_frames(spark, source_dir)
    users = src["users"]
    warehouse = Warehouse.fresh(spark, "bronze-users-incremental")
    spec = SPECS["users"]
    first = dict(src, users=users.where(F.col("updated_at") < ts(USERS_SPLIT)))
    load_table(warehouse, spec, first, USERS_SPLIT + _dt.timedelta(minutes=30), mode="refresh")
    # Run 2 is an incremental run even if run 1 found no rows: users without a watermark never load.
    load_table(warehouse, spec, src, FIRST_LOAD, since=USERS_SPLIT, mode="upsert")
    return warehouse.read(BRONZE, "users")


def _catch_up(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, f"bronze-{table}-catch-up")
    spec = SPECS[table]
    load_table(warehouse, spec, src, FIRST_LOAD, mode="refresh")
    later = dict(src, orders=current_orders(src["orders"], order_changes(spark, source_dir)))
    load_table(warehouse, spec, later, CATCH_UP_RUN, since=CATCH_UP_SINCE)
    return warehouse.read(BRONZE, table)


def bronze_order_items_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catch-up run for order lines after skipped days: lines whose current order changed since
    the cutoff are re-merged carrying the order's new updated_at."""
    return _catch_up(spark, source_dir, "order_items")


def bronze_shipping_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catch-up run for shipments: those whose current order changed since the cutoff are
    re-merged carrying the order's new updated_at."""
    return _catch_up(spark, source_dir, "shipping")


def bronze_payments_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catch-up run for payments: those whose current order changed since the cutoff are
    re-merged carrying the order's new updated_at."""
    return _catch_up(spark, source_dir, "payments")


def daily_order_batches(changes: DataFrame, days_back: int = 1) -> DataFrame:
    """Every daily orders batch at once: per capture day and order, the latest image captured that
    day, kept when its updated_at is at or after the midnight ``days_back`` days before. Adds
    ``run_day`` (date)."""
    day = F.to_date("captured_at")
    per_day = latest_per_key(changes.withColumn("run_day", day), ["run_day", "order_id"], ["captured_at"])
    since = F.timestamp_add("DAY", F.lit(-days_back), F.col("run_day").cast("timestamp_ntz"))
    return per_day.where(F.col("updated_at") >= since)


def replay_orders(first_load: DataFrame, changes: DataFrame, days_back: int = 1) -> DataFrame:
    """The bronze orders table after applying every daily run, in day order, to ``first_load``.

    Every run overwrites matched orders unconditionally, so after all runs an order holds the row
    of the last day whose batch contained it, ingested at that day's run time, and otherwise its
    first-load row. That is computed in one pass (latest day per order, then one merge) instead of
    rewriting the table once per day; the result is the same table.
    """
    batches = daily_order_batches(changes, days_back)
    last = latest_per_key(batches, "order_id", ["run_day"])
    ingested = F.timestamp_add("MINUTE", F.lit(30), F.col("run_day").cast("timestamp_ntz"))
    rows = SPECS["orders"].build({"orders": last}, extra=["run_day"]).withColumns(
        {"_ingested_at": ingested, "_source_system": F.lit(SOURCE_SYSTEM)}
    )
    return upsert(first_load, rows.select(*first_load.columns), "order_id", validate=False)


def bronze_orders_daily_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders after replaying every captured day's run, in order, from the first load, as
    after a long stop. Late rows older than their run's cutoff are lost, as the daily filter does."""
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "bronze-orders-replay")
    load_table(warehouse, SPECS["orders"], src, FIRST_LOAD, mode="refresh")
    first = warehouse.read(BRONZE, "orders")
    changes = order_changes(spark, source_dir)
    last_day = changes.agg(F.max("captured_at")).first()[0]
    out = replay_orders(first, changes)
    warehouse.write(out, BRONZE, "orders", run_time(day_start(last_day)) if last_day else FIRST_LOAD)
    return warehouse.read(BRONZE, "orders")


def replay_changing_source(warehouse: Warehouse, orders: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Bronze orders after a first load of ``orders`` and all daily runs over ``feeds``, while the source gains and
    loses columns. Each of ``feeds`` holds the changes captured while the source had one set of columns, oldest first.

    Within such a span the last write of an order sets all columns that the source then had, so one merge a span gives
    the rows of one merge a day."""
    money = lambda df: df.withColumn("total_amount", F.col("total_amount").cast("double")) if "total_amount" in df.columns else df
    bronze = warehouse.write(stamp_audit(money(orders), FIRST_LOAD), BRONZE, "orders", FIRST_LOAD)
    for changes in feeds:
        last_day = changes.agg(F.max("captured_at")).first()[0]
        if last_day is None:
            continue
        last = latest_per_key(daily_order_batches(changes), "order_id", ["run_day"])
        ingested = F.timestamp_add("MINUTE", F.lit(30), F.col("run_day").cast("timestamp_ntz"))
        rows = money(stamp_audit(last, ingested)).drop("captured_at", "run_day")
        bronze = warehouse.write(upsert_source_columns(bronze, rows, "order_id"), BRONZE, "orders", run_time(day_start(last_day)))
    return bronze


def bronze_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that differ between bronze after all daily runs and the source's latest state:
    'missing' (only in the source), 'extra' (only in bronze) or 'different' (a value differs)."""
    src = source_frames(spark, source_dir)
    state = current_orders(src["orders"], order_changes(spark, source_dir))
    bronze = bronze_orders_daily_replay(spark, source_dir)
    compared = ["user_id", "address_id", "order_date", "total_amount", "order_status", "updated_at"]
    s = state.select("order_id", *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("__in_s"))
    b = bronze.select("order_id", *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("__in_b"))
    j = s.join(b, "order_id", "full_outer")
    differs = None
    for c in compared:
        left = F.col(f"s_{c}").cast("double") if c == "total_amount" else F.col(f"s_{c}")
        right = F.col(f"b_{c}").cast("double") if c == "total_amount" else F.col(f"b_{c}")
        d = ~left.eqNullSafe(right)
        differs = d if differs is None else differs | d
    issue = (
        F.when(F.col("__in_b").isNull(), F.lit("missing"))
        .when(F.col("__in_s").isNull(), F.lit("extra"))
        .when(differs, F.lit("different"))
    )
    return j.select("order_id", issue.alias("issue")).where(F.col("issue").isNotNull())


MODE_SCHEMA = T.StructType(
    [T.StructField("run", T.IntegerType()), T.StructField("table_name", T.StringType()), T.StructField("mode", T.StringType())]
)


def _raise_failures(results) -> None:
    """Stop with the errors of all tables that failed to load."""
    failed = [r for r in results if r.status == "failed"]
    if failed:
        raise RuntimeError("; ".join(f"{r.table_name}: {r.error}" for r in failed))


def bronze_load_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load mode of every bronze table in two runs: run 1 finds no tables (all refresh); run 2
    follows run 1's loads (refresh only for tables without a watermark or with an empty target)."""
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "bronze-load-mode")
    second = run_time(FIRST_INCREMENTAL_DAY)
    rows = [(1, name, load_mode(spec, warehouse, FIRST_LOAD)) for name, spec in SPECS.items()]
    _raise_failures(load_bronze(warehouse, src, FIRST_LOAD))
    rows += [(2, name, load_mode(spec, warehouse, second)) for name, spec in SPECS.items()]
    return spark.createDataFrame(rows, MODE_SCHEMA)


def daily_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first daily run of the bronze layer: all nine tables, each by its mode, with the rows
    written. Tables load independently; a failure is reported and does not stop the others."""
    warehouse = Warehouse.fresh(spark, "daily-bronze-load")
    results = load_bronze(warehouse, source_frames(spark, source_dir), FIRST_LOAD)
    _raise_failures(results)
    return load_report(spark, results)


def late_changes_backfill(spark: SparkSession, source_dir: str, days_back: int = 9) -> DataFrame:
    """Orders that a replay of the change feed with a cutoff ``days_back`` days before each run leaves otherwise than
    the daily replay does: 'added' where the daily tables lack the order, else 'newer', 'older' or 'changed' by
    update time. A wide cutoff recovers late changes, but a late image can also set an order back."""
    warehouse = Warehouse.fresh(spark, "orders-backfill")
    load_table(warehouse, SPECS["orders"], source_frames(spark, source_dir), FIRST_LOAD, mode="refresh")
    first, changes = warehouse.read(BRONZE, "orders"), order_changes(spark, source_dir)
    wide = warehouse.write(replay_orders(first, changes, days_back), BRONZE, "orders_backfill", CATCH_UP_RUN)
    daily = replay_orders(first, changes)
    compared = [c for c in first.columns if c != "_ingested_at"]
    sides = [df.select(F.col("order_id").alias(f"{name}_id"), F.struct(*compared).alias(name)) for df, name in ((wide, "wide"), (daily, "daily"))]
    both = sides[0].join(sides[1], F.col("wide_id") == F.col("daily_id"), "full_outer").where(~F.col("wide").eqNullSafe(F.col("daily")))
    new, old = F.col("wide.updated_at"), F.col("daily.updated_at")
    effect = (
        F.when(F.col("daily_id").isNull(), "added")
        .when(new.eqNullSafe(old), "changed")
        .when(old.isNull() | (new > old), "newer")
        .otherwise("older")
    )
    return both.select(
        F.coalesce("wide_id", "daily_id").alias("order_id"), effect.alias("effect"),
        F.col("daily.order_status").alias("daily_status"), F.col("wide.order_status").alias("backfill_status"),
        old.alias("daily_updated_at"), new.alias("backfill_updated_at"))
