"""Inputs shared by the jobs: the source tables and the order states the daily runs see."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.time import day_start, ts
from lakeload.operators.relational import latest_per_key
from lakeload.schemas import source_columns
from lakeload.sources.tables import SourceTables

SOURCE_NAMES = (
    "users", "user_addresses", "brands", "categories", "products", "orders", "order_items", "payments", "shipping",
)

ORDER_COLUMNS = source_columns("orders")


def source_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The nine source tables, by source name."""
    tables = SourceTables(spark, source_dir)
    return {name: tables.read(name) for name in SOURCE_NAMES}


def order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).read("order_changes")


def latest_captured(changes: DataFrame) -> DataFrame:
    """Per order, the change row with the latest ``captured_at`` (rows equal in order and capture
    time are copies of one image)."""
    return latest_per_key(changes, "order_id", ["captured_at"])


def current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The source's orders as of the last captured change: per order, the change row with the
    latest ``captured_at``, else the exported order row. Source order columns only."""
    latest = latest_captured(changes).select(*ORDER_COLUMNS)
    untouched = orders.select(*ORDER_COLUMNS).join(latest.select("order_id"), "order_id", "left_anti")
    return untouched.unionByName(latest)


def order_times(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id, updated_at`` of :func:`current_orders`, for tables that only follow their order's changes."""
    latest = latest_per_key(changes.select("order_id", "updated_at", "captured_at"), "order_id", ["captured_at"])
    times = ["order_id", "updated_at"]
    return orders.select(*times).join(latest.select("order_id"), "order_id", "left_anti").unionByName(latest.select(*times))


def captured_on(changes: DataFrame, day) -> DataFrame:
    """Change rows captured on the calendar day ``day``."""
    start = day_start(day)
    end = start + _dt.timedelta(days=1)
    return changes.where((F.col("captured_at") >= ts(start)) & (F.col("captured_at") < ts(end)))


def day_extract(changes: DataFrame, day) -> DataFrame:
    """What the daily extract of ``day`` reads for orders: per order, the image with the latest
    ``captured_at`` among those captured that day (order columns only)."""
    return latest_captured(captured_on(changes, day)).select(*ORDER_COLUMNS)


def orders_on_day(orders: DataFrame, changes: DataFrame, day) -> DataFrame:
    """The order state a run on ``day`` sees: that day's captured image, else the exported row."""
    batch = day_extract(changes, day)
    untouched = orders.select(*ORDER_COLUMNS).join(batch.select("order_id"), "order_id", "left_anti")
    return untouched.unionByName(batch)


def run_time(day) -> _dt.datetime:
    """The daily run of ``day`` starts at 00:30."""
    return day_start(day) + _dt.timedelta(minutes=30)


def since_for(day) -> _dt.datetime:
    """The watermark cutoff of the run on ``day``: the previous midnight."""
    return day_start(day) - _dt.timedelta(days=1)
