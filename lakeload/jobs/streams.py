"""Streaming jobs over the order change feed, each run over everything available and returned as
the table it maintains. Progress and output live in a fresh warehouse in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.bronze import FIRST_LOAD
from lakeload.operators.history import snapshot_init
from lakeload.operators.relational import latest_per_key, stamp_audit
from lakeload.plans.bronze import SPECS
from lakeload.plans.silver import clean_orders
from lakeload.schemas import ORDER_CHANGES_SCHEMA
from lakeload.sources.storage import Warehouse
from lakeload.sources.tables import SourceTables
from lakeload.streaming import changes as streams


def _setup(spark: SparkSession, source_dir: str, name: str):
    src = SourceTables(spark, source_dir)
    warehouse = Warehouse.fresh(spark, name)
    feed = streams.read_feed(spark, src.feed_path("order_changes"))
    return src, warehouse, feed, f"{warehouse.root}/_checkpoints/{name}"


def order_changes_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct change row once, exactly once across restarts (re-deliveries dropped)."""
    _, warehouse, feed, checkpoint = _setup(spark, source_dir, "changes-dedup")
    return streams.stream_dedup(spark, feed, f"{warehouse.root}/streams/changes_distinct", checkpoint)


def order_changes_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order kept from the feed: the latest captured image wins, else the
    exported row (captured_at NULL). Text kept raw, no watermark filter."""
    src, warehouse, feed, checkpoint = _setup(spark, source_dir, "changes-upsert")
    initial = src.read("orders").withColumn("captured_at", F.lit(None).cast("timestamp_ntz"))
    out = streams.stream_current_state(warehouse, feed, initial, checkpoint)
    return out.select(*ORDER_CHANGES_SCHEMA.fieldNames())


def order_status_stream_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly counts of order status changes by cleaned status, too-late rows left out."""
    _, warehouse, feed, checkpoint = _setup(spark, source_dir, "status-counts")
    return streams.stream_status_counts(warehouse, feed, checkpoint)


def order_changes_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct change row with its quarantine reason (NULL when accepted)."""
    src, warehouse, feed, checkpoint = _setup(spark, source_dir, "changes-quarantine")
    return streams.stream_quarantine(warehouse, feed, src.read("orders"), checkpoint)


def fact_orders_stream_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders history built continuously from the feed, starting from the first snapshot."""
    src, warehouse, feed, checkpoint = _setup(spark, source_dir, "stream-history")
    bronze = stamp_audit(SPECS["orders"].build({"orders": src.read("orders")}), FIRST_LOAD)
    initial = snapshot_init(clean_orders(bronze), "order_id")
    return streams.stream_history(warehouse, feed, initial, checkpoint)


def order_changes_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest image in the change feed by update time (NULL loses), ties broken by
    the later capture; arrival order does not matter."""
    changes = SourceTables(spark, source_dir).read("order_changes")
    return latest_per_key(changes, "order_id", ["updated_at", "captured_at"]).select(*ORDER_CHANGES_SCHEMA.fieldNames())
