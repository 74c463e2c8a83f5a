"""Surrogate keys for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.keys import consecutive_keys
from lakeload.sources.tables import SourceTables


def order_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive integer keys for orders: exported orders first (1 to n by order id), then orders
    seen only in the change feed, after the current maximum, by first capture time then id."""
    src = SourceTables(spark, source_dir)
    orders = src.read("orders").select("order_id")
    existing = consecutive_keys(orders, ["order_id"], name="order_key")
    n = orders.count()
    arrivals = (
        src.read("order_changes")
        .join(orders, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.min("captured_at").alias("first_captured_at"))
    )
    later = consecutive_keys(arrivals, ["first_captured_at", "order_id"], name="order_key", start=n + 1)
    return existing.unionByName(later.select("order_id", "order_key"))
