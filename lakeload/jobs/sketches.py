"""Approximate analytics over all order lines and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from lakeload.sources.tables import SourceTables


def distinct_buyers_per_product_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product (within a few percent), in one pass over all lines
    joined to their orders; lines without an order and orders without a user are ignored."""
    src = SourceTables(spark, source_dir)
    buyers = src.read("order_items").select("order_id", "product_id").join(
        src.read("orders").where(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id", "inner"
    )
    return approx_distinct(buyers, "product_id", "user_id", rsd=0.02, alias="buyers")


def order_value_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month (rank error at most
    0.01% of the month's orders), with the exact number of totals."""
    orders = SourceTables(spark, source_dir).read("orders").where(F.col("order_date").isNotNull())
    monthly = orders.select(
        F.trunc(F.col("order_date").cast("date"), "month").alias("month"),
        F.col("total_amount").cast("double").alias("total"),
    )
    return approx_quantiles(monthly, "month", "total", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], count_alias="orders")


def top_products_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 1% of all order lines, with line counts and share."""
    items = SourceTables(spark, source_dir).read("order_items")
    return heavy_hitters(items, "product_id", 0.01, "lines")
