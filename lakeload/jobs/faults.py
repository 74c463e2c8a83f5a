"""Fault-injection jobs: repeatable dirty copies of source columns and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import faults
from lakeload.sources.tables import SourceTables

SEED = 42


def noisy_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand names with repeatable case and padding noise, chosen by a hash of the brand id."""
    brands = SourceTables(spark, source_dir).read("brands")
    return faults.noisy_text(brands, "brand_name", "brand_id", SEED).select("brand_id", "brand_name")


def noisy_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers with the country prefix rewritten or padding added, by a hash of the user id."""
    users = SourceTables(spark, source_dir).read("users")
    return faults.noisy_phone(users, "phone_number", "user_id", SEED).select("user_id", "phone_number")


def inject_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product weights blanked for 10% of products, chosen by a hash of the product id."""
    products = SourceTables(spark, source_dir).read("products")
    return faults.inject_nulls(products, "weight_grams", 10, "product_id", SEED).select("product_id", "weight_grams")


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with 5% entered twice (``copy`` 2), as a source that double-inserts lines."""
    items = SourceTables(spark, source_dir).read("order_items")
    return faults.inject_duplicates(items, 5, "item_id", SEED)
