"""Learned jobs: product category from the product name, and cancellation risk of pending orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import sentence_case
from lakeload.operators.learn import cancel_model, predict_category, probability_of_positive
from lakeload.sources.tables import SourceTables

# Products whose id is a multiple of this are held out of training, to measure accuracy.
HOLD_OUT_EVERY = 5


def product_category_from_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """A category for every product, learned from the names of products with a known category;
    products with an id divisible by 5 are held out of training to measure accuracy."""
    src = SourceTables(spark, source_dir)
    products = src.read("products")
    categories = src.read("categories").select("category_id").where(F.col("category_id").isNotNull())
    known = products.join(categories, "category_id", "left_semi")
    train = known.where(F.col("product_id") % HOLD_OUT_EVERY != 0).select(
        "product_name", F.col("category_id").cast("string").alias("category")
    ).where(F.col("product_name").isNotNull())
    # The category names themselves are labelled examples too ("Display Panel" -> its id).
    named = src.read("categories").where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
    train = train.unionByName(
        named.select(F.col("category_name").alias("product_name"), F.col("category_id").cast("string").alias("category"))
    )
    scored = predict_category(
        train, products.select("product_id", F.coalesce("product_name", F.lit("")).alias("product_name")),
        "product_name", "category", "predicted",
    )
    return scored.select("product_id", F.col("predicted").cast("long").alias("predicted_category_id"))


def order_features(orders: DataFrame, items: DataFrame, addresses: DataFrame) -> DataFrame:
    """Features known when an order is placed: hour and weekday, whether it has a (known) address,
    its lines, units, distinct products and total."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    known = addresses.select(F.col("address_id").alias("__aid")).where(F.col("__aid").isNotNull()).distinct()
    j = orders.join(lines, "order_id", "left").join(known, orders["address_id"] == known["__aid"], "left")
    return j.select(
        "order_id",
        sentence_case("order_status").alias("status"),
        F.coalesce(F.hour("order_date"), F.lit(0)).alias("hour"),
        F.coalesce(F.dayofweek("order_date") - 1, F.lit(0)).alias("weekday"),
        F.col("address_id").isNull().cast("double").alias("no_address"),
        (F.col("address_id").isNotNull() & F.col("__aid").isNull()).cast("double").alias("unknown_address"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"),
        F.log1p(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))).alias("log_total"),
        F.col("total_amount").isNull().cast("double").alias("total_missing"),
        F.coalesce(F.col("distinct_products"), F.lit(0)).cast("double").alias("distinct_products"),
    )


def order_cancel_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from settled orders (Completed or Cancelled) which get cancelled, then score every
    pending order's probability of cancellation."""
    src = SourceTables(spark, source_dir)
    feats = order_features(src.read("orders"), src.read("order_items"), src.read("user_addresses")).cache()
    settled = feats.where(F.col("status").isin("Completed", "Cancelled")).withColumn(
        "label", (F.col("status") == "Cancelled").cast("double")
    )
    model = cancel_model().fit(settled)
    pending = feats.where(F.col("status") == "Pending")
    scored = probability_of_positive(model.transform(pending), "cancel_probability")
    return scored.select("order_id", "cancel_probability")
