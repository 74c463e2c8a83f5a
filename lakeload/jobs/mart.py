"""The reporting layer: order lines as facts, with dimensions of persons, products and places."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import LABEL_WIDTH
from lakeload.functions.text import clean_email, clean_phone, place_name, sentence_case
from lakeload.jobs.bronze import CATCH_UP_RUN
from lakeload.jobs.common import current_orders, order_changes, source_frames
from lakeload.jobs.identity import account_clusters
from lakeload.jobs.reports import products_enriched
from lakeload.operators.keys import assign_keys
from lakeload.sources.storage import Warehouse

MART = "mart"


def load_places(warehouse: Warehouse, addresses: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Write ``mart.dim_places``: one row for each province and city among ``addresses`` (``province, city`` in one
    spelling). Places known from earlier runs keep their ids, new ones get the next."""
    places = addresses.select("province", "city").distinct()
    known = warehouse.read(MART, "dim_places", before_run=run_at)
    if known is None:
        known = places.select(F.lit(0).cast("long").alias("place_id"), "province", "city").limit(0)
    same = F.col("p.province").eqNullSafe(F.col("k.province")) & F.col("p.city").eqNullSafe(F.col("k.city"))
    new = assign_keys(places.alias("p").join(known.alias("k"), same, "left_anti"), known, "place_id", ["province", "city"])
    return warehouse.write(known.unionByName(new.select(*known.columns)), MART, "dim_places", run_at)


def load_persons(warehouse: Warehouse, users: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Write ``mart.dim_persons``, one row for each group of accounts of one person with the contact data of its
    first account, and return ``user_id, person_id`` for every account."""
    persons = account_clusters(users).withColumnRenamed("component", "person_id")
    first = F.min_by(F.struct(clean_email("email").alias("email"), clean_phone("phone_number").alias("phone_number")), "user_id")
    dimension = users.join(persons, "user_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("created_at").alias("customer_since"), first.alias("contact"))
    warehouse.write(dimension.select("person_id", "accounts", "customer_since", "contact.*"), MART, "dim_persons", run_at)
    return persons


def load_mart(warehouse: Warehouse, src: Mapping[str, DataFrame], run_at: dt.datetime) -> DataFrame:
    """Write the dimensions and ``mart.fact_sales`` for the run at ``run_at`` and return the facts: one row for each
    order line whose order exists. A reference that its source table lacks is NULL.

    Lines meet orders by order id, which no order holds many of. All else joins the facts to tables with one row a
    key, which adaptive execution broadcasts if small; it splits the keys of busy customers and products if not."""
    cleaned = src["user_addresses"].select("address_id", place_name("province").alias("province"), place_name("city").alias("city"))
    places = load_places(warehouse, cleaned, run_at).alias("p")
    same = F.col("a.province").eqNullSafe(F.col("p.province")) & F.col("a.city").eqNullSafe(F.col("p.city"))
    located = cleaned.alias("a").join(places, same).select("address_id", "place_id")
    persons = load_persons(warehouse, src["users"], run_at)
    products = warehouse.write(
        products_enriched(src["products"], src["categories"], src["brands"]), MART, "dim_products", run_at)
    orders = src["orders"].join(persons, "user_id", "left").join(located, "address_id", "left").select(
        "order_id", F.to_date("order_date").alias("order_day"),
        sentence_case("order_status", width=LABEL_WIDTH).alias("order_status"), "person_id", "place_id")
    known = products.select("product_id", F.col("product_id").alias("known_product"))
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_at_purchase")).cast("decimal(38,2)")
    facts = src["order_items"].join(orders, "order_id").join(known, "product_id", "left").select(
        "item_id", "order_id", "order_day", "order_status", "person_id", F.col("known_product").alias("product_id"),
        "place_id", "quantity", amount.alias("line_amount"))
    return warehouse.write(facts, MART, "fact_sales", run_at)


def sales_mart_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines as facts, tied to persons, products and places that each exist once, over the orders' latest state."""
    src = source_frames(spark, source_dir)
    latest = dict(src, orders=current_orders(src["orders"], order_changes(spark, source_dir)))
    return load_mart(Warehouse.fresh(spark, "sales-mart"), latest, CATCH_UP_RUN)
