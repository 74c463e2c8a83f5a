"""Order jobs: bulk completion of pending orders, derived payments and shipments, totals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.draws import draw, order_code
from lakeload.functions.text import sentence_case
from lakeload.functions.time import shift_time, ts
from lakeload.jobs.common import source_frames
from lakeload.operators.keys import assign_keys, consecutive_keys
from lakeload.operators.merge import update_where
from lakeload.operators.relational import contains_ci, latest_per_key
from lakeload.sources.storage import Warehouse

# Bulk completion: how many pending orders, and the clock stamped on them.
COMPLETE_LIMIT = 100
COMPLETE_CLOCK = _dt.datetime(2026, 4, 1, 0, 0)


def complete_pending(orders: DataFrame, limit: int | None = COMPLETE_LIMIT, clock=COMPLETE_CLOCK) -> DataFrame:
    """Move at most ``limit`` pending orders, lowest order id first, to ``Completed`` at ``clock``.

    Pending means the status contains ``pending`` ignoring case (padding and case noise match, NULL
    never does). Adds ``changed``, true exactly for the moved orders.
    """
    return update_where(
        orders,
        "order_id",
        contains_ci("order_status", "pending"),
        {"order_status": F.lit("Completed"), "updated_at": ts(clock)},
        limit=limit,
    )


def pending_orders_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order, with up to 100 pending ones (lowest ids) moved to Completed; ``changed`` marks
    them, and counting it gives the number of rows changed."""
    orders = source_frames(spark, source_dir)["orders"]
    return complete_pending(orders)


# Payment methods and couriers the shop's derived payments and shipments use.
PAYMENT_METHODS = ("Credit Card", "Bank Transfer", "E-Wallet")
COURIERS = ("Paket Cepat", "TXE", "K&P Logistik", "KilatKirim", "GoAntar Express")
# Shipping cost: 15,000 to 100,000 in steps of 1,000.
SHIPPING_COST_MIN, SHIPPING_COST_MAX, SHIPPING_COST_STEP = 15_000, 100_000, 1_000
# Share of packed shipments (percent) that have no courier yet.
PACKED_WITHOUT_COURIER = 20


def derive_fulfilment(orders: DataFrame, seed: int = 42, couriers: tuple[str, ...] = COURIERS) -> DataFrame:
    """One payment and one shipment for every order whose cleaned status is not ``Cancelled``.

    The payment is ``Success``, 1 to 60 minutes after the order, by one of the payment methods.
    The shipment is ``Delivered`` with a 13-digit tracking number when the order is completed,
    else ``Packed`` without one (and, for some, without a courier). Method, courier, cost, delay
    and digits are repeatable draws from the order id.
    """
    status = sentence_case("order_status")
    live = orders.withColumn("__status", status).where(F.col("__status") != "Cancelled")
    key = F.col("order_id")
    delivered = F.col("__status") == "Completed"
    method = F.element_at(F.array(*[F.lit(m) for m in PAYMENT_METHODS]), (draw(seed, "payment_method", key, len(PAYMENT_METHODS)) + 1).cast("int"))
    courier = F.element_at(F.array(*[F.lit(c) for c in couriers]), (draw(seed, "courier_name", key, len(couriers)) + 1).cast("int"))
    steps = (SHIPPING_COST_MAX - SHIPPING_COST_MIN) // SHIPPING_COST_STEP + 1
    cost = (F.lit(SHIPPING_COST_MIN) + F.lit(SHIPPING_COST_STEP) * draw(seed, "shipping_cost", key, steps)).cast("decimal(18,2)")
    digits_hash = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("tracking_number"), key))
    tracking = F.format_string("%013d", F.conv(F.substring(digits_hash, 1, 15), 16, 10).cast("long") % F.lit(10**13))
    no_courier = draw(seed, "courier_missing", key) < PACKED_WITHOUT_COURIER
    return live.select(
        "order_id",
        F.lit("Success").alias("payment_status"),
        shift_time("order_date", "minute", (draw(seed, "payment_delay", key, 60) + 1).cast("int")).alias("payment_date"),
        method.alias("payment_method"),
        F.when(delivered, F.lit("Delivered")).otherwise(F.lit("Packed")).alias("shipping_status"),
        F.when(delivered, tracking).alias("tracking_number"),
        F.when(~delivered & no_courier, F.lit(None).cast("string")).otherwise(courier).alias("courier_name"),
        cost.alias("shipping_cost"),
    )


def fulfilment_derive(spark: SparkSession, source_dir: str) -> DataFrame:
    """A payment and a shipment for every order not cancelled, fixed by the order's status."""
    return derive_fulfilment(source_frames(spark, source_dir)["orders"])


# When the repeated orders of a further day are placed.
NEXT_DAY = _dt.datetime(2026, 3, 28, 0, 0)


def repeat_latest_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, placed_at=NEXT_DAY
) -> tuple[DataFrame, DataFrame]:
    """Every customer's latest order placed again at ``placed_at``: the new orders and their lines.

    Orders are numbered on from the number of ``orders``, by customer; lines take ids after the highest in
    ``items``, by order number. Both are numbered by ranges, without a sort in one task. Lines keep product
    and quantity and take the product's present price. A new order's total is unknown until it ships."""
    latest = latest_per_key(orders.where("user_id IS NOT NULL"), "user_id", ["order_date", "order_id"])
    numbered = consecutive_keys(latest, ["user_id"], name="number", start=orders.count() + 1)
    placed = numbered.withColumnRenamed("order_id", "copied_id").withColumn("order_id", order_code("INCR", "number", F.md5("copied_id")))
    price = products.select("product_id", F.col("base_price").alias("unit_price_at_purchase"))
    lines = items.select("order_id", F.col("item_id").alias("copied_item"), "product_id", "quantity")
    lines = placed.select("number", "order_id", "user_id", "copied_id").join(
        lines.withColumnRenamed("order_id", "copied_id"), "copied_id").join(price, "product_id", "left")
    lines = assign_keys(lines, items, "item_id", ["number", "copied_item"])
    new_orders = placed.withColumns({
        "order_date": ts(placed_at), "updated_at": ts(placed_at), "order_status": F.lit("Pending"),
        "total_amount": F.lit(None).cast(orders.schema["total_amount"].dataType)}).select(*orders.columns)
    return new_orders, lines.select("item_id", "order_id", "user_id", "product_id", "quantity", "unit_price_at_purchase")


def next_day_orders_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order lines of a further day on which every customer places their latest order again; orders and lines
    are written as tables of their own."""
    src = source_frames(spark, source_dir)
    warehouse = Warehouse.fresh(spark, "next-day")
    new_orders, lines = repeat_latest_orders(src["orders"], src["order_items"], src["products"])
    warehouse.write(new_orders, "source", "new_orders", NEXT_DAY)
    return warehouse.write(lines, "source", "new_order_items", NEXT_DAY)
