"""Quality jobs: orphaned references, duplicate keys, row counts, rule checks, repeated lines,
order totals, fulfilment consistency and label profiles."""

from __future__ import annotations

import concurrent.futures as _cf
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import sentence_case, to_text
from lakeload.config import FIRST_RUN_AT
from lakeload.operators.quality import count_rows, repeated_keys, split_valid
from lakeload.operators.relational import collect_children, count_keys, duplicate_keys, orphan_rows, price_lines
from lakeload.schemas import FOREIGN_KEYS, TEXT_WIDTHS, primary_key
from lakeload.sources.storage import Warehouse
from lakeload.sources.tables import SOURCE_FILE_NAMES, SourceTables

FIRST_LOAD = FIRST_RUN_AT

SOURCE_TABLES = ("users", "user_addresses", "brands", "categories", "products", "orders", "order_items", "payments", "shipping")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking one of the nine foreign keys; NULL references are allowed. Text keys match
    exactly (case and white space count)."""
    src = SourceTables(spark, source_dir)
    frames = []
    for fk in FOREIGN_KEYS:
        child = src.read(fk.child)
        bad = orphan_rows(child, src.read(fk.parent), fk.column, fk.parent_key)
        frames.append(
            bad.select(
                F.lit(SOURCE_FILE_NAMES[fk.child]).alias("child_table"),
                F.lit(fk.column).alias("fk_column"),
                to_text(primary_key(fk.child)).alias("child_key"),
                to_text(fk.column).alias("fk_value"),
            )
        )
    return _union(frames)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the nine source tables, and repeated deliveries (same order
    and capture time) in the order change feed, with how many rows hold each."""
    src = SourceTables(spark, source_dir)
    frames = []
    for table in SOURCE_TABLES:
        key = primary_key(table)
        found = duplicate_keys(src.read(table), key)
        frames.append(
            found.select(
                F.lit(SOURCE_FILE_NAMES[table]).alias("table_name"),
                to_text(key).alias("key_value"),
                F.lit(None).cast("timestamp_ntz").alias("captured_at"),
                "occurrences",
            )
        )
    changes = src.read("order_changes")
    null_key = F.col("order_id").isNull() | F.col("captured_at").isNull()
    keyed = changes.select(
        F.when(null_key, F.lit(None)).otherwise(F.col("order_id")).alias("key_value"),
        F.when(null_key, F.lit(None)).otherwise(F.col("captured_at")).alias("captured_at"),
        null_key.alias("__null"),
    )
    counted = count_keys(keyed, ["key_value", "captured_at", "__null"])
    frames.append(
        counted.where((F.col("occurrences") > 1) | F.col("__null")).select(
            F.lit("order_changes").alias("table_name"), "key_value", "captured_at", "occurrences"
        )
    )
    return _union(frames)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct whole rows of every input table, for load reconciliation."""
    src = SourceTables(spark, source_dir)
    frames = [
        count_rows(src.read(t)).select(F.lit(SOURCE_FILE_NAMES[t]).alias("table_name"), "row_count", "distinct_rows")
        for t in (*SOURCE_TABLES, "order_changes")
    ]
    return _union(frames)


def validate_sources(warehouse: Warehouse, src: SourceTables, run_at) -> DataFrame:
    """Check every source table's key and width rules: passing rows are written to
    ``validated.<table>``, failing rows with the rules they break to ``quarantine.<table>``.
    Returns one row per (table, key, rule) broken."""

    def one(table: str) -> DataFrame:
        key = primary_key(table)
        rows = src.read(table)
        # Written first, the few repeated keys are known to be few: the rows meet them without being shuffled.
        repeated = warehouse.stage(repeated_keys(rows, key), f"{table}_repeated", run_at)
        passing, failing = split_valid(rows, key, TEXT_WIDTHS.get(table, {}), repeated)
        warehouse.write(passing, "validated", table, run_at)
        quarantined = warehouse.write(failing, "quarantine", table, run_at)
        warehouse.unstage(f"{table}_repeated", run_at)
        return quarantined.select(
            F.lit(SOURCE_FILE_NAMES[table]).alias("table_name"),
            to_text(key).alias("key_value"),
            F.explode("rules").alias("rule"),
        ).distinct()

    # Tables are checked independently, as concurrent Spark jobs.
    with _cf.ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        frames = list(pool.map(one, SOURCE_TABLES))
    return _union(frames)


def source_rows_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and width rules broken by source rows: one row per (table, key, rule). Failing rows go
    to a quarantine table with their rules; only passing rows are loaded."""
    warehouse = Warehouse.fresh(spark, "source-validation")
    return validate_sources(warehouse, SourceTables(spark, source_dir), FIRST_LOAD)


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines entered more than once: same order, product, quantity and price (NULL equal to
    NULL) under different line ids."""
    items = SourceTables(spark, source_dir).read("order_items")
    cols = ["order_id", "product_id", "quantity", "unit_price_at_purchase"]
    return (
        items.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("lines"), F.min("item_id").alias("first_item_id"))
        .where(F.col("lines") >= 2)
    )


def order_totals(items: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per order: ``lines``, ``line_total`` (exact sum of quantity × price, NULL when any line lacks a
    price or quantity) and ``shipping_cost`` (sum over its shipments, NULL when it has none)."""
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_at_purchase")).cast("decimal(38,2)")
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(F.count(F.lit(1)) == F.count(amount), F.sum(amount)).cast("decimal(38,2)").alias("line_total"),
    )
    ships = shipping.groupBy("order_id").agg(F.sum("shipping_cost").cast("decimal(38,2)").alias("shipping_cost"))
    return lines.join(ships, "order_id", "full_outer")


def order_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's total recomputed from its lines (repeats included) and shipping, beside the
    recorded total: ``consistent`` is NULL when either side is unknown."""
    src = SourceTables(spark, source_dir)
    orders = src.read("orders").select("order_id", "total_amount")
    totals = order_totals(src.read("order_items"), src.read("shipping"))
    j = orders.join(totals, "order_id", "left")
    recomputed = F.col("line_total") + F.coalesce(F.col("shipping_cost"), F.lit(0).cast("decimal(38,2)"))
    return j.select(
        "order_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "line_total",
        "shipping_cost",
        "total_amount",
        F.when(F.col("line_total").isNull() | F.col("total_amount").isNull(), F.lit(None).cast("boolean"))
        .otherwise(recomputed == F.col("total_amount"))
        .alias("consistent"),
    )


def fulfilment_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments and shipments disagree with their status: cancelled but paid, or
    active without a payment or a shipment."""
    src = SourceTables(spark, source_dir)
    pays = src.read("payments").groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    ships = src.read("shipping").groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"))
    orders = src.read("orders").select("order_id", sentence_case("order_status").alias("status"))
    j = orders.join(pays, "order_id", "left").join(ships, "order_id", "left").select(
        "order_id",
        "status",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
    )
    cancelled = F.col("status") == "Cancelled"
    return j.where(
        (cancelled & (F.col("payments") > 0)) | (~cancelled & ((F.col("payments") == 0) | (F.col("shipments") == 0)))
    )


# Label columns whose spellings are profiled: (table, column).
LABEL_COLUMNS = (
    ("orders", "order_status"),
    ("order_changes", "order_status"),
    ("payments", "payment_method"),
    ("payments", "payment_status"),
    ("shipping", "courier_name"),
    ("shipping", "shipping_status"),
    ("categories", "category_name"),
)


def status_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of the shop's label columns, the cleaned value it maps to, and how often
    it occurs (raw NULL is its own value)."""
    src = SourceTables(spark, source_dir)
    frames = []
    for table, column in LABEL_COLUMNS:
        counted = src.read(table).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counted.select(
                F.lit(SOURCE_FILE_NAMES[table]).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                sentence_case("raw_value").alias("cleaned"),
                "occurrences",
            )
        )
    return _union(frames)


def user_address_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's address ids, ascending and without repeats; empty when the user has none."""
    src = SourceTables(spark, source_dir)
    lists = collect_children(src.read("user_addresses").where(F.col("user_id").isNotNull()), "user_id", "address_id")
    users = src.read("users").select("user_id")
    return users.join(lists, "user_id", "left").select(
        "user_id", F.coalesce(F.col("address_ids"), F.array().cast("array<bigint>")).alias("address_ids")
    )


def order_items_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line beside its product's catalogue price, flagging lines sold at another price."""
    src = SourceTables(spark, source_dir)
    priced = price_lines(src.read("order_items"), src.read("products"))
    return priced.select("item_id", "product_id", "unit_price", "base_price", "price_matches")
