"""The shop's source tables: typed schemas, primary keys, foreign keys and text widths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source schemas in source column order. The first column is the primary key.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", T.LongType()), ("email", T.StringType()), ("password_hash", T.StringType()),
        ("phone_number", T.StringType()), ("created_at", TS), ("updated_at", TS),
    ),
    "user_addresses": _schema(
        ("address_id", T.LongType()), ("user_id", T.LongType()), ("province", T.StringType()),
        ("city", T.StringType()), ("postal_code", T.StringType()), ("full_address", T.StringType()),
    ),
    "brands": _schema(("brand_id", T.LongType()), ("brand_name", T.StringType()), ("country_of_origin", T.StringType())),
    "categories": _schema(("category_id", T.LongType()), ("category_name", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()), ("category_id", T.LongType()), ("brand_id", T.LongType()),
        ("product_name", T.StringType()), ("base_price", MONEY), ("weight_grams", T.IntegerType()), ("updated_at", TS),
    ),
    "orders": _schema(
        ("order_id", T.StringType()), ("user_id", T.LongType()), ("address_id", T.LongType()), ("order_date", TS),
        ("total_amount", MONEY), ("order_status", T.StringType()), ("updated_at", TS),
    ),
    "order_items": _schema(
        ("item_id", T.LongType()), ("order_id", T.StringType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price_at_purchase", MONEY),
    ),
    "payments": _schema(
        ("payment_id", T.LongType()), ("order_id", T.StringType()), ("payment_method", T.StringType()),
        ("payment_status", T.StringType()), ("payment_date", TS),
    ),
    "shipping": _schema(
        ("shipping_id", T.LongType()), ("order_id", T.StringType()), ("courier_name", T.StringType()),
        ("tracking_number", T.StringType()), ("shipping_cost", MONEY), ("shipping_status", T.StringType()),
    ),
}

# Source text widths (VARCHAR lengths); a column absent here is unbounded text.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "users": {"email": 255, "password_hash": 255, "phone_number": 50},
    "user_addresses": {"province": 100, "city": 100, "postal_code": 20},
    "brands": {"brand_name": 100, "country_of_origin": 100},
    "categories": {"category_name": 100},
    "products": {"product_name": 255},
    "orders": {"order_id": 50, "order_status": 50},
    "order_items": {"order_id": 50},
    "payments": {"order_id": 50, "payment_method": 50, "payment_status": 50},
    "shipping": {"order_id": 50, "courier_name": 50, "tracking_number": 100, "shipping_status": 50},
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# The nine foreign keys of the shop source (child table, column) -> (parent table, key).
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("user_addresses", "user_id", "users", "user_id"),
    ForeignKey("orders", "user_id", "users", "user_id"),
    ForeignKey("orders", "address_id", "user_addresses", "address_id"),
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("products", "brand_id", "brands", "brand_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("shipping", "order_id", "orders", "order_id"),
)

# The order change feed: the orders' columns, then the start time of the extract that read the row.
ORDER_CHANGES_SCHEMA = T.StructType(SOURCE_SCHEMAS["orders"].fields + [T.StructField("captured_at", TS, True)])


def primary_key(table: str) -> str:
    """The primary key column of a source table (its first column)."""
    return SOURCE_SCHEMAS[table].fields[0].name


def source_columns(table: str) -> list[str]:
    return [f.name for f in SOURCE_SCHEMAS[table].fields]
