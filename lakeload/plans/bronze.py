"""The bronze layer: one extract per source table, and loading it by full refresh or upsert.

Each extract keeps all source columns uncleaned, turns money into ``double``, gives child tables
their parent's change timestamps (so a child reloads when its parent changes), and ends with the
audit columns. A table with a watermark column is upserted with the rows changed since the cutoff;
one without (brands, categories, products) is reloaded whole on every run.
"""

from __future__ import annotations

import concurrent.futures as _cf
import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.merge import check_unique_keys, upsert
from lakeload.operators.relational import changed_since, inherit_parent_columns, latest_per_key, stamp_audit
from lakeload.sources.storage import BROADCAST_KEYS, Warehouse, changes_table

Sources = Mapping[str, DataFrame]


def _users(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    return src["users"].select("user_id", "email", "password_hash", "phone_number", "created_at", "updated_at", *extra)


def _orders(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    return src["orders"].select(
        "user_id", "order_id", F.col("total_amount").cast("double").alias("total_amount"),
        "address_id", "order_date", "order_status", "updated_at", *extra,
    )


def _brands(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    return src["brands"].select("brand_id", "brand_name", "country_of_origin", *extra)


def _categories(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    return src["categories"].select("category_id", "category_name", *extra)


def _products(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    return src["products"].select(
        "product_id", "category_id", "brand_id", "product_name",
        F.col("base_price").cast("double").alias("base_price"), "weight_grams", "updated_at", *extra,
    )


def _order_items(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    lines = src["order_items"].select(
        "item_id", "order_id", "product_id", "quantity",
        F.col("unit_price_at_purchase").cast("double").alias("unit_price_at_purchase"), *extra,
    )
    return inherit_parent_columns(lines, src["orders"], "order_id", ["updated_at"])


def _payments(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    pays = src["payments"].select("payment_id", "order_id", "payment_method", "payment_status", "payment_date", *extra)
    return inherit_parent_columns(pays, src["orders"], "order_id", ["updated_at"])


def _shipping(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    ships = src["shipping"].select(
        "shipping_id", "order_id", "courier_name", "tracking_number",
        F.col("shipping_cost").cast("double").alias("shipping_cost"), "shipping_status", *extra,
    )
    return inherit_parent_columns(ships, src["orders"], "order_id", ["updated_at"])


def _user_addresses(src: Sources, extra: Sequence[str] = ()) -> DataFrame:
    addrs = src["user_addresses"].select(
        "address_id", "user_id", "province", "city", "postal_code", "full_address", *extra
    )
    return inherit_parent_columns(addrs, src["users"], "user_id", ["created_at", "updated_at"])


@dataclass(frozen=True)
class TableSpec:
    """How one source table is extracted and merged into bronze.

    ``watermark`` is the column the incremental filter uses; ``None`` means "always reload whole".
    ``build(sources, extra=())`` makes the extract without audit columns; ``extra`` source columns
    pass through after the extract's own.
    """

    name: str
    key: str
    watermark: str | None
    build: Callable[..., DataFrame]

    def extract(self, sources: Sources, ingested_at) -> DataFrame:
        return stamp_audit(self.build(sources), ingested_at)

    def changes(self, sources: Sources, ingested_at, since) -> DataFrame:
        """The incremental batch: extract rows whose watermark is at or after ``since``."""
        if self.watermark is None:
            raise ValueError(f"{self.name} has no watermark; it is always reloaded")
        return stamp_audit(changed_since(self.build(sources), self.watermark, since), ingested_at)


# The nine bronze tables, in load order.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec("users", "user_id", "updated_at", _users),
        TableSpec("user_addresses", "address_id", "updated_at", _user_addresses),
        TableSpec("brands", "brand_id", None, _brands),
        TableSpec("categories", "category_id", None, _categories),
        TableSpec("products", "product_id", None, _products),
        TableSpec("orders", "order_id", "updated_at", _orders),
        TableSpec("order_items", "item_id", "updated_at", _order_items),
        TableSpec("payments", "payment_id", "updated_at", _payments),
        TableSpec("shipping", "shipping_id", "updated_at", _shipping),
    )
}

BRONZE = "bronze"


def load_mode(spec: TableSpec, warehouse: Warehouse, run_at) -> str:
    """``'refresh'`` when the target is missing or empty or the table has no watermark, else
    ``'upsert'``. The target is read as the run found it (versions of earlier runs only)."""
    if spec.watermark is None:
        return "refresh"
    return "upsert" if warehouse.count(BRONZE, spec.name, before_run=run_at) else "refresh"


@dataclass
class LoadResult:
    """What a run did to one table: ``changed_rows`` counts the rows refreshed or in the upsert's batch."""

    table_name: str
    mode: str
    row_count: int | None
    status: str
    error: str | None = None
    changed_rows: int | None = None


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    sources: Sources,
    run_at,
    since=None,
    columns: Sequence[str] | None = None,
    mode: str | None = None,
) -> LoadResult:
    """Load one bronze table for the run at ``run_at``.

    A refresh writes the whole extract. An upsert merges the rows changed since ``since`` into the
    table left by the previous run and writes only those; without changed rows the table stays. With
    ``columns`` the changed rows keep their other values. A run that already
    committed this table is not redone, so a restarted run resumes without doubling or losing rows.
    """
    mode = mode or load_mode(spec, warehouse, run_at)
    log = changes_table(spec.name)
    if warehouse.has_run(BRONZE, spec.name, run_at):
        rows = warehouse.count(BRONZE, spec.name)
        changed = warehouse.read_run(BRONZE, log, run_at).count() if mode == "upsert" else rows
        return LoadResult(spec.name, mode, rows, "resumed", changed_rows=changed)
    if mode == "refresh":
        rows = warehouse.write(spec.extract(sources, run_at), BRONZE, spec.name, run_at).count()
        return LoadResult(spec.name, mode, rows, "loaded", changed_rows=rows)
    if since is None:
        raise ValueError(f"an upsert of {spec.name} needs a since cutoff")
    # The batch is read from the source once; the key check and the merge use that snapshot.
    batch = warehouse.stage(spec.changes(sources, run_at, since), spec.name, run_at)
    changed = batch.count()
    if changed:
        check_unique_keys(batch, spec.key)
        keys = batch.select(spec.key)
        known = warehouse.read_keys(BRONZE, spec.name, F.broadcast(keys) if changed <= BROADCAST_KEYS else keys)
        merged = upsert(known if columns else known.limit(0), batch, spec.key, columns=columns, validate=False)
        warehouse.merge(merged, BRONZE, spec.name, run_at, spec.key, changed - known.count())
    warehouse.unstage(spec.name, run_at)
    rows = warehouse.count(BRONZE, spec.name)
    return LoadResult(spec.name, mode, rows, "loaded" if changed else "unchanged", changed_rows=changed)


def stage_order_times(
    warehouse: Warehouse, orders: DataFrame, run_at, since, tables: Sequence[str] = ("order_items", "payments", "shipping")
) -> DataFrame:
    """The orders' ``order_id, updated_at`` for the ``tables`` that take them, worked out once for the run. Where all of
    them merge only changed rows, only the times that count as changed. Release it with ``unstage("order_times", run_at)``."""
    times = orders.select("order_id", "updated_at")
    if all(load_mode(SPECS[name], warehouse, run_at) == "upsert" for name in tables):
        times = changed_since(times, "updated_at", since)
    times = warehouse.stage(times, "order_times", run_at)
    return F.broadcast(times) if times.count() <= BROADCAST_KEYS else times


def stage_user_times(warehouse: Warehouse, users: DataFrame, run_at, since) -> DataFrame:
    """The users' ``user_id, created_at, updated_at`` for their addresses: where these merge only changed rows, only the
    times that count as changed, so that few of them need no shuffle of all addresses. Release it with
    ``unstage("user_times", run_at)``."""
    times = users.select("user_id", "created_at", "updated_at")
    if load_mode(SPECS["user_addresses"], warehouse, run_at) != "upsert":
        return times
    times = warehouse.stage(changed_since(times, "updated_at", since), "user_times", run_at)
    return F.broadcast(times) if times.count() <= BROADCAST_KEYS else times


def changed_rows(warehouse: Warehouse, table: str, key: str, after: str | None, through: str) -> DataFrame | None:
    """The bronze rows written by runs after the stamp ``after`` through ``through``, the newest
    per key, when every such run was an upsert (and so logged its rows); no rows when no run changed
    the table. ``None`` when a run in that span replaced the table whole, or when no run is known
    before it: then the whole table must be compared."""
    if after is None:
        return None
    runs = [s for s in warehouse.stamps(BRONZE, table) if after < s <= through]
    logged = [s for s in warehouse.stamps(BRONZE, changes_table(table)) if after < s <= through]
    if set(runs) - set(logged):
        return None
    parts = warehouse.read_parts_between(BRONZE, changes_table(table), after, through, "__run")
    if parts is None:
        return warehouse.read(BRONZE, table).limit(0)
    return latest_per_key(parts, key, ["__run"]).drop("__run")


def load_bronze(
    warehouse: Warehouse,
    sources: Sources,
    run_at,
    since=None,
    tables: Sequence[str] | None = None,
    parallelism: int = 9,
    overrides: Mapping[str, Sources] | None = None,
) -> list[LoadResult]:
    """Load every bronze table for one run, each by its own mode.

    ``overrides`` gives a table its own sources (for example the orders table reading one day's
    change extract while its children inherit from the full current orders). Tables load
    independently, as concurrent Spark jobs; one failure is recorded and does not stop the others.
    """
    names = list(tables or SPECS)
    overrides = overrides or {}

    def one(name: str) -> LoadResult:
        try:
            return load_table(warehouse, SPECS[name], overrides.get(name, sources), run_at, since)
        except Exception as exc:  # recorded in the report; the other tables still load
            return LoadResult(name, "unknown", None, "failed", f"{type(exc).__name__}: {exc}")

    with _cf.ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, names))
    return results


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def load_report(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """The per-table load summary (a handful of rows) as a DataFrame."""
    return spark.createDataFrame([(r.table_name, r.mode, r.row_count) for r in results], REPORT_SCHEMA)


def as_datetime(value) -> _dt.datetime:
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))
