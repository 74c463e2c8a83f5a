"""The silver layer: cleaned, typed facts with type-2 history.

Ids become text (never cut, so lines and shipments still join their order), money becomes
``double``, and labels are cleaned to one spelling (see :func:`lakeload.functions.sentence_case`).
``extra`` columns pass through unchanged after the fact's columns.
Each run cleans the bronze rows written since the last one and advances the fact's history by
``updated_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.config import LABEL_WIDTH
from lakeload.functions.text import sentence_case, to_text
from lakeload.operators.history import snapshot_advance, snapshot_init
from lakeload.operators.relational import rows_with_keys, rows_without_keys
from lakeload.plans.bronze import SPECS, changed_rows, changes_table
from lakeload.sources.storage import BROADCAST_KEYS, Warehouse, run_stamp

SILVER = "silver"
AUDIT = ("updated_at", "_ingested_at", "_source_system")


def clean_orders(bronze_orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Orders: ids as text, NULL total read as 0, status cleaned and cut to 15 characters."""
    return bronze_orders.select(
        to_text("user_id").alias("user_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        to_text("address_id").alias("address_id"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        sentence_case("order_status", width=LABEL_WIDTH).alias("order_status"),
        *AUDIT,
        *extra,
    )


def clean_order_items(bronze_items: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Order lines: ids as text, quantity int, price double with NULL kept; repeats are kept."""
    return bronze_items.select(
        to_text("item_id").alias("item_id"),
        F.col("order_id").cast("string").alias("order_id"),
        to_text("product_id").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price_at_purchase").cast("double").alias("unit_price_at_purchase"),
        *AUDIT,
        *extra,
    )


def clean_shipping(bronze_shipping: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Shipments: courier and status cleaned and cut to 15 characters, tracking number cut to 15."""
    return bronze_shipping.select(
        to_text("shipping_id").alias("shipping_id"),
        F.col("order_id").cast("string").alias("order_id"),
        sentence_case("courier_name", width=LABEL_WIDTH).alias("courier_name"),
        to_text("tracking_number", width=LABEL_WIDTH).alias("tracking_number"),
        F.col("shipping_cost").cast("double").alias("shipping_cost"),
        sentence_case("shipping_status", width=LABEL_WIDTH).alias("shipping_status"),
        *AUDIT,
        *extra,
    )


@dataclass(frozen=True)
class FactSpec:
    name: str
    bronze_table: str
    key: str
    clean: Callable[[DataFrame], DataFrame]


FACTS: dict[str, FactSpec] = {
    f.name: f
    for f in (
        FactSpec("fact_orders", "orders", "order_id", clean_orders),
        FactSpec("fact_order_items", "order_items", "item_id", clean_order_items),
        FactSpec("fact_shipping", "shipping", "shipping_id", clean_shipping),
    )
}


def snapshot(history: DataFrame | None, cleaned: DataFrame, key: str) -> DataFrame:
    """Open the history on the first run, advance it on later runs."""
    if history is None:
        return snapshot_init(cleaned, key)
    return snapshot_advance(history, cleaned, key)


# A fact's history is stored as two tables: the open versions, into which every run merges those it
# opened, and the closed versions, to which every run appends those it closed. A run therefore writes
# about as much as it changes, however large the history is.
def open_table(fact: str) -> str:
    return f"{fact}__open"


def closed_table(fact: str) -> str:
    return f"{fact}__closed"


def read_history(warehouse: Warehouse, fact: str, before_run=None, layer: str = SILVER) -> DataFrame | None:
    """Every version of a fact as of its newest run (or the newest run before ``before_run``):
    that run's open versions and the closed versions appended by it and earlier runs."""
    stamp = warehouse.committed_stamp(layer, open_table(fact), before_run)
    if stamp is None:
        return None
    opened = warehouse.read(layer, open_table(fact), before_run=before_run)
    closed = warehouse.read_parts(layer, closed_table(fact), schema=opened.schema, through=stamp)
    return closed.unionByName(opened)


def count_history(warehouse: Warehouse, fact: str, before_run=None) -> int:
    """How many versions a fact has (before the run at ``before_run``), from the counts of its files: a version merged
    into the open ones is new, whether still open or not, so only versions closed earlier come on top."""
    stamp, opened, since = warehouse.rows_since_whole(SILVER, open_table(fact), before_run)
    closed = None if stamp is None else warehouse.read_parts(SILVER, closed_table(fact), through=stamp)
    return opened + since + (0 if closed is None else closed.count())


def write_history(warehouse: Warehouse, fact: str, versions: DataFrame, run_at, closed_before: bool = True) -> DataFrame:
    """Store ``versions`` as the run's state of a fact: closed versions are appended (once per run),
    then the open versions are written, which commits the run. With ``closed_before`` the input
    holds only versions this run changed or opened plus all open ones (not earlier closed ones).
    Returns the whole history as of this run."""
    staged = warehouse.stage(versions, f"{fact}_versions", run_at)
    closed = staged.where(F.col("valid_to").isNotNull())
    if not closed_before:
        previous = warehouse.committed_stamp(SILVER, open_table(fact), run_at)
        if previous is not None:
            earlier = warehouse.read_parts(SILVER, closed_table(fact), schema=staged.schema, through=previous)
            closed = closed.join(earlier.select("scd_id"), "scd_id", "left_anti").select(*staged.columns)
    warehouse.append(closed, SILVER, closed_table(fact), run_at)
    warehouse.write(staged.where(F.col("valid_to").isNull()), SILVER, open_table(fact), run_at)
    warehouse.unstage(f"{fact}_versions", run_at)
    return read_history(warehouse, fact)


def snapshot_fact(warehouse: Warehouse, fact: str, run_at) -> DataFrame:
    """One snapshot run of a fact: clean the newest bronze table and advance the open versions left
    by the previous run; the run's closed versions are appended and its open versions written.
    Returns the whole history as of this run. A run already committed is not redone."""
    spec = FACTS[fact]
    if warehouse.has_run(SILVER, open_table(fact), run_at):
        stamp_after = run_stamp(run_at)
        opened = warehouse.read_run(SILVER, open_table(fact), run_at)
        closed = warehouse.read_parts(SILVER, closed_table(fact), schema=opened.schema, through=stamp_after)
        return closed.unionByName(opened)
    newest = warehouse.committed_stamp("bronze", spec.bronze_table)
    if newest is None:
        raise ValueError(f"bronze.{spec.bronze_table} has not been loaded")
    previous = warehouse.committed_stamp(SILVER, open_table(fact), run_at)
    if previous is None:
        # The first run only opens versions: nothing to close, so nothing to split or append.
        bronze = warehouse.read("bronze", spec.bronze_table)
        warehouse.write(snapshot_init(spec.clean(bronze), spec.key), SILVER, open_table(fact), run_at)
        return read_history(warehouse, fact)
    changed = changed_rows(warehouse, spec.bronze_table, SPECS[spec.bronze_table].key, previous, newest)
    if changed is None:
        bronze = warehouse.read("bronze", spec.bronze_table)
        opened = warehouse.read(SILVER, open_table(fact), before_run=run_at)
        return write_history(warehouse, fact, snapshot(opened, spec.clean(bronze), spec.key), run_at)
    changed = warehouse.stage(spec.clean(changed), f"{fact}_changed", run_at)
    if not changed.isEmpty():
        advance_changed(warehouse, fact, changed, run_at)
    warehouse.unstage(f"{fact}_changed", run_at)
    return read_history(warehouse, fact)


def advance_changed(warehouse: Warehouse, fact: str, changed: DataFrame, run_at) -> None:
    """Advance the history with only the bronze rows written since its last run, one for each key.

    A row no run has rewritten was already compared with its open version, so it cannot open a
    new one; comparing the changed rows alone gives the same history. Only the open versions of
    their keys are read, and only versions that end or begin are written.
    """
    key = FACTS[fact].key
    keys = changed.select(key)
    keys = F.broadcast(keys) if changed.count() <= BROADCAST_KEYS else keys
    affected = warehouse.read_keys(SILVER, open_table(fact), keys, before_run=run_at)
    known = affected.withColumn("__known", F.lit(True))
    advanced = snapshot_advance(known, changed.withColumn("__known", F.lit(False)), key, validate=False)
    moved = warehouse.stage(advanced.where(~F.col("__known") | F.col("valid_to").isNotNull()), f"{fact}_advanced", run_at)
    closed, begun = (moved.where(c).drop("__known") for c in (F.col("__known"), ~F.col("__known")))
    warehouse.append(closed, SILVER, closed_table(fact), run_at)
    warehouse.merge(begun, SILVER, open_table(fact), run_at, key, begun.count() - closed.count())
    warehouse.unstage(f"{fact}_advanced", run_at)


def close_deleted(warehouse: Warehouse, fact: str, source: DataFrame, run_at) -> int:
    """Carry deletions in the source into the warehouse: rows whose key ``source`` lacks leave the fact's bronze
    table, and their open versions end at ``run_at``. Returns how many versions were closed.

    Keys are compared exactly. No version is opened, removed or otherwise changed, and without deletions nothing is
    written, so running again changes nothing. Bronze and silver are each compared with the source, so a run
    that stopped between them can be started again."""
    spec = FACTS[fact]
    key = SPECS[spec.bronze_table].key
    keys = source.select(F.col(key).cast("string").alias("__key")).where("__key IS NOT NULL")

    def gone(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """The keys that the source lacks, compared as keys alone: whole rows need not meet the source."""
        missing = df.select(key).join(keys, F.col(key).cast("string") == F.col("__key"), "left_anti")
        staged = warehouse.stage(missing, name, run_at)
        count = staged.count()
        return F.broadcast(staged) if count <= BROADCAST_KEYS else staged, count

    bronze = warehouse.read("bronze", spec.bronze_table)
    deleted, count = gone(bronze, f"{fact}_deleted")
    if count:
        warehouse.write(rows_without_keys(bronze, deleted, [key]), "bronze", spec.bronze_table, run_at)
        # No row was changed, so the next history run has nothing to compare.
        warehouse.append(bronze.limit(0), "bronze", changes_table(spec.bronze_table), run_at)
    opened = warehouse.read(SILVER, open_table(fact))
    deleted, closed = gone(opened, f"{fact}_deleted")
    if closed:
        ended = rows_with_keys(opened, deleted, [key]).withColumn("valid_to", F.lit(run_at).cast("timestamp_ntz"))
        warehouse.append(ended, SILVER, closed_table(fact), run_at)
        warehouse.write(rows_without_keys(opened, deleted, [key]), SILVER, open_table(fact), run_at)
    warehouse.unstage(f"{fact}_deleted", run_at)
    return closed
