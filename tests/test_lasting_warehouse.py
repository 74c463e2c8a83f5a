"""A warehouse that outlives a session: daily runs as separate commands, late changes, deletions and erasure."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from lakeload.jobs import silver
from lakeload.jobs.bronze import FIRST_LOAD
from lakeload.jobs.common import order_changes, source_frames
from lakeload.operators.history import snapshot_init, value_by_day
from lakeload.plans.bronze import BRONZE, SPECS, changes_table, load_table
from lakeload.plans.erasure import erase_users
from lakeload.plans.silver import close_deleted, read_history, snapshot_fact
from lakeload.sources.storage import Warehouse
from tests.conftest import data_dir


def rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def test_a_run_without_changes_writes_no_version(spark):
    path = data_dir("sf0.001")
    warehouse, src = Warehouse.fresh(spark, "no-changes"), source_frames(spark, path)
    load_table(warehouse, SPECS["orders"], src, FIRST_LOAD)
    snapshot_fact(warehouse, "fact_orders", FIRST_LOAD)
    later = dt.datetime(2026, 7, 1)
    result = load_table(warehouse, SPECS["orders"], src, later, since=later)
    assert (result.mode, result.changed_rows, result.row_count) == ("upsert", 0, src["orders"].count())
    before = rows(read_history(warehouse, "fact_orders"))
    assert rows(snapshot_fact(warehouse, "fact_orders", later)) == before
    assert len(warehouse.versions(BRONZE, "orders")) == len(warehouse.versions("silver", "fact_orders__open")) == 1


def test_late_changes_in_any_order_give_one_history(spark):
    path = data_dir("sf0.001")
    changes = order_changes(spark, path)
    want = rows(silver.fact_orders_late_history(spark, path))
    warehouse = Warehouse.fresh(spark, "shuffled")
    load_table(warehouse, SPECS["orders"], source_frames(spark, path), FIRST_LOAD)
    snapshot_fact(warehouse, "fact_orders", FIRST_LOAD)
    parts = [changes.where(F.pmod(F.xxhash64("order_id", "captured_at"), F.lit(3)) == i) for i in range(3)]
    random.Random(2).shuffle(parts)
    for n, part in enumerate([*parts, parts[0]]):  # one part is delivered again
        got = silver.repair_orders_history(Warehouse(spark, warehouse.root), part, dt.datetime(2026, 6, 1 + n))
    assert rows(got) == want


@pytest.fixture
def shop(spark):
    """Made-up customers, addresses and orders, each loaded once and changed once."""
    at = dt.datetime(2026, 1, 1)
    users = [(i, f"user{i}@shop.test", f"made up {i}", f"+62 {i}", at, at) for i in range(4)]
    addresses = [(10 + i, i % 4, "prov", "city", "1", f"street {i}") for i in range(6)]
    orders = [(f"o{i}", i % 4, 10, at, 5, "Pending", at) for i in range(4)] + [("O1", 1, 10, at, 5, "Pending", at)]
    frame = lambda table, data: spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in TYPES[table]))
    return {"users": frame("users", users), "user_addresses": frame("user_addresses", addresses), "orders": frame("orders", orders)}


TYPES = {
    "users": [("user_id", "long"), ("email", "string"), ("password_hash", "string"), ("phone_number", "string"),
              ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")],
    "user_addresses": [("address_id", "long"), ("user_id", "long"), *((c, "string") for c in ("province", "city", "postal_code", "full_address"))],
    "orders": [("order_id", "string"), ("user_id", "long"), ("address_id", "long"), ("order_date", "timestamp_ntz"),
               ("total_amount", "int"), ("order_status", "string"), ("updated_at", "timestamp_ntz")],
}


def test_erasure_reaches_logs_and_names_folders_of_earlier_runs(spark, shop):
    first, second, third = (dt.datetime(2026, 2, d) for d in (1, 2, 3))
    earlier = Warehouse.fresh(spark, "erasure")
    for table in ("users", "user_addresses"):
        load_table(earlier, SPECS[table], shop, first)
        load_table(earlier, SPECS[table], shop, second, since=dt.datetime(2026, 1, 1))
    asked = spark.createDataFrame([(2,), (99,), (None,)], "user_id long")
    warehouse = Warehouse(spark, earlier.root)
    left = erase_users(warehouse, asked, third)
    # Two versions and a log of each table were written by the earlier session: they are named, not deleted.
    assert len(left) == 6 and all(warehouse._exists(path) for path in left)
    for table, column in (("users", "email"), ("user_addresses", "full_address")):
        for df in (warehouse.read(BRONZE, table), warehouse.read_parts(BRONZE, changes_table(table))):
            assert {r["user_id"] for r in df.collect() if r[column] is None} == {2}
    assert warehouse.read(BRONZE, "users").where("user_id = 2").first()["created_at"] is not None


def test_deleted_orders_leave_bronze_and_later_runs_go_on(spark, shop):
    warehouse = Warehouse.fresh(spark, "deletions")
    load_table(warehouse, SPECS["orders"], shop, dt.datetime(2026, 2, 1))
    snapshot_fact(warehouse, "fact_orders", dt.datetime(2026, 2, 1))
    gone = dt.datetime(2026, 2, 2)
    assert close_deleted(warehouse, "fact_orders", shop["orders"].where("order_id NOT IN ('o1', 'o2')"), gone) == 2
    assert {r["order_id"] for r in warehouse.read(BRONZE, "orders").collect()} == {"o0", "o3", "O1"}
    ends = {r["order_id"]: r["valid_to"] for r in read_history(warehouse, "fact_orders").collect()}
    assert ends == {"o0": None, "o1": gone, "o2": gone, "o3": None, "O1": None}
    changed = shop["orders"].where("order_id = 'o0'").withColumn("updated_at", F.lit(dt.datetime(2026, 2, 3)).cast("timestamp_ntz"))
    load_table(warehouse, SPECS["orders"], {"orders": changed}, dt.datetime(2026, 2, 4), since=gone)
    assert snapshot_fact(warehouse, "fact_orders", dt.datetime(2026, 2, 4)).count() == 6


def test_values_by_day_at_the_edges_of_intervals(spark):
    """Made-up versions that begin and end on and off midnight."""
    t = lambda text: dt.datetime.fromisoformat(text)
    versions = [(1, "a", 2.5, t("2026-01-01 00:00:00"), t("2026-01-02 00:00:00")), (1, "b", 1.0, t("2026-01-02 00:00:00"), None),
                (2, "a", 0.1, t("2026-01-01 00:00:01"), t("2026-01-03 12:00:00")), (3, "a", 9.0, t("2026-01-02 01:00:00"), t("2026-01-02 02:00:00")),
                (4, "a", 0.2, t("2025-01-01 00:00:00"), None), (5, "a", 7.0, None, None)]
    history = spark.createDataFrame(versions, "id long, status string, amount double, valid_from timestamp_ntz, valid_to timestamp_ntz")
    days = value_by_day(history, "status", "amount", "2026-01-01", "2026-01-04")
    got = sorted((r["day"].day, r["status"], r["keys"], r["amount"]) for r in days.collect())
    assert got == [(1, "a", 2, 2.7), (2, "a", 2, 0.3), (2, "b", 1, 1.0), (3, "a", 2, 0.3), (3, "b", 1, 1.0), (4, "a", 1, 0.2), (4, "b", 1, 1.0)]
    assert value_by_day(snapshot_init(history.select("id", "status", "amount", F.col("valid_from").alias("updated_at")), "id"),
                        "status", "amount", "2026-01-04", "2026-01-01").count() == 0
