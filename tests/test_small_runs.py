"""Runs that change few rows of a table write few rows, and checks hold and move no more than they need."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.operators import relational
from lakeload.operators.history import advance_many, snapshot_init
from lakeload.operators.quality import repeated_keys, split_valid
from lakeload.plans.bronze import SPECS, load_table, stage_order_times, stage_user_times
from lakeload.plans.silver import count_history, open_table, snapshot_fact
from lakeload.sources.storage import Warehouse, changes_table
from tests.test_plans import plan_text

DAYS = [dt.datetime(2026, 2, d) for d in range(1, 9)]


@pytest.fixture
def stored(spark):
    """A made-up table of 100 rows in a warehouse."""
    warehouse = Warehouse.fresh(spark, "small-runs")
    warehouse.write(spark.range(100).select("id", F.lit("old").alias("value")), "bronze", "things", DAYS[0])
    return warehouse


def test_a_small_merge_leaves_the_stored_table_alone(spark, stored):
    part = lambda first, value: spark.range(first, first + 20).select("id", F.lit(value).alias("value"))
    values = lambda df: {r["value"]: r["n"] for r in df.groupBy("value").agg(F.count("*").alias("n")).collect()}
    stored.merge(part(90, "b"), "bronze", "things", DAYS[1], "id", 10)
    stored.merge(part(80, "c"), "bronze", "things", DAYS[2], "id", 0)
    stored.merge(part(80, "again"), "bronze", "things", DAYS[2], "id", 0)  # the same run once more
    assert len(stored.versions("bronze", "things")) == 1 and stored.read_parts("bronze", changes_table("things")).count() == 40
    other = Warehouse(spark, stored.root)
    assert values(other.read("bronze", "things")) == {"old": 80, "b": 10, "c": 20} and other.count("bronze", "things") == 110
    assert values(other.read("bronze", "things", before_run=DAYS[2])) == {"old": 90, "b": 20}
    assert values(other.read_keys("bronze", "things", spark.createDataFrame([(1,), (85,), (105,), (500,)], "id long"))) == {"old": 1, "c": 1, "b": 1}
    other.merge(part(0, "d"), "bronze", "things", DAYS[3], "id", 0)
    assert len(other.versions("bronze", "things")) == 2  # the parts have grown to half the table
    assert values(other.read("bronze", "things")) == {"old": 60, "b": 10, "c": 20, "d": 20} and other.count("bronze", "things") == 110


def test_a_later_history_run_writes_only_versions_that_begin_or_end(spark):
    """Made-up order lines, two of 50 of which follow an order that changed."""
    at, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1)
    items = spark.range(50).selectExpr("id AS item_id", "concat('o', id) AS order_id", "1L AS product_id", "1 AS quantity", "2.0 AS unit_price_at_purchase")
    orders = lambda changed: items.select("order_id", F.when(F.col("item_id") < changed, F.lit(later)).otherwise(F.lit(at)).cast("timestamp_ntz").alias("updated_at"))
    warehouse, spec = Warehouse.fresh(spark, "line-history"), SPECS["order_items"]
    load_table(warehouse, spec, {"order_items": items, "orders": orders(0)}, DAYS[0])
    snapshot_fact(warehouse, "fact_order_items", DAYS[0])
    times = stage_order_times(warehouse, orders(2), DAYS[1], DAYS[0], ["order_items"])
    assert times.count() == 2
    load_table(warehouse, spec, {"order_items": items, "orders": times}, DAYS[1], since=DAYS[0])
    history = snapshot_fact(warehouse, "fact_order_items", DAYS[1])
    assert history.count() == count_history(warehouse, "fact_order_items") == 52
    assert {r["item_id"] for r in history.where("valid_to IS NOT NULL").collect()} == {"0", "1"}
    written = warehouse.read_parts("silver", changes_table(open_table("fact_order_items")))
    assert written.count() == 2 and len(warehouse.versions("silver", open_table("fact_order_items"))) == 1


def test_a_later_run_does_not_shuffle_addresses_to_meet_few_changed_users(spark):
    """Made-up addresses of 50 users, two of whom changed."""
    at, later = dt.datetime(2025, 1, 1), dt.datetime(2026, 4, 1)
    addresses = spark.range(50).selectExpr(
        "id AS address_id", "id AS user_id", "'p' AS province", "'c' AS city", "'1' AS postal_code", "'a' AS full_address")
    users = lambda changed: spark.range(50).select(F.col("id").alias("user_id"), F.lit(at).cast("timestamp_ntz").alias("created_at"), F.when(
        F.col("id") < changed, F.lit(later)).otherwise(F.lit(at)).cast("timestamp_ntz").alias("updated_at"))
    warehouse, spec = Warehouse.fresh(spark, "addresses"), SPECS["user_addresses"]
    assert stage_user_times(warehouse, users(0), DAYS[0], None).count() == 50
    load_table(warehouse, spec, {"user_addresses": addresses, "users": users(0)}, DAYS[0])
    times = stage_user_times(warehouse, users(2), DAYS[1], DAYS[0])
    assert times.count() == 2
    sources = {"user_addresses": addresses, "users": times}
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in plan_text(spec.changes(sources, DAYS[1], DAYS[0]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    result = load_table(warehouse, spec, sources, DAYS[1], since=DAYS[0])
    assert (result.changed_rows, result.row_count) == (2, 50)


def test_key_counts_are_dealt_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "KEYS_PER_TASK", 10)
    df = spark.range(95).selectExpr("nullif(id % 90, 7) AS k")
    counted = relational.count_keys(df, "k")
    assert "hashpartitioning(k#" in plan_text(counted) and ", 10), REPARTITION_BY_NUM" in plan_text(counted)
    assert {(r["k"], r["occurrences"]) for r in relational.duplicate_keys(df, "k").collect()} == {(0, 2), (1, 2), (2, 2), (3, 2), (4, 2), (None, 1)}


def test_history_of_many_runs_shuffles_no_version_ids(spark):
    events = spark.range(9).selectExpr("id % 3 AS k", "TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(int(id)) AS updated_at", "id AS run")
    history = advance_many(None, events, "k", ["run"])
    exchanges = [part.split("\n")[1] for part in plan_text(history).split(") Exchange\n")[1:]]
    assert exchanges and not any("scd_id" in line for line in exchanges)
    again = snapshot_init(history.select("k", "updated_at"), "k")
    ids = lambda df: sorted(r["scd_id"] for r in df.collect())
    assert ids(history) == ids(again) and len(set(ids(history))) == 9


def test_checked_rows_are_not_shuffled_to_meet_few_repeated_keys(spark, stored):
    rows = stored.read("bronze", "things")
    rows = rows.unionByName(rows.where("id < 3"))
    repeated = stored.stage(repeated_keys(rows, "id"), "repeated", DAYS[0])
    passing, failing = split_valid(rows, "id", {"value": 2}, repeated)
    assert "hashpartitioning" not in plan_text(passing) and "BroadcastHashJoin" in plan_text(passing)
    assert passing.count() == 0 and failing.where("array_contains(rules, 'repeated_key')").count() == 6
