"""Small hand-made cases for the operators' contracts: merge, history, cleaning, keys, faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.functions.draws import draw
from lakeload.functions.text import clean_phone, place_name, sentence_case, to_text
from lakeload.operators.history import advance_many, integrity_problems, snapshot_advance, snapshot_init
from lakeload.operators.keys import assign_keys, consecutive_keys
from lakeload.operators.merge import DuplicateKeyError, update_where, upsert
from lakeload.operators.relational import changed_since, contains_ci, orphan_rows
from lakeload.plans.bronze import SPECS, load_mode
from lakeload.sources.storage import Warehouse

T0 = dt.datetime(2026, 1, 1, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_sentence_case_cleans_labels(spark):
    df = spark.createDataFrame([("   credit CARD  ",), ("sIcEPAT",), ("J&T",), ("   ",), (None,), ("\tPending\r\n",)], "s string")
    got = [r[0] for r in df.select(sentence_case("s")).collect()]
    assert got == ["Credit card", "Sicepat", "J&t", "", "Unknown", "Pending"]


def test_to_text_cuts_only_with_width(spark):
    df = spark.createDataFrame([("ORD-INIT-12345-ABCDEF", 123456)], "o string, n bigint")
    row = df.select(to_text("o", 15).alias("a"), to_text("o").alias("b"), to_text("n").alias("c")).first()
    assert (row.a, row.b, row.c) == ("ORD-INIT-12345-", "ORD-INIT-12345-ABCDEF", "123456")


def test_to_text_strict_width_rejects_wide_numbers(spark):
    df = spark.createDataFrame([(12345,), (123456,)], "n bigint")
    assert df.where("n < 100000").select(to_text("n", 5, strict=True)).first()[0] == "12345"
    with pytest.raises(Exception):
        df.select(to_text("n", 5, strict=True)).collect()


def test_place_name_and_phone(spark):
    df = spark.createDataFrame([("  kabupaten   LUSATU ", " 0812-1 "), ("KOTA\tsodi", "62812"), (None, "+62 8")], "p string, ph string")
    got = [tuple(r) for r in df.select(place_name("p"), clean_phone("ph")).collect()]
    assert got == [("Kabupaten Lusatu", "+62812-1"), ("Kota Sodi", "+62812"), (None, "+62 8")]


def test_changed_since_is_inclusive_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, ts(-1)), (2, ts(0)), (3, ts(1)), (4, None)], "k int, u timestamp_ntz")
    assert sorted(r.k for r in changed_since(df, "u", T0).collect()) == [2, 3]


def _target(spark):
    return spark.createDataFrame(
        [(1, "a", ts(5), "old"), (2, "b", ts(5), "old"), (3, "c", ts(5), "old")],
        "k bigint, v string, u timestamp_ntz, audit string",
    )


def test_upsert_overwrites_even_with_older_or_null_values(spark):
    batch = spark.createDataFrame([(1, None, ts(1), "new"), (4, "d", ts(9), "new")], "k bigint, v string, u timestamp_ntz, audit string")
    got = {r.k: (r.v, r.u, r.audit) for r in upsert(_target(spark), batch, "k").collect()}
    assert got == {1: (None, ts(1), "new"), 2: ("b", ts(5), "old"), 3: ("c", ts(5), "old"), 4: ("d", ts(9), "new")}


def test_upsert_rejects_repeated_or_null_keys(spark):
    twice = spark.createDataFrame([(1, "x", ts(1), "n"), (1, "y", ts(2), "n")], "k bigint, v string, u timestamp_ntz, audit string")
    with pytest.raises(DuplicateKeyError):
        upsert(_target(spark), twice, "k")
    null_key = spark.createDataFrame([(None, "x", ts(1), "n")], "k bigint, v string, u timestamp_ntz, audit string")
    with pytest.raises(DuplicateKeyError):
        upsert(_target(spark), null_key, "k")


def test_upsert_of_own_columns_keeps_other_columns(spark):
    batch = spark.createDataFrame([(1, None, ts(7)), (4, "d", ts(9))], "k bigint, v string, u timestamp_ntz")
    got = {r.k: (r.v, r.u, r.audit) for r in upsert(_target(spark), batch, "k", columns=["k", "v", "u"]).collect()}
    assert got[1] == (None, ts(7), "old")
    assert got[4] == ("d", ts(9), None)
    assert got[2] == ("b", ts(5), "old")


def test_update_where_limits_to_lowest_keys(spark):
    df = spark.createDataFrame(
        [("c", "  PENDING "), ("a", "pending"), ("b", "\tPending"), ("d", "Completed"), ("e", None)], "k string, s string"
    )
    out = update_where(df, "k", contains_ci("s", "pending"), {"s": F.lit("Completed")}, limit=2)
    got = {r.k: (r.s, r.changed) for r in out.collect()}
    assert got["a"] == ("Completed", True) and got["b"] == ("Completed", True)
    assert got["c"] == ("  PENDING ", False) and got["e"] == (None, False)


def _history(spark, rows):
    src = spark.createDataFrame(rows, "k string, v string, updated_at timestamp_ntz")
    return snapshot_init(src, "k")


def test_snapshot_advance_rules(spark):
    history = _history(spark, [("a", "x", ts(1)), ("b", "x", ts(1)), ("c", "x", ts(1)), ("d", "x", None), ("e", "x", ts(1))])
    source = spark.createDataFrame(
        [("a", "x", ts(2)), ("b", "y", ts(1)), ("c", "y", ts(0)), ("d", "y", ts(3)), ("f", "z", ts(4))],
        "k string, v string, updated_at timestamp_ntz",
    )
    out = snapshot_advance(history, source, "k").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.v, r.valid_from, r.valid_to))
    assert sorted(by_key["a"], key=lambda t: t[1]) == [("x", ts(1), ts(2)), ("x", ts(2), None)]
    assert by_key["b"] == [("x", ts(1), None)]
    assert by_key["c"] == [("x", ts(1), None)]
    assert by_key["d"] == [("x", None, None)]
    assert by_key["e"] == [("x", ts(1), None)]
    assert by_key["f"] == [("z", ts(4), None)]


def test_advance_many_equals_runs_one_by_one(spark):
    first = [("a", "v0", ts(1)), ("b", "v0", None), ("c", "v0", ts(5))]
    runs = [
        [("a", "v1", ts(2)), ("b", "v1", ts(2)), ("d", "v1", ts(1))],
        [("a", "v2", ts(1.5)), ("c", "v2", ts(6)), ("d", "v2", ts(3))],
        [("a", "v3", ts(3)), ("c", "v3", ts(6)), ("d", "v3", ts(2))],
    ]
    schema = "k string, v string, updated_at timestamp_ntz"
    one_by_one = _history(spark, first)
    for rows in runs:
        one_by_one = snapshot_advance(one_by_one, spark.createDataFrame(rows, schema), "k")
    events = spark.createDataFrame([(k, v, u, i) for i, rows in enumerate(runs) for k, v, u in rows], schema + ", run int")
    at_once = advance_many(_history(spark, first), events, "k", ["run"])
    cols = ["k", "v", "updated_at", "scd_id", "version_updated_at", "valid_from", "valid_to"]
    assert sorted(map(tuple, one_by_one.select(cols).collect()), key=str) == sorted(map(tuple, at_once.select(cols).collect()), key=str)
    assert integrity_problems(at_once.where(F.col("valid_from").isNotNull()), "k").count() == 0


def test_orphan_rows_ignore_null_references(spark):
    child = spark.createDataFrame([(1, "A"), (2, "a"), (3, None)], "id int, fk string")
    parent = spark.createDataFrame([("A",)], "pk string")
    assert [r.id for r in orphan_rows(child, parent, "fk", "pk").collect()] == [2]


def test_keys_continue_after_maximum(spark):
    existing = spark.createDataFrame([], "key bigint")
    new = spark.createDataFrame([("c",), ("a",), ("b",)], "name string")
    got = {r.name: r.key for r in assign_keys(new, existing, "key", ["name"]).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}
    many = spark.range(0, 5000).select(F.format_string("id-%05d", "id").alias("name"))
    keyed = consecutive_keys(many, ["name"], name="key", start=11, buckets=7)
    rows = sorted((r.name, r.key) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(11, 5011))


def test_draw_matches_known_value(spark):
    row = spark.range(1).select(draw(42, "status", F.lit(7), 1 << 40).alias("d")).first()
    assert row.d == 1122300194


def test_load_mode_decisions(spark):
    warehouse = Warehouse.fresh(spark, "mode-test")
    orders = SPECS["orders"]
    assert load_mode(orders, warehouse, T0) == "refresh"
    empty = spark.createDataFrame([], "order_id string")
    warehouse.write(empty, "bronze", "orders", ts(-1))
    assert load_mode(orders, warehouse, T0) == "refresh"
    warehouse.write(spark.createDataFrame([("x",)], "order_id string"), "bronze", "orders", ts(-0.5))
    assert load_mode(orders, warehouse, T0) == "upsert"
    assert load_mode(SPECS["brands"], warehouse, T0) == "refresh"


def test_warehouse_keeps_previous_version_readable(spark):
    warehouse = Warehouse.fresh(spark, "atomic-test")
    warehouse.write(spark.createDataFrame([(1,)], "a int"), "bronze", "t", ts(1))
    bad = spark.createDataFrame([(1,), (0,)], "a int").select((F.lit(1) / F.col("a")).cast("int").alias("a"))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception):
            warehouse.write(bad, "bronze", "t", ts(2))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert [r.a for r in warehouse.read("bronze", "t").collect()] == [1]


def _sorted_rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_replaying_a_merge_or_an_advance_changes_nothing(spark):
    from lakeload.jobs.common import day_extract, order_changes, source_frames
    from lakeload.plans.silver import clean_orders
    from tests.conftest import data_dir

    path = data_dir("odd")
    src = source_frames(spark, path)
    first = SPECS["orders"].extract(src, "2026-03-27 00:30:00").where(F.col("order_id").isNotNull())
    first = first.dropDuplicates(["order_id"])
    batch = SPECS["orders"].changes({"orders": day_extract(order_changes(spark, path), "2026-03-28")}, "2026-03-28 00:30:00", "2026-03-27 00:00:00")
    once = upsert(first, batch, "order_id").checkpoint()
    assert _sorted_rows(upsert(once, batch, "order_id")) == _sorted_rows(once)

    history = snapshot_init(clean_orders(first), "order_id")
    advanced = snapshot_advance(history, clean_orders(once), "order_id").checkpoint()
    assert _sorted_rows(snapshot_advance(advanced, clean_orders(once), "order_id")) == _sorted_rows(advanced)
    assert integrity_problems(advanced.where(F.col("valid_from").isNotNull()), "order_id").count() == 0
