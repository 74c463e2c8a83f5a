"""The masked copy, the demand forecast and the lasting ids of the sales mart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.jobs import forecast, mart, masking
from lakeload.jobs.common import source_frames
from lakeload.jobs.identity import account_clusters
from lakeload.sources.storage import Warehouse
from tests.conftest import data_dir, duck, normalized


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masked_copy_keeps_links_and_no_personal_data(spark, folder):
    src = source_frames(spark, data_dir(folder))
    warehouse = Warehouse.fresh(spark, "masked-test")
    # The secret is made up for the test.
    masking.copy_masked(warehouse, src, "a made-up secret")
    copy = {name: warehouse.read("masked", name) for name in src}
    assert normalized(account_clusters(copy["users"]).collect()) == normalized(account_clusters(src["users"]).collect())
    before, after = ({r.user_id: r for r in t["users"].collect()} for t in (src, copy))
    emails = {r.email for r in before.values()}
    phones = {r.phone_number for r in before.values()}
    assert set(before) == set(after)
    for i, row in after.items():
        assert row.password_hash is None and (row.created_at, row.updated_at) == (before[i].created_at, before[i].updated_at)
        assert (row.email is None) == (not (before[i].email or "").strip())
        assert (row.phone_number is None) == (not any(c.isdigit() for c in before[i].phone_number or ""))
        assert row.email is None or row.email not in emails
        assert row.phone_number is None or row.phone_number not in phones
    addresses = copy["user_addresses"]
    assert addresses.where("postal_code IS NOT NULL").isEmpty()
    assert addresses.join(src["user_addresses"].select("full_address"), "full_address", "left_semi").isEmpty()
    kept = ["address_id", "user_id", "province", "city"]
    assert normalized(addresses.select(kept).collect()) == normalized(src["user_addresses"].select(kept).collect())
    for name in set(src) - {"users", "user_addresses"}:
        assert copy[name].schema == src[name].schema and normalized(copy[name].collect()) == normalized(src[name].collect())


def test_masked_values_follow_the_secret(spark):
    users = source_frames(spark, data_dir("sf0.001"))
    emails = lambda secret: {r.user_id: r.email for r in masking.masked_tables(users, secret)["users"].collect()}
    one, again, other = emails("first"), emails("first"), emails("second")
    assert one == again and not set(filter(None, one.values())) & set(other.values())
    plan = masking.masked_tables(users, "findable")["users"]._jdf.queryExecution().toString()
    assert "findable" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, folder):
    path = data_dir(folder)
    rows = forecast.product_demand_forecast(spark, path).collect()
    con = duck(path)
    demand = """SELECT product_id, CAST(date_trunc('week', order_date) AS DATE), sum(quantity)
        FROM ({}) JOIN order_items USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL"""
    later = "SELECT order_id, arg_max(order_date, captured_at) AS order_date FROM order_changes GROUP BY order_id"
    actual = {(p, w): float(u or 0) for p, w, u in con.execute(demand.format(later)).fetchall()}
    past = {(p, w): float(u or 0) for p, w, u in con.execute(demand.format("SELECT order_id, order_date FROM shop_orders")).fetchall()}
    products = con.execute("SELECT count(*) FROM products").fetchone()[0]
    assert len({(r.product_id, r.week_start) for r in rows}) == len(rows) == 4 * products
    assert {r.week_start for r in rows} == {dt.date(2026, 3, 30) + dt.timedelta(weeks=n) for n in range(4)}
    assert all(0 <= r.units < float("inf") for r in rows)
    error = sum(abs(r.units - actual.get((r.product_id, r.week_start), 0.0)) for r in rows)
    repeated = sum(
        abs(past.get((r.product_id, dt.date(2026, 3, 16)), 0.0) - actual.get((r.product_id, r.week_start), 0.0)) for r in rows)
    assert error <= 0.9 * repeated


def test_forecast_without_orders_is_zero(spark):
    src = source_frames(spark, data_dir("sf0.001"))
    rows = forecast.forecast_demand(src["products"], src["orders"].limit(0), src["order_items"], dt.date(2026, 3, 27)).collect()
    assert rows and {r.units for r in rows} == {0.0}


def test_places_keep_their_ids(spark):
    warehouse = Warehouse.fresh(spark, "places-test")
    some = [("Bali", "Ubud"), (None, "Ubud"), ("Jawa Barat", "Bandung"), ("Jawa Barat", "Bandung")]
    more = [("Aceh", "Sabang"), (None, None), *some[:2]]
    schema = "province string, city string"
    first = mart.load_places(warehouse, spark.createDataFrame(some, schema), dt.datetime(2026, 4, 1)).collect()
    second = mart.load_places(warehouse, spark.createDataFrame(more, schema), dt.datetime(2026, 4, 2))
    ids = {(r.province, r.city): r.place_id for r in second.collect()}
    assert {(r.province, r.city): r.place_id for r in first}.items() <= ids.items()
    assert second.count() == 5 == second.agg(F.countDistinct("place_id")).first()[0]
