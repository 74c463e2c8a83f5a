"""Jobs whose result is not one exact table: estimates, models, clusters, derived rows. Each is
checked against a brute-force computation or held-out accuracy on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeload.functions.text import sentence_case
from lakeload.jobs import identity, models, orders, sketches
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_buyers_within_ten_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(
        duck(path).execute(
            "SELECT i.product_id, count(DISTINCT o.user_id) FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id "
            "WHERE o.user_id IS NOT NULL GROUP BY i.product_id"
        ).fetchall()
    )
    got = {r.product_id: r.buyers for r in sketches.distinct_buyers_per_product_approx(spark, path).collect()}
    assert set(got) == set(exact)
    for product, n in exact.items():
        assert abs(got[product] - n) <= 0.1 * n, (product, got[product], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_value_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, CAST(total_amount AS DOUBLE) FROM shop_orders "
        "WHERE order_date IS NOT NULL AND total_amount IS NOT NULL"
    ).fetchall()
    by_month: dict = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = {r.month: r for r in sketches.order_value_quantiles_approx(spark, path).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].orders == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            lo = max(1, math.floor(n * (q - 0.01)))
            hi = min(n, math.ceil(n * (q + 0.01)))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(lo <= r <= hi for r in ranks), (month, q, v)


def _union_find(pairs_by_value, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_value.values():
        first = members[0]
        for other in members[1:]:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    path = data_dir(folder)
    users = duck(path).execute("SELECT user_id, email, phone_number FROM shop_users").fetchall()
    groups: dict = {}
    for uid, email, phone in users:
        if email is not None:
            e = email.strip(" \t\r\n").lower()
            if e:
                groups.setdefault(("e", e), []).append(uid)
        if phone is not None:
            p = phone.strip(" \t\r\n")
            if p.startswith("+62"):
                pass
            elif p.startswith("62"):
                p = "+" + p
            elif p.startswith("0"):
                p = "+62" + p[1:]
            digits = "".join(ch for ch in p if ch.isdigit())
            if digits:
                groups.setdefault(("p", digits), []).append(uid)
    roots = _union_find(groups, [u for u, _, _ in users])
    sizes: dict = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity.user_identity_clusters(spark, path).collect()}
    assert got == {u: (roots[u], sizes[roots[u]]) for u in roots}


def test_product_categories_held_out_accuracy(spark):
    path = data_dir("sf0.01")
    got = {r.product_id: r.predicted_category_id for r in models.product_category_from_name(spark, path).collect()}
    con = duck(path)
    known = con.execute(
        "SELECT p.product_id, p.category_id FROM products p JOIN categories c ON p.category_id = c.category_id"
    ).fetchall()
    ids = {r[0] for r in con.execute("SELECT category_id FROM categories").fetchall()}
    total = con.execute("SELECT count(*) FROM products").fetchone()[0]
    assert len(got) == total and set(got.values()) <= ids
    held_out = [(p, c) for p, c in known if p % 5 == 0]
    accuracy = sum(got[p] == c for p, c in held_out) / len(held_out)
    assert accuracy >= 0.9, accuracy


def _auc(scores_labels):
    pos = [s for s, y in scores_labels if y]
    neg = [s for s, y in scores_labels if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_cancel_risk_ranks_later_outcomes(spark):
    path = data_dir("sf0.1")
    scored = {r.order_id: r.cancel_probability for r in models.order_cancel_risk(spark, path).collect()}
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    pending = duck(path).execute(
        "SELECT count(*) FROM shop_orders WHERE lower(trim(order_status, ' ' || chr(9) || chr(13) || chr(10))) = 'pending'"
    ).fetchone()[0]
    assert len(scored) == pending
    outcomes = duck(path).execute(
        "SELECT order_id, lower(trim(order_status, ' ' || chr(9) || chr(13) || chr(10))) FROM ("
        " SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC) rn FROM order_changes) WHERE rn = 1"
    ).fetchall()
    pairs = [(scored[o], s == "cancelled") for o, s in outcomes if o in scored and s in ("completed", "cancelled")]
    assert len(pairs) > 100
    assert _auc(pairs) >= 0.65


def test_fulfilment_derive_rules(spark):
    path = data_dir("odd")
    src = spark.read.parquet(f"{path}/shop_orders.parquet")
    out = orders.fulfilment_derive(spark, path)
    live = src.where(sentence_case("order_status") != "Cancelled")
    assert out.count() == live.count()
    joined = out.join(src.select("order_id", "order_date", sentence_case("order_status").alias("st")), "order_id")
    bad = joined.where(
        (F.col("payment_status") != "Success")
        | ~F.col("payment_method").isin("Credit Card", "Bank Transfer", "E-Wallet")
        | ((F.col("st") == "Completed") != (F.col("shipping_status") == "Delivered"))
        | ((F.col("shipping_status") == "Delivered") & ~F.col("tracking_number").rlike("^[0-9]{13}$"))
        | ((F.col("shipping_status") == "Packed") & F.col("tracking_number").isNotNull())
        | ((F.col("shipping_status") == "Delivered") & F.col("courier_name").isNull())
        | (F.col("shipping_cost") % 1000 != 0) | (F.col("shipping_cost") < 15000) | (F.col("shipping_cost") > 100000)
        | (F.col("order_date").isNotNull() & ~(
            (F.col("payment_date") >= F.timestamp_add("MINUTE", F.lit(1), "order_date"))
            & (F.col("payment_date") <= F.timestamp_add("MINUTE", F.lit(60), "order_date"))))
        | (F.col("order_date").isNull() & F.col("payment_date").isNotNull())
    )
    assert bad.count() == 0


def test_change_lag_profile_counts_and_quantiles(spark):
    from lakeload.jobs import feed

    path = data_dir("odd")
    con = duck(path)
    want = {
        r[0]: r[1:]
        for r in con.execute(
            "WITH rows AS (SELECT DISTINCT order_id, captured_at, updated_at FROM order_changes) "
            "SELECT CAST(captured_at AS DATE), count(*), count(*) FILTER (WHERE updated_at IS NULL), "
            "count(*) FILTER (WHERE updated_at < CAST(CAST(captured_at AS DATE) AS TIMESTAMP) - INTERVAL 1 DAY), "
            "quantile_disc(epoch_us(captured_at) - epoch_us(updated_at), 0.5) / 3.6e9 "
            "FROM rows GROUP BY 1"
        ).fetchall()
    }
    got = {r.capture_day: r for r in feed.order_change_lag_profile(spark, path).collect()}
    assert set(got) == set(want)
    for day, (n, no_time, before, median) in want.items():
        row = got[day]
        assert (row.changes, row.without_update_time, row.before_cutoff) == (n, no_time, before)
        assert row.lag_p50_hours == (None if median is None else pytest.approx(median, abs=0.01))
