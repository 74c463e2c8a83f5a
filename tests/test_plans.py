"""Physical plans: watermark filters reach the parquet scan, and the jobs' plans hold no Python
evaluation, no cartesian product and no window over one single partition of a large table."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakeload.jobs import quality, sketches
from lakeload.jobs.common import current_orders, order_changes, source_frames
from lakeload.operators.history import advance_many, snapshot_init
from lakeload.plans.bronze import SPECS
from lakeload.plans.silver import clean_orders
from lakeload.streaming.changes import cleaned_images
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "SinglePartition")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_watermark_filter_is_pushed_to_the_scan(spark):
    src = source_frames(spark, data_dir("sf0.001"))
    text = plan_text(SPECS["orders"].changes(src, "2026-03-28 00:30:00", "2026-03-27 00:00:00"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at,2026-03-27T00:00)" in text
    child = plan_text(SPECS["order_items"].changes(src, "2026-03-28 00:30:00", "2026-03-27 00:00:00"))
    assert "GreaterThanOrEqual(updated_at,2026-03-27T00:00)" in child
    assert "LeftOuter" not in child


@pytest.mark.parametrize(
    "build",
    [
        lambda s, p: quality.orphan_rows_report(s, p),
        lambda s, p: quality.order_total_check(s, p),
        lambda s, p: quality.duplicate_key_report(s, p),
        lambda s, p: sketches.distinct_buyers_per_product_approx(s, p),
        lambda s, p: current_orders(source_frames(s, p)["orders"], order_changes(s, p)),
    ],
)
def test_plans_stay_in_the_jvm_and_partitioned(spark, build):
    text = plan_text(build(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, word


def test_history_replay_window_is_partitioned_by_key(spark):
    path = data_dir("sf0.001")
    src = source_frames(spark, path)
    first = snapshot_init(clean_orders(SPECS["orders"].extract(src, "2026-03-27 00:30:00")), "order_id")
    events = cleaned_images(order_changes(spark, path).dropDuplicates(["order_id", "captured_at"]))
    text = plan_text(advance_many(first, events, "order_id", ["captured_at"]))
    assert "Window" in text and "hashpartitioning(order_id" in text
    for word in FORBIDDEN:
        assert word not in text, word
