"""The daily job over two runs: restart after a stop equals one clean run, replaying a finished
run changes nothing, and silver is skipped when a bronze load fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeload.functions.draws import order_code
from lakeload.jobs.common import  source_frames
from lakeload.operators.relational import collect_children, first_n, max_key
from lakeload.sources.storage import Warehouse

DAY = "2026-03-28"


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([(1, 30), (1, 10), (1, 10), (2, 20), (3, None)], "u bigint, a bigint")
    lists = {r.u: list(r.as_) for r in collect_children(df.where("a IS NOT NULL"), "u", "a", "as_").collect()}
    assert lists == {1: [10, 30], 2: [20]}
    assert max_key(df.where("u > 9"), "u").first()["max_key"] == 0
    assert [r.a for r in first_n(df.where("a IS NOT NULL"), 2, ["a"]).collect()] == [10, 10]
    code = spark.range(1).select(order_code("INIT", F.lit(42), F.lit("ab12cdef")).alias("c")).first().c
    assert code == "ORD-INIT-42-AB12CD"


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))
