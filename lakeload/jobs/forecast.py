"""Weekly demand forecasts for buying stock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.bronze import FIRST_LOAD
from lakeload.jobs.common import source_frames

# Numbers of past weeks whose median may serve as the forecast.
WINDOWS = (4, 8, 13, 26, 48)
WEEKS_AHEAD = 4


def weekly_demand(products: DataFrame, orders: DataFrame, items: DataFrame, last_week: dt.date, weeks: int) -> DataFrame:
    """``product_id, week_start, units`` for every product and each of the ``weeks`` weeks up to ``last_week`` (a
    Monday), with 0 where nobody ordered."""
    first = last_week - dt.timedelta(weeks=weeks - 1)
    dated = orders.select("order_id", F.to_date(F.date_trunc("week", "order_date")).alias("week_start"))
    sold = items.join(dated.where(F.col("week_start").between(first, last_week)), "order_id")
    sold = sold.groupBy("product_id", "week_start").agg(F.sum("quantity").alias("units"))
    every_week = F.explode(F.sequence(F.lit(first), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    grid = products.select("product_id").distinct().select("product_id", every_week)
    return grid.join(sold, ["product_id", "week_start"], "left").fillna(0, ["units"])


def _medians(demand: DataFrame, last_week: dt.date, windows: Sequence[int]) -> DataFrame:
    """Each product's median week in the last ``n`` weeks up to ``last_week``, as ``last_<n>``."""
    recent = lambda n: F.col("week_start") > F.lit(last_week - dt.timedelta(weeks=n))
    known = demand.where(F.col("week_start") <= F.lit(last_week))
    return known.groupBy("product_id").agg(
        *[F.percentile(F.when(recent(n), F.col("units")), F.lit(0.5)).alias(f"last_{n}") for n in windows])


def best_window(demand: DataFrame, last_week: dt.date, windows: Sequence[int] = WINDOWS, ahead: int = WEEKS_AHEAD) -> int:
    """The number of past weeks whose median would have forecast the last ``ahead`` known weeks with the least error."""
    origin = last_week - dt.timedelta(weeks=ahead)
    tried = demand.where(F.col("week_start") > F.lit(origin)).join(_medians(demand, origin, windows), "product_id")
    errors = tried.agg(*[F.sum(F.abs(F.col("units") - F.col(f"last_{n}"))).alias(str(n)) for n in windows]).first()
    return min(windows, key=lambda n: (errors[str(n)] or 0.0, -n))


def forecast_demand(products: DataFrame, orders: DataFrame, items: DataFrame, known_until: dt.date) -> DataFrame:
    """``product_id, week_start, units`` for the four weeks from the first Monday after ``known_until``, the day up to
    which ``orders`` are complete.

    Most products sell a few units a week, so a single week says little. The median of many weeks has the least
    absolute error and ignores sale days; how many weeks it takes is learned from the last known weeks."""
    monday = known_until - dt.timedelta(days=known_until.weekday())
    last_week = monday - dt.timedelta(weeks=1)
    demand = weekly_demand(products, orders, items, last_week, max(WINDOWS) + WEEKS_AHEAD)
    window = best_window(demand, last_week)
    weeks = F.array(*[F.lit(monday + dt.timedelta(weeks=n)) for n in range(1, WEEKS_AHEAD + 1)])
    return _medians(demand, last_week, [window]).select(
        "product_id", F.explode(weeks).alias("week_start"), F.col(f"last_{window}").alias("units"))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many units of each product customers will order in each of the four weeks from 30 March 2026."""
    src = source_frames(spark, source_dir)
    return forecast_demand(src["products"], src["orders"], src["order_items"], FIRST_LOAD.date())
