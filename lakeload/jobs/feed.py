"""Monitoring of the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.sketches import approx_quantiles
from lakeload.sources.tables import SourceTables


def order_change_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capture day: distinct change rows, how many lack an update time, how many are older than
    the daily cutoff (updated before the previous midnight, so a daily run drops them), and the
    median, 90th and 99th percentile of the capture delay in hours. Shows how far back a catch-up
    run's cutoff must reach to recover late rows."""
    changes = SourceTables(spark, source_dir).read("order_changes").dropDuplicates(["order_id", "captured_at"])
    day = F.to_date("captured_at")
    cutoff = F.timestamp_add("DAY", F.lit(-1), day.cast("timestamp_ntz"))
    # Zone-less difference: wall-clock hours between the update and the capture.
    lag_hours = F.expr("timestampdiff(MICROSECOND, updated_at, captured_at)") / F.lit(3.6e9)
    rows = changes.select(
        day.alias("capture_day"),
        F.col("updated_at").isNull().alias("__no_time"),
        (F.col("updated_at") < cutoff).alias("__before_cutoff"),
        lag_hours.alias("lag_hours"),
    )
    counts = rows.groupBy("capture_day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("__no_time"), 1)).alias("without_update_time"),
        F.count(F.when(F.col("__before_cutoff"), 1)).alias("before_cutoff"),
    )
    lags = approx_quantiles(rows, "capture_day", "lag_hours", [0.5, 0.9, 0.99], ["lag_p50_hours", "lag_p90_hours", "lag_p99_hours"], count_alias="__timed")
    return counts.join(lags.drop("__timed"), "capture_day", "left")
