"""How each load changed the revenue reported for past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.text import sentence_case
from lakeload.jobs.bronze import FIRST_LOAD, daily_order_batches
from lakeload.jobs.common import order_changes, source_frames
from lakeload.sources.storage import Warehouse

MONEY = "decimal(38,2)"


def restated_days(writes: DataFrame) -> DataFrame:
    """``run, order_day`` and the orders and revenue reported before and after, for each day whose figures a run
    changed. ``writes`` holds each order as each run wrote it: ``run, order_id, order_day, amount``, with a NULL day
    where the order does not count.

    A write takes the order's earlier share from one day and adds its new share to another, so only differences are
    summed, and no run's whole report is ever computed. The windows hold at most one row a run."""
    runs = Window.partitionBy("order_id").orderBy("run")
    both = writes.withColumns({"old_day": F.lag("order_day").over(runs), "old_amount": F.lag("amount").over(runs)})
    shares = both.select("run", F.explode(F.array(
        F.struct(F.col("order_day").alias("order_day"), F.lit(1).alias("n"), F.col("amount").cast(MONEY).alias("amount")),
        F.struct(F.col("old_day").alias("order_day"), F.lit(-1).alias("n"), (-F.col("old_amount")).cast(MONEY).alias("amount")),
    )).alias("share")).select("run", "share.*").where("order_day IS NOT NULL")
    changed = shares.groupBy("run", "order_day").agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY).alias("amount"))
    until = Window.partitionBy("order_day").orderBy("run")
    after = changed.where("n <> 0 OR amount <> 0").withColumns({
        "orders_after": F.sum("n").over(until), "revenue_after": F.sum("amount").over(until).cast(MONEY)})
    return after.select(
        "run", "order_day", (F.col("orders_after") - F.col("n")).alias("orders_before"), "orders_after",
        (F.col("revenue_after") - F.col("amount")).cast(MONEY).alias("revenue_before"), "revenue_after")


def load_revenue(warehouse: Warehouse, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Write ``reports.revenue_restatements``, what the first load and each daily run since changed, and
    ``reports.daily_revenue``, the figures after the last run. Returns the former."""
    days = changes.select(F.to_date("captured_at").alias("run_day")).distinct()
    # One row a day, so numbering them in one task is no burden.
    days = days.withColumn("run", F.row_number().over(Window.orderBy("run_day")) + 1)
    first = orders.withColumns({"run": F.lit(1), "run_day": F.lit(FIRST_LOAD.date())})
    written = ["run", "order_id", "order_date", "order_status", "total_amount"]
    writes = first.select(*written).unionByName(daily_order_batches(changes).join(days, "run_day").select(*written))
    counted = F.when(sentence_case("order_status") == "Completed", F.to_date("order_date"))
    restated = restated_days(writes.select(
        "run", "order_id", counted.alias("order_day"), F.coalesce("total_amount", F.lit(0)).alias("amount")))
    first_day = first.select("run_day", "run").limit(1)
    restated = restated.join(days.unionByName(first_day), "run").select(
        "run", "run_day", "order_day", "orders_before", "orders_after", "revenue_before", "revenue_after")
    log = warehouse.write(restated, "reports", "revenue_restatements", FIRST_LOAD)
    last = log.groupBy("order_day").agg(F.max_by(F.struct("orders_after", "revenue_after"), "run").alias("last"))
    report = last.select("order_day", F.col("last.orders_after").alias("orders"), F.col("last.revenue_after").alias("revenue"))
    warehouse.write(report.where("orders > 0"), "reports", "daily_revenue", FIRST_LOAD)
    return log


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past days whose completed orders or revenue a load changed, with the figures before and after, over the first
    load and every daily run."""
    warehouse = Warehouse.fresh(spark, "revenue")
    return load_revenue(warehouse, source_frames(spark, source_dir)["orders"], order_changes(spark, source_dir))
