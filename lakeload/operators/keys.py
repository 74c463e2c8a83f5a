"""Consecutive surrogate keys without a global sort into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.relational import max_key

_POSITION_BITS = 33


def consecutive_keys(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "key",
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order_by`` order (which must be unique).

    Rows are range-partitioned by the sort key into ``buckets`` (by default the session's number of
    shuffle partitions, which follows the data) and sorted inside each bucket; a
    row's number is the rows in earlier buckets plus its position in its own. The bucketed, sorted
    data is checkpointed to the shared folder first, so the numbering cannot change if a task is
    retried. Only the per-bucket counts (one row per bucket) are combined in a single task.
    """
    parts = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    placed = ordered.withColumn("__bucket", F.spark_partition_id()).withColumn(
        "__pos",
        F.monotonically_increasing_id() - F.shiftleft(F.col("__bucket").cast("long"), _POSITION_BITS),
    ).checkpoint(eager=True)
    counts = placed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    first = F.lit(start) if isinstance(start, int) else start
    numbered = placed.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (first + F.col("__offset") + F.col("__pos")).cast("long")
    )
    return numbered.drop("__bucket", "__pos", "__offset")


def assign_keys(
    new_rows: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Give ``new_rows`` consecutive ``key`` values after the highest key in ``existing`` (0 when
    it is empty), in ``order_by`` order."""
    top = max_key(existing, key).first()["max_key"]
    return consecutive_keys(new_rows, order_by, name=key, start=int(top) + 1, buckets=buckets)
