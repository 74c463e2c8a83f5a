"""Approximate aggregates that merge map-side, so a key holding a large share of rows (one product
holds about a tenth of all order lines) never lands whole in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str | Sequence[str], value: str, rsd: float = 0.02, alias: str = "distinct") -> DataFrame:
    """Estimated distinct ``value`` per group (HyperLogLog++, relative standard deviation ``rsd``).
    Sketches are built per partition and merged, one shuffle of small buffers."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(F.approx_count_distinct(value, rsd).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
    count_alias: str = "n",
) -> DataFrame:
    """Per group: the exact count of non-NULL ``value`` and approximate quantiles whose rank error
    is at most ``1 / accuracy`` of the group's size (Greenwald-Khanna summaries, merged map-side)."""
    groups = [group] if isinstance(group, str) else list(group)
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(value).alias(count_alias), q.alias("__q"))
    return agg.select(*groups, count_alias, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_alias: str = "lines") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts and ``share``.

    Counts are exact: a partial count per partition, then one shuffle of (key, count) pairs, which
    is as cheap as a sketch when keys are few and never over- or under-counts. The large input is
    read once; the total comes from the per-key counts, checkpointed so they are not recomputed.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
    total = counted.agg(F.sum("__n")).first()[0] or 0
    if total == 0:
        return counted.select(key, F.col("__n").cast("double").alias(count_alias), F.lit(None).cast("double").alias("share")).where(F.lit(False))
    return counted.where(F.col("__n") >= F.lit(min_share * total)).select(
        key,
        F.col("__n").cast("double").alias(count_alias),
        (F.col("__n") / F.lit(float(total))).alias("share"),
    )
