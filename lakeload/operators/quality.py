"""Row checks for loads: key rules, width rules, orphans, and row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.relational import duplicate_keys


def rule_violations(df: DataFrame, key: str, widths: Mapping[str, int]) -> DataFrame:
    """Per-row rules a source row breaks, as an array ``rules``: ``null_key`` when the key is NULL,
    ``too_long:<column>`` when a text value has more characters (not bytes) than its width."""
    checks = [F.when(F.col(key).isNull(), F.lit("null_key"))]
    checks += [
        F.when(F.char_length(F.col(c)) > F.lit(w), F.lit(f"too_long:{c}")) for c, w in widths.items()
    ]
    return df.withColumn("rules", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys held by more than one row."""
    return duplicate_keys(df, key).where(F.col(key).isNotNull()).select(key)


def split_valid(
    df: DataFrame, key: str, widths: Mapping[str, int], repeated: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(passing, quarantined)``: quarantined rows carry the ``rules`` they break (``repeated_key``
    included); passing rows break none and keep the input's columns. ``repeated`` are the
    :func:`repeated_keys`, if already known."""
    checked = rule_violations(df, key, widths)
    repeated = (repeated_keys(df, key) if repeated is None else repeated).withColumn("__repeated", F.lit(True))
    marked = checked.join(repeated, key, "left").withColumn(
        "rules",
        F.when(F.col("__repeated"), F.array_union(F.array(F.lit("repeated_key")), F.col("rules"))).otherwise(
            F.col("rules")
        ),
    ).drop("__repeated")
    passing = marked.where(F.size("rules") == 0).select(*df.columns)
    quarantined = marked.where(F.size("rules") > 0)
    return passing, quarantined


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``distinct_rows`` (whole rows, NULLs equal to NULLs)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
