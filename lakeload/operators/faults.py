"""Repeatable fault injection: dirty copies of clean tables for exercising pipelines at scale.

Every choice comes from :func:`lakeload.functions.draw` over the row key, so a dirty copy is the
same on every run, partitioning and retry, and a test can state exactly which rows changed.
Rates are percentages (0 to 100).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.draws import draw

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = ASCII_LOWER.upper()


def swap_case(c):
    """Swap the case of ASCII letters; other characters unchanged."""
    return F.translate(c, ASCII_LOWER + ASCII_UPPER, ASCII_UPPER + ASCII_LOWER)


def noisy_text(df: DataFrame, column: str, key: str, seed: int = 42) -> DataFrame:
    """15% lower-cased, 15% upper-cased, 15% padded (three spaces before, two after), 5% case-swapped,
    the rest unchanged; NULL stays NULL."""
    d = draw(seed, column, key)
    c = F.col(column)
    noisy = (
        F.when(d < 15, F.lower(c))
        .when(d < 30, F.upper(c))
        .when(d < 45, F.concat(F.lit("   "), c, F.lit("  ")))
        .when(d < 50, swap_case(c))
        .otherwise(c)
    )
    return df.withColumn(column, noisy)


def noisy_phone(df: DataFrame, column: str, key: str, seed: int = 42) -> DataFrame:
    """30% with ``+62`` written ``0``, 30% with ``+62`` written ``62``, 20% padded with one space on
    each side, the rest unchanged; NULL stays NULL."""
    d = draw(seed, column, key)
    c = F.col(column)
    noisy = (
        F.when(d < 30, F.replace(c, F.lit("+62"), F.lit("0")))
        .when(d < 60, F.replace(c, F.lit("+62"), F.lit("62")))
        .when(d < 80, F.concat(F.lit(" "), c, F.lit(" ")))
        .otherwise(c)
    )
    return df.withColumn(column, noisy)


def inject_nulls(df: DataFrame, column: str, rate: float, key: str, seed: int = 42) -> DataFrame:
    """Blank ``column`` where the row's draw is below ``rate``; NULL stays NULL."""
    return df.withColumn(column, F.when(draw(seed, column, key) >= F.lit(rate), F.col(column)))


def inject_duplicates(df: DataFrame, rate: float, key: str, seed: int = 42, label: str = "duplicate") -> DataFrame:
    """Every row once with ``copy = 1``, and once more with ``copy = 2`` where its draw is below
    ``rate``. Copies keep the row's values; new ids are assigned later (see
    :func:`lakeload.operators.keys.assign_keys`)."""
    copies = F.when(draw(seed, label, key) < F.lit(rate), F.lit(2)).otherwise(F.lit(1))
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return out.select(key, "copy", *[c for c in df.columns if c != key])
