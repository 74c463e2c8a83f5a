"""Projections, filters, joins and aggregates the loads are built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.config import SOURCE_SYSTEM
from lakeload.functions.time import ts


def stamp_audit(df: DataFrame, ingested_at, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Append the audit columns ``_ingested_at`` (the run time) and ``_source_system``."""
    return df.withColumns({"_ingested_at": ts(ingested_at), "_source_system": F.lit(source_system)})


def conform(df: DataFrame, schema: T.StructType | Sequence[tuple[str, str | T.DataType]]) -> DataFrame:
    """Select, order and cast columns to a target shape; a column missing from ``df`` is NULL."""
    fields = schema.fields if isinstance(schema, T.StructType) else None
    pairs = [(f.name, f.dataType) for f in fields] if fields is not None else list(schema)
    have = set(df.columns)
    return df.select(
        *[(F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in pairs]
    )


def changed_since(df: DataFrame, watermark: str, since) -> DataFrame:
    """Rows whose watermark is at or after ``since``: inclusive, no upper bound, NULLs dropped.

    The comparison is a plain column predicate, so it reaches the parquet scan as a pushed filter.
    """
    return df.where(F.col(watermark) >= ts(since))


def match_ci(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose text contains ``pattern`` ignoring case (padding and case noise still match)."""
    return df.where(contains_ci(column, pattern))


def contains_ci(column: str | Column, pattern: str) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return c.ilike(f"%{escaped}%")


def inherit_parent_columns(child: DataFrame, parent: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Give each child row columns of its parent (matched exactly on ``on``); orphans get NULLs.

    The parent must be unique on ``on`` (checked by the callers' key rules); a left join then keeps
    every child row exactly once.
    """
    clash = set(cols) & set(child.columns)
    if clash:
        raise ValueError(f"child already has columns {sorted(clash)}")
    return child.join(parent.select(on, *cols), on, "left").select(*child.columns, *cols)


def keep_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key is in ``keys`` (``key IN (subquery)``), as a left semi join."""
    return df.join(keys, on, "left_semi").select(*df.columns)


def price_lines(items: DataFrame, products: DataFrame, price: str = "unit_price_at_purchase", base: str = "base_price") -> DataFrame:
    """Order lines beside their product's catalogue price (``base_price`` as double, NULL when the
    product is missing) and ``price_matches``: the line's price equals it (NULL when either is)."""
    catalogue = products.select("product_id", F.col(base).cast("double").alias("base_price"))
    lines = items.withColumn("unit_price", F.col(price).cast("double"))
    return lines.join(catalogue, "product_id", "left").withColumn(
        "price_matches", F.col("unit_price") == F.col("base_price")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key. NULL references are allowed."""
    keys = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row, ``max_key``: the highest key so far, 0 when the table is empty."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("max_key"))


def collect_children(df: DataFrame, parent_key: str, child_key: str, alias: str | None = None) -> DataFrame:
    """Each parent's child keys as one ascending array without repeats."""
    return df.groupBy(parent_key).agg(
        F.sort_array(F.collect_set(child_key)).alias(alias or f"{child_key}s")
    )


# Rows whose keys one task counts: about 200 MB of hash table, whatever the size of the input.
KEYS_PER_TASK = 1_000_000


def count_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """How many rows hold each key, as ``occurrences``.

    Nearly every key of a source table is its own, so counting holds them all in memory. A large table is therefore
    dealt over as many tasks as its rows need; a very frequent key is one entry of its task's table."""
    keys = [key] if isinstance(key, str) else list(key)
    keyed = df.select(*keys)
    tasks = -(-keyed.count() // KEYS_PER_TASK)
    if tasks > 1:
        keyed = keyed.repartition(tasks, *keys)
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, and NULL keys, with ``occurrences``."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    return count_keys(df, keys).where((F.col("occurrences") > 1) | any_null)


def first_n(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """At most ``n`` rows, the first by ``order_by`` (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared in turn; NULL sorts lowest).

    Computed as a ``max`` over a struct, which aggregates partially on the map side, so a key with
    very many rows never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns]
    best = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], F.struct(*rest).alias("__row")))
    return df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(best.alias("__best")).select("__best.__row.*")


def _same_keys(df: DataFrame, keyed: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    wanted = keyed.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    return df.join(wanted, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)], how)


def rows_with_keys(df: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys ``keyed`` holds (NULL equals NULL). Where ``keyed`` is small, it is
    broadcast and ``df`` is not shuffled."""
    return _same_keys(df, keyed, keys, "left_semi")


def rows_without_keys(df: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys ``keyed`` lacks: the rest of :func:`rows_with_keys`."""
    return _same_keys(df, keyed, keys, "left_anti")
