"""Row-level changes on immutable tables: upsert (merge by key) and bounded update."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.relational import duplicate_keys


class DuplicateKeyError(ValueError):
    """A change batch has a NULL or repeated key, so a merge by that key would be ambiguous."""


def check_unique_keys(df: DataFrame, key: str | Sequence[str], what: str = "batch") -> None:
    """Raise when ``df`` holds a NULL or repeated ``key`` (one small distributed job)."""
    bad = duplicate_keys(df, key).first()
    if bad is not None:
        raise DuplicateKeyError(f"{what} has a NULL or repeated key {key}: {tuple(bad)!r}")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``key``: matched rows are overwritten, new keys inserted,
    nothing deleted.

    A match overwrites unconditionally, even with an older timestamp or NULLs. The key is never
    changed and NULL keys never match. With ``columns`` only those columns are written: on update
    the other columns keep their old values, on insert they are NULL. The result has the target's
    columns in the target's order.

    Without ``columns`` the plan is an anti join of the target against the batch's keys plus a union
    with the batch; a small daily batch is broadcast, so the large target is not shuffled.
    """
    if validate:
        check_unique_keys(changes, key)
    out_cols = target.columns
    types = dict(target.dtypes)
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        batch = changes.select(*[F.col(c).cast(types[c]).alias(c) for c in out_cols])
        kept = target.join(batch.select(*keys), keys, "left_anti").select(*out_cols)
        return kept.unionByName(batch)
    if len(keys) != 1:
        raise ValueError("a merge of selected columns needs a single key column")
    key = keys[0]
    write = list(dict.fromkeys([key, *columns]))
    missing = [c for c in write if c not in types]
    if missing:
        raise ValueError(f"columns not in target: {missing}")
    batch = changes.select(*[F.col(c).cast(types[c]).alias(f"__new_{c}") for c in write]).withColumn(
        "__hit", F.lit(True)
    )
    # Only rows that the batch touches meet it in the outer join; the others pass through.
    touched = target.join(changes.select(key), key, "left_semi").select(*out_cols)
    untouched = target.join(changes.select(key), key, "left_anti").select(*out_cols)
    joined = touched.alias("t").join(batch, F.col(f"t.{key}") == F.col(f"__new_{key}"), "full_outer")
    hit = F.col("__hit").isNotNull()
    exprs = []
    for c in out_cols:
        if c == key:
            exprs.append(F.coalesce(F.col(f"t.{c}"), F.col(f"__new_{c}")).alias(c))
        elif c in write:
            # choose by the match marker, not coalesce: an update to NULL must stay NULL
            exprs.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            exprs.append(F.col(f"t.{c}").alias(c))
    return untouched.unionByName(joined.select(*exprs))


def upsert_source_columns(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``key``, writing the columns that ``changes`` has, whatever they are.

    A column new to the target is added to it, NULL in rows not merged now. A column that ``changes`` lacks stays:
    merged rows keep their values, inserted rows get NULL."""
    added = [F.lit(None).cast(kind).alias(name) for name, kind in changes.dtypes if name not in target.columns]
    return upsert(target.select("*", *added), changes, key, columns=changes.columns)


def update_where(
    df: DataFrame,
    key: str,
    predicate: Column,
    assignments: Mapping[str, Column],
    limit: int | None = None,
    order_by: Sequence[str | Column] | None = None,
    flag: str = "changed",
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``predicate``, to at most ``limit`` of them.

    With a limit the chosen rows are the first ``limit`` matches by ``order_by`` (default the key):
    a bounded top-k, broadcast back as a key set whose size is at most ``limit``. Adds a boolean
    column ``flag`` that is true exactly for changed rows; count it to report how many changed.
    """
    if limit is None:
        hit = F.coalesce(predicate, F.lit(False))
        marked = df.withColumn(flag, hit)
    else:
        chosen = (
            df.where(predicate)
            .orderBy(*(order_by or [key]))
            .limit(limit)
            .select(F.col(key).alias("__chosen"))
        )
        marked = df.join(chosen, F.col(key) == F.col("__chosen"), "left").withColumn(
            flag, F.col("__chosen").isNotNull()
        ).drop("__chosen")
    out = marked
    for c, value in assignments.items():
        out = out.withColumn(c, F.when(F.col(flag), value).otherwise(F.col(c)))
    return out.select(*df.columns, flag)
