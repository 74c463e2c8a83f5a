"""Type-2 history ("slowly changing dimension, type 2") by update timestamp.

A history table holds every version of every key: the row's data columns, then

- ``scd_id``: lower-case hex MD5 of the key, ``'|'`` and ``updated_at`` as text (NULL read as empty),
- ``version_updated_at`` and ``valid_from``: the row's ``updated_at`` when the version opened,
- ``valid_to``: NULL while the version is open, else the ``updated_at`` of the version replacing it.

Validity is half-open, ``[valid_from, valid_to)``. A source row replaces a key's open version only
when its ``updated_at`` is strictly greater than the open version's ``valid_from`` (both non-NULL);
equal, older or NULL times change nothing even if values differ. Keys missing from the source stay
open (deletes are not tracked). A key with no version gets an open one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.merge import check_unique_keys

HISTORY_COLUMNS = ("scd_id", "version_updated_at", "valid_from", "valid_to")


def scd_id(key: str, updated_at: str = "updated_at") -> Column:
    """MD5 of ``key|updated_at`` as text, NULL read as empty: equal exactly when both are equal."""
    return F.md5(
        F.concat(
            F.coalesce(F.col(key).cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(F.col(updated_at).cast("string"), F.lit("")),
        )
    )


def _open_version(df: DataFrame, key: str, updated_at: str) -> DataFrame:
    return df.withColumns(
        {
            "scd_id": scd_id(key, updated_at),
            "version_updated_at": F.col(updated_at),
            "valid_from": F.col(updated_at),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )


def snapshot_init(source: DataFrame, key: str, updated_at: str = "updated_at") -> DataFrame:
    """First run: every source row becomes the open version of its key."""
    return _open_version(source, key, updated_at)


def snapshot_advance(
    history: DataFrame,
    source: DataFrame,
    key: str,
    updated_at: str = "updated_at",
    validate: bool = True,
) -> DataFrame:
    """One later run: compare the source (one row per key) with the open versions.

    Only open versions take part in the join; closed versions pass through untouched. Each joined
    pair yields one or two rows (the closed old version and the new open one) through ``inline``.
    """
    if validate:
        check_unique_keys(source, key, "snapshot source")
    cols = history.columns
    data_cols = [c for c in cols if c not in HISTORY_COLUMNS]
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    fresh = _open_version(source.select(*data_cols), key, updated_at)

    o = opened.select(F.col(key).alias("__ok"), F.struct(*[F.col(c) for c in cols]).alias("__o"))
    s = fresh.select(F.col(key).alias("__sk"), F.struct(*[F.col(c) for c in cols]).alias("__s"))
    j = o.join(s, F.col("__ok") == F.col("__sk"), "full_outer")

    o_from = F.col("__o.valid_from")
    s_upd = F.col(f"__s.{updated_at}")
    advance = o_from.isNotNull() & s_upd.isNotNull() & (s_upd > o_from)
    closed_old = F.col("__o").withField("valid_to", s_upd)
    rows = (
        F.when(F.col("__o").isNull(), F.array(F.col("__s")))
        .when(F.col("__s").isNull(), F.array(F.col("__o")))
        .when(advance, F.array(closed_old, F.col("__s")))
        .otherwise(F.array(F.col("__o")))
    )
    advanced = j.select(F.inline(rows))
    return closed.unionByName(advanced.select(*cols))


def advance_many(
    history: DataFrame | None,
    events: DataFrame,
    key: str,
    sequence: Sequence[str],
    updated_at: str = "updated_at",
) -> DataFrame:
    """Apply many runs at once. ``events`` holds, per key, at most one source row per run, the runs
    ordered by the ``sequence`` columns. The result equals applying the runs one after another with
    :func:`snapshot_advance` (or :func:`snapshot_init` for keys with no history yet).

    Per key, the open version's ``valid_from`` is always the running maximum of the times seen so
    far, so a row opens a version when it is the key's first, or when the key's first version has a
    non-NULL time and the row's ``updated_at`` exceeds every earlier row's. Accepted versions chain:
    each is closed at the next accepted one's ``updated_at``. This is one window pass partitioned by
    key instead of one full rewrite of the history per run.
    """
    data_cols = [c for c in events.columns if c not in sequence]
    cols = [*data_cols, *HISTORY_COLUMNS]
    # The version id follows from key and time and is wide: it is worked out after the shuffle.
    sent = [c for c in cols if c != "scd_id"]
    ev = _open_version(events, key, updated_at).select(
        *sent, F.struct(*[F.col(c) for c in sequence]).alias("__seq"), F.lit(False).alias("__existing")
    )
    closed = None
    if history is not None:
        closed = history.where(F.col("valid_to").isNotNull()).select(*cols)
        opened = history.where(F.col("valid_to").isNull()).select(
            *sent, F.lit(None).cast(ev.schema["__seq"].dataType).alias("__seq"), F.lit(True).alias("__existing")
        )
        ev = opened.unionByName(ev)

    # An existing open version has no sequence, so it sorts first; its time is its valid_from.
    w = Window.partitionBy(key).orderBy(F.col("__seq").asc_nulls_first())
    flagged = ev.withColumn(
        "__t", F.when(F.col("__existing"), F.col("valid_from")).otherwise(F.col(updated_at))
    ).withColumns(
        {
            "__first": F.row_number().over(w) == 1,
            "__first_t": F.first("__t").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "__prior_max": F.max("__t").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    accepted = flagged.where(
        F.col("__first")
        | (F.col("__first_t").isNotNull() & F.col("__t").isNotNull() & (F.col("__t") > F.col("__prior_max")))
    )
    chained = accepted.withColumns({"valid_to": F.lead("__t").over(w), "scd_id": scd_id(key, "version_updated_at")}).select(*cols)
    return chained if closed is None else closed.unionByName(chained)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key (``valid_to`` NULL)."""
    return history.where(F.col("valid_to").isNull())


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of each key valid at ``instant``: ``valid_from <= instant < valid_to`` (an open
    version has no end). Versions with NULL ``valid_from`` match no instant."""
    from lakeload.functions.time import ts

    at = ts(instant)
    return history.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )


def integrity_problems(history: DataFrame, key: str) -> DataFrame:
    """``(key, problem)`` for keys breaking the history's invariants.

    ``open_count``: not exactly one open version; ``chain``: with versions sorted by ``valid_from``,
    a closed version's ``valid_to`` differs from the next version's ``valid_from``; ``empty``: a
    version with ``valid_to <= valid_from``.
    """
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first(), F.col("version_updated_at"))
    nxt = F.lead("valid_from").over(w)
    per_row = history.select(
        key,
        F.col("valid_to").isNull().cast("int").alias("__open"),
        (F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(nxt)).cast("int").alias("__chain"),
        F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False)).cast("int").alias("__empty"),
    )
    per_key = per_row.groupBy(key).agg(
        F.sum("__open").alias("__opens"), F.max("__chain").alias("__chain"), F.max("__empty").alias("__empty")
    )
    problems = F.filter(
        F.array(
            F.when(F.col("__opens") != 1, F.lit("open_count")),
            F.when(F.col("__chain") == 1, F.lit("chain")),
            F.when(F.col("__empty") == 1, F.lit("empty")),
        ),
        lambda p: p.isNotNull(),
    )
    return per_key.select(key, F.explode(problems).alias("problem"))


def transitions(history: DataFrame, key: str, value: str, from_name: str = "from_status", to_name: str = "to_status") -> DataFrame:
    """Count consecutive version pairs per key by ``(value before, value after)``."""
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first(), F.col("version_updated_at"))
    pairs = history.select(F.col(value).alias(from_name), F.lead(value).over(w).alias(to_name), F.lead(F.lit(1)).over(w).alias("__has_next"))
    return (
        pairs.where(F.col("__has_next").isNotNull())
        .groupBy(from_name, to_name)
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def merge_late(history: DataFrame, changes: DataFrame, key: str, prefer: Sequence[Column], updated_at: str = "updated_at") -> DataFrame:
    """Give changes that arrive late their place in the history; the order of arrival does not matter.

    ``changes`` holds source rows with the history's data columns, any number for a key. A key has one version for each
    time in its versions and changes. A change older than the open version splits the version it falls into, or
    precedes the first. Of rows with equal times the first by ``prefer`` counts, so ``prefer`` must rank a row alike in
    every run. A row without a time counts only while its key has no other. Versions of keys without
    changes pass through; a key's versions meet in one window, as many as it has changes."""
    cols = history.columns
    data_cols = [c for c in cols if c not in HISTORY_COLUMNS]
    touched = changes.select(key)
    untouched = history.join(touched, key, "left_anti").select(*cols)
    known = history.join(touched, key, "left_semi").select(*data_cols)
    rows = known.unionByName(changes.select(*data_cols))
    times = Window.partitionBy(key).orderBy(F.col(updated_at).asc_nulls_first())
    ranked = rows.withColumns({
        "__turn": F.row_number().over(Window.partitionBy(key, updated_at).orderBy(*prefer)),
        "__any": F.max(updated_at).over(Window.partitionBy(key)),
    }).where((F.col("__turn") == 1) & (F.col(updated_at).isNotNull() | F.col("__any").isNull())).drop("__turn", "__any")
    chained = _open_version(ranked, key, updated_at).withColumn("valid_to", F.lead(updated_at).over(times))
    return untouched.unionByName(chained.select(*cols))


def value_by_day(history: DataFrame, value: str, amount: str, first_day, last_day) -> DataFrame:
    """How many keys stood at each ``value`` at the start of every day from ``first_day`` to ``last_day``, and
    their summed ``amount``: ``day, <value>, keys, amount``.

    A version is an arrival on its first midnight and a departure on the first midnight that it no longer sees. Only
    these changes are summed, one row for each day and value, and carried forward over the days between; no row is
    made for each key and day. Amounts are summed as exact decimals of two places."""
    midnight = lambda c: F.when(c == F.date_trunc("day", c).cast("timestamp_ntz"), F.to_date(c)).otherwise(F.date_add(F.to_date(c), 1))
    first, last = F.lit(str(first_day)[:10]).cast("date"), F.lit(str(last_day)[:10]).cast("date")
    after = F.date_add(last, 1)
    seen = history.select(
        value, F.col(amount).cast("decimal(18,2)").alias("__amount"),
        F.greatest(midnight(F.col("valid_from")), first).alias("__in"),
        F.least(F.coalesce(midnight(F.col("valid_to")), after), after).alias("__out"),
    ).where(F.col("valid_from").isNotNull() & (F.col("__in") < F.col("__out")))
    steps = seen.select(value, F.explode(F.array(
        F.struct(F.col("__in").alias("day"), F.lit(1).alias("keys"), F.col("__amount").alias("amount")),
        F.struct(F.col("__out").alias("day"), F.lit(-1).alias("keys"), (-F.col("__amount")).alias("amount")))).alias("s"))
    steps = steps.groupBy(value, "s.day").agg(F.sum("s.keys").alias("keys"), F.sum("s.amount").alias("amount"))
    by_day = Window.partitionBy(value).orderBy("day")
    held = steps.select(
        value, "day", F.sum("keys").over(by_day).alias("keys"), F.sum("amount").over(by_day).alias("amount"),
        F.date_sub(F.coalesce(F.lead("day").over(by_day), after), 1).alias("__through"),
    ).where((F.col("keys") > 0) & (F.col("day") <= last))
    return held.select(F.explode(F.sequence("day", "__through")).alias("day"), value, "keys", F.col("amount").cast("double").alias("amount"))
