"""Time helpers. All timestamps are zone-less (``timestamp_ntz``) and the session runs in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | _dt.datetime | Column) -> Column:
    """A zone-less timestamp literal from ``'YYYY-MM-DD HH:MM:SS[.ffffff]'`` or a ``datetime``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_wall_time(c: Column | str) -> Column:
    """Text or zoned timestamp to a plain (zone-less) timestamp, keeping microseconds."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")


def shift_time(c: Column | str, unit: str, n: Column | int) -> Column:
    """Add ``n`` seconds, minutes, hours or days to a timestamp, keeping it zone-less."""
    units = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY"}
    if unit.rstrip("s") not in units:
        raise ValueError(f"unknown unit {unit!r}")
    c = F.col(c) if isinstance(c, str) else c
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add(units[unit.rstrip("s")], n, c)


def run_clock(at: str | _dt.datetime | None = None) -> Column:
    """The run's clock: a given instant, or the session's local time read once per query."""
    if at is None:
        return F.localtimestamp()
    return ts(at)


def parse_instant(value: str | _dt.datetime) -> _dt.datetime:
    """A ``datetime`` from text or a ``datetime``; used for run times and cutoffs."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def day_start(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Midnight of the given day."""
    if isinstance(value, _dt.datetime):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return day_start(_dt.date.fromisoformat(str(value)[:10]))
