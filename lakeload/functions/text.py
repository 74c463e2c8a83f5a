"""Text cleaning expressions used by the silver facts, dimensions and profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of labels: space, tab, carriage return, line feed.
OUTER_WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default(c: Column | str, value) -> Column:
    """NULL to a default value (``0``, ``'Unknown'``)."""
    return F.coalesce(_col(c), F.lit(value))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds.

    Plain ``trim`` only removes spaces, which would leave tab- or newline-padded labels dirty.
    """
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def fold_case(c: Column | str, mode: str) -> Column:
    """``upper`` or ``lower``."""
    if mode == "upper":
        return F.upper(_col(c))
    if mode == "lower":
        return F.lower(_col(c))
    raise ValueError(f"unknown case mode {mode!r}")


def slice_concat(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case; NULL stays NULL (``concat`` propagates it)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def sentence_case(c: Column | str, default: str | None = "Unknown", width: int | None = None) -> Column:
    """Clean a label to one spelling: NULL to ``default``, outer white space removed, first
    character upper-case and the rest lower-case, optionally cut to ``width`` characters.

    Blank input gives ``''``. Unlike ``initcap`` only the first character of the whole value is
    capitalised, so ``'K&P LOGISTIK'`` becomes ``'K&p logistik'``.
    """
    c = _col(c)
    if default is not None:
        c = fill_default(c, default)
    out = slice_concat(strip(c))
    if width is not None:
        out = F.substring(out, 1, width)
    return out


def to_text(c: Column | str, width: int | None = None, strict: bool = False) -> Column:
    """Cast to text; integers give their decimal digits. Given a width, text is cut to it, or,
    with ``strict`` (for numbers, whose digits must not be cut), a longer value raises an error.

    Keys are never given a width: cutting an order id would stop lines joining their order.
    """
    out = _col(c).cast("string")
    if width is None:
        return out
    if strict:
        too_long = F.char_length(out) > F.lit(width)
        return F.when(too_long, F.raise_error(F.format_string(f"value %s is wider than {width} characters", out))).otherwise(out)
    return F.substring(out, 1, width)


def to_number(c: Column | str, kind: str) -> Column:
    """Numbers between representations: ``'double'`` for money read as decimal, ``'int'`` for
    counts."""
    if kind not in ("double", "int", "bigint"):
        raise ValueError(f"unknown number type {kind!r}")
    return _col(c).cast(kind)


def place_name(c: Column | str) -> Column:
    """Clean a place name: outer white space removed, inner runs made one space, each word with its
    first character upper-case and the rest lower-case. NULL stays NULL."""
    collapsed = F.regexp_replace(strip(_col(c)), r"\s+", " ")
    # initcap lower-cases the value and capitalises the character after each single space.
    return F.initcap(collapsed)


def clean_email(c: Column | str) -> Column:
    """Email in one spelling: outer white space removed, lower-case. NULL stays NULL."""
    return F.lower(strip(_col(c)))


def clean_phone(c: Column | str) -> Column:
    """Phone number in international form.

    Outer white space removed; a value starting with ``+62`` is kept, one starting with ``62`` gets
    ``+`` prepended, one starting with ``0`` has that ``0`` replaced by ``+62``; anything else kept.
    """
    s = strip(_col(c))
    return (
        F.when(s.startswith("+62"), s)
        .when(s.startswith("62"), F.concat(F.lit("+"), s))
        .when(s.startswith("0"), F.concat(F.lit("+62"), F.substring(s, 2, 2147483647)))
        .otherwise(s)
    )


def phone_digits(c: Column | str) -> Column:
    """Only the digits of a cleaned phone number; ``''`` when it has none, NULL stays NULL."""
    return F.regexp_replace(clean_phone(c), r"[^0-9]", "")
