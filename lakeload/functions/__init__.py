"""Column expressions: cleaning, casting, time, and repeatable hash draws. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from lakeload.functions.draws import draw, order_code
from lakeload.functions.text import (
    clean_email,
    clean_phone,
    fill_default,
    fold_case,
    phone_digits,
    place_name,
    sentence_case,
    slice_concat,
    strip,
    to_number,
    to_text,
)
from lakeload.functions.time import run_clock, shift_time, to_wall_time, ts

__all__ = [
    "clean_email",
    "clean_phone",
    "draw",
    "fill_default",
    "fold_case",
    "order_code",
    "phone_digits",
    "place_name",
    "run_clock",
    "sentence_case",
    "shift_time",
    "slice_concat",
    "strip",
    "to_number",
    "to_text",
    "to_wall_time",
    "ts",
]
