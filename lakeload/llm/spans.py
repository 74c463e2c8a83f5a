"""Spans found in texts: their text form, and masking them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# kind, start, end: code points of the text, end exclusive.
Span = tuple[str, int, int]

FOUND = "array<struct<kind:string,start:int,end:int,exact:boolean>>"
FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))


def in_order(exact: list[Span], more: list[Span], kinds: tuple[str, ...]) -> list[dict]:
    """All spans by start, then by kind as listed, as rows of ``FOUND``."""
    both = [(s, kinds.index(k), e, x) for spans, x in ((exact, True), (more, False)) for k, s, e in spans]
    return [{"kind": kinds[k], "start": s, "end": e, "exact": x} for s, k, e, x in sorted(both)]


def find(docs: DataFrame, finder, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` without the text but with the spans that ``finder()(text)`` returns for each whole text, as
    column ``name``. ``finder`` is called once per task. Null texts have no spans."""
    others = [c for c in docs.columns if c not in (text, name)]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = finder()
        for batch in batches:
            found = [spans_of(t.as_py()) if t.is_valid else [] for t in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, FOUND_ARROW)], [*others, name])

    return docs.select(*others, text).mapInArrow(run, f"{fields}{', ' if fields else ''}`{name}` {FOUND}")


def count(spans: str, kind: str) -> F.Column:
    """How many exact spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["exact"] & (s["kind"] == kind))).cast("long")


def written(spans: str | F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def exact_digest(spans: str) -> F.Column:
    """The SHA-256 of the exact spans' text form."""
    return F.sha2(written(F.filter(spans, lambda s: s["exact"])), 256)


def masked(text: str, spans: str) -> F.Column:
    """The text with each span replaced by its kind in angle brackets. Of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        F.concat(a["text"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"),
        s["end"].alias("at")))
    done = lambda a: F.concat(a["text"], F.substring(F.col(text), a["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, step, done)
