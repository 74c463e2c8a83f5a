"""Helpers shared by the corpus operations: staged tables, text bytes and word hashes as arrays."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeload.session import shared_dir

# Text is worked on in runs of whole documents of about this many bytes, so that the arrays derived
# from it stay small whatever the batch size. A longer document forms a run of its own.
RUN_BYTES = 1 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet in the folder all executors share."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither recompute it nor
    depend on the executors that made it."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def frugal(run: BatchFunction) -> BatchFunction:
    """``run`` for ``mapInArrow``, handing freed memory back to the system after each task. Allocators keep it
    for the process otherwise, and Spark keeps the process, so the executor has to do without it."""

    @wraps(run)
    def then_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
            trim(0)

    return then_release


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each row's start in them (one more entry
    closes the last row). Null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[key].to_numpy()
        edges = np.flatnonzero(np.diff(values)) + 1
        for first, last in zip([0, *edges], [*edges, len(batch)], strict=True):
            if held and first < last and held[-1][key][0].as_py() != values[first]:
                yield pa.Table.from_batches(held)
                held = []
            if first < last:
                held.append(batch.slice(int(first), int(last - first)))
    if held:
        yield pa.Table.from_batches(held)


def document_runs(starts: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``[first, last)`` of about ``run_bytes`` each, never splitting a document."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = int(np.searchsorted(starts, starts[first] + run_bytes, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash base and of its inverse."""
    return _powers(1 << max(21, (size - 1).bit_length()))


def byte_values(fold_case: bool) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte; with ``fold_case`` A-Z share those of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(BASE))


FOLDED = byte_values(True)


class Words:
    """The words of a run of documents: maximal stretches of bytes that ``is_word`` marks.

    ``start`` and ``end`` are byte positions, ``doc`` the row of each word, ``hash`` a 64-bit hash
    of its bytes with A-Z as a-z, and ``first`` the index of each row's first word (one more entry
    closes the last row).
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        full = starts[:-1][starts[1:] > starts[:-1]]
        opens[full] = inside[full]
        last = starts[1:][starts[1:] > starts[:-1]] - 1
        closes[last] = inside[last]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(FOLDED[data] * up[: len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, starts)
        self.doc = np.repeat(np.arange(len(starts) - 1), np.diff(self.first))


def sequence_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive entries; entry ``i`` covers ``i`` to ``i + length - 1``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= np.uint64(BASE)
        total += hashes[i : i + count]
    return mix(total)
