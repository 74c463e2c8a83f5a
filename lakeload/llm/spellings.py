"""Grouping words that differ by one letter, and finding the common form of each.

Letters are hashed to a few symbols. Words one edit apart then have reduced forms at most one edit apart, so
each word generates all reduced forms within one edit of its own, and a join with the reduced vocabulary
finds its candidates, which are checked on the words themselves. Most generated forms belong to no word; a bitmap
of the reduced vocabulary, of fixed size at most, drops them before the join. A full bitmap would
drop nothing, so it never costs a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import BASE, mix, powers, staged

# Symbols that letters are hashed to. More symbols mean fewer false candidates and more generated forms.
SYMBOLS = 8
# The bitmap of reduced words has at most 2**28 bits (32 MB), whatever the vocabulary.
BITMAP_BITS = 28
# Letters worked on at once; a longer word is worked on by itself.
LETTERS = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters (A-Z as a-z, accented letters as written) in all texts that have at
    least ``min_letters`` letters and occur at least ``min_count`` times. Null texts have none. Counts are summed
    before the shuffle, so a very frequent word is no burden."""
    text = F.translate(F.col("text"), _UPPER, _LOWER)
    runs = F.regexp_extract_all(text, F.lit(f"([a-zÀ-ÿ]{{{int(min_letters)},}})"), F.lit(1))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class _Reduced:
    """The reduced forms of some words as sums of symbol values times powers of a base, from which the hash
    of any form one edit away follows in a few steps, however long the word."""

    def __init__(self, words: pa.Array, symbols: int):
        self.values = mix((np.arange(symbols, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.length)])
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.at = np.arange(len(letters)) - self.first[self.word]
        self.symbol = (letters % np.uint32(symbols)).astype(np.int64)
        self.up = powers(int(self.length.max(initial=0)) + 2)[0]
        terms = self.values[self.symbol] * self.up[self.at]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.before = sums[:-1] - sums[self.first[self.word]]
        self.through = self.before + terms
        self.total = sums[self.first[1:]] - sums[self.first[:-1]]

    @staticmethod
    def key(total: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix(total + length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def own(self) -> np.ndarray:
        return self.key(self.total, self.length)

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and keys of all different reduced forms within one edit, each form once a word."""
        every, total, size = np.arange(len(self.length)), self.total[self.word], self.length[self.word]
        up, base, inverse = self.up[self.at], np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
        yield every, self.own()
        # Of equal symbols in a row, taking out any one gives the same form; so does adding one more.
        fresh = np.ones(len(self.word), bool)
        fresh[1:] = (self.symbol[1:] != self.symbol[:-1]) | (self.at[1:] == 0)
        yield self.word[fresh], self.key(self.before + (total - self.through) * inverse, size - 1)[fresh]
        for symbol, value in enumerate(self.values):
            other = self.symbol != symbol
            changed = total + (value - self.values[self.symbol]) * up
            yield self.word[other], self.key(changed, size)[other]
            added = self.through + value * up * base + (total - self.through) * base
            yield self.word[other], self.key(added, size + 1)[other]
            yield every, self.key(value + self.total * base, self.length + 1)


def _slices(words: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``LETTERS`` letters; a longer word is a range of its own."""
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + LETTERS, "right")))
        yield first, last
        first = last


def _with_keys(words: DataFrame, symbols: int) -> DataFrame:
    """``words`` with a number ``id`` and the key of the reduced word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _slices(batch["word"]):
                part = batch.slice(first, last - first)
                keys = _Reduced(part["word"], symbols).own().view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys)], ["word", "n", "id", "key"])

    numbered = words.select("word", "n", F.monotonically_increasing_id().alias("id"))
    return staged(numbered.mapInArrow(run, "word string, n long, id long, key long"), "words")


def _bitmap(words: DataFrame) -> tuple[np.ndarray, int]:
    """One bit for each leading part of a key that occurs, about one in 16 set, and how far keys are shifted. At most
    ``2**BITMAP_BITS`` bits, so what reaches the driver is bounded."""
    bits = min(BITMAP_BITS, max(15, words.count().bit_length() + 4))
    place = F.shiftrightunsigned("key", 64 - bits) + 1
    blocks = words.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    width = 1 << 12
    out = np.zeros(1 << (bits - 3), np.uint8)
    for block, found in blocks.collect():
        out[(block - 1) * width : block * width] = np.frombuffer(bytes(found), np.uint8)
    return out, 64 - bits


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of words (``word, n``, each word once) that differ by
    exactly one inserted, deleted or replaced letter."""
    words = _with_keys(words, symbols)
    bits, shift = _bitmap(words)
    shared = words.sparkSession.sparkContext.broadcast(bits)

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, last in _slices(batch["word"]):
                for word, key in _Reduced(batch["word"].slice(first, last - first), symbols).near():
                    place = key >> np.uint64(shift)
                    hit = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[hit].view(np.int64)), pa.array(ids[first:last][word[hit]])], ["key", "id"])

    made = words.select("word", "id").mapInArrow(forms, "key long, id long")
    pairs = made.join(words.select("key", F.col("id").alias("near_id")), "key").where("id != near_id")
    pairs = pairs.select("id", "near_id").distinct()
    one = words.select("id", "word", "n")
    other = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.join(one, "id").join(other, "near_id")
    return found.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def spelling_groups(words: DataFrame, times: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``, each word once).

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (the first by code
    points on a tie) where it occurs at least ``times`` times as often as the word, else null. ``root`` is
    reached by following forms to the last; a word without a form is its own. An empty table gives no rows."""
    if times <= 1:
        raise ValueError("a form must be more frequent than the word")
    words = staged(words.select("word", "n"), "vocabulary")
    best = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near"))).alias("best"))
    common = -F.col("best.n") >= F.lit(times) * F.col("n")
    found = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    # Every step towards the root is at least ``times`` times as frequent, so chains are short; each round doubles
    # the steps taken.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """:func:`spelling_groups` of the words that :func:`word_counts` finds in ``docs``."""
    return spelling_groups(word_counts(docs, min_letters, min_count), times)
