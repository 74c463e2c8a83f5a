"""Finding passages of evaluation sets in training documents, and removing them.

A window is ten consecutive words of an item (an item with fewer words is one window). The hashes of
all windows are broadcast, each document is scanned once with arrays of word hashes, and every hash
found is confirmed on the words themselves. Documents are neither shuffled nor joined.

An evaluation set is broadcast only up to a checked size. A larger one is scanned for in blocks of
that size, one pass over the documents for each; the hits of earlier passes travel along.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.common import Words, document_runs, mix, sequence_hash, staged, text_bytes

WINDOW_WORDS = 10
BROADCAST_BYTES = 32 << 20

# Letters, digits and everything beyond ASCII; A-Z counts as a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True

FOUND = "array<struct<first:int,last:int>>"


class Windows:
    """The windows of a set of items, found by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str | None, str]], words: int = WINDOW_WORDS):
        """``items``: pairs of id and text."""
        self.items: dict[tuple[int, bytes], set[str | None]] = {}
        for item_id, text in items:
            found = WORD.findall((text or "").encode().lower())
            length = min(words, len(found))
            for i in range(len(found) - length + 1 if found else 0):
                self.items.setdefault((length, b" ".join(found[i : i + length])), set()).add(item_id)
        by_length: dict[int, list[np.uint64]] = {}
        for length, text in self.items:
            data = np.frombuffer(text, np.uint8)
            hashes = Words(data, np.array([0, len(data)]), IS_WORD).hash
            by_length.setdefault(length, []).append(sequence_hash(hashes, length)[0])
        self.hashes = {n: np.unique(np.array(h, np.uint64)) for n, h in by_length.items()}
        self.marks = {}
        for n, h in self.hashes.items():
            self.marks[n] = np.zeros(1 << 20, bool)
            self.marks[n][(h >> np.uint64(44)).astype(np.int64)] = True

    def scan(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, set[str]]]]:
        """Each row's number of words, and the hits: row, first word, word after the last, item ids."""
        words = Words(data, starts, IS_WORD)
        hits = []
        for length, known in self.hashes.items():
            hashes = sequence_hash(words.hash, length)
            at = np.flatnonzero(self.marks[length][(hashes >> np.uint64(44)).astype(np.int64)])
            at = at[words.doc[at] == words.doc[at + length - 1]]
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            for i in at.tolist():
                text = data[words.start[i] : words.end[i + length - 1]].tobytes().lower()
                if items := self.items.get((length, b" ".join(WORD.findall(text)))):
                    row = int(words.doc[i])
                    first = i - int(words.first[row])
                    hits.append((row, first, first + length, items))
        return np.diff(words.first), hits


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    united: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if united and first <= united[-1][1]:
            united[-1] = (united[-1][0], max(last, united[-1][1]))
        else:
            united.append((first, last))
    return united


def _scanner(shared, text_at: int, names: list[str]):
    """A function over Arrow batches that fills the last three columns: words, hit words, items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            data, starts = text_bytes(batch.column(text_at))
            counts = np.zeros(len(batch), np.int64)
            spans = [[(x["first"], x["last"]) for x in row or ()] for row in batch.column(len(names) - 2).to_pylist()]
            items = [set(row or ()) for row in batch.column(len(names) - 1).to_pylist()]
            for a, b in document_runs(starts):
                counts[a:b], hits = windows.scan(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                for row, first, last, ids in hits:
                    spans[a + row].append((first, last))
                    items[a + row] |= ids - {None}
            found = [[{"first": f, "last": e} for f, e in _united(s)] if s else [] for s in spans]
            columns = [batch.column(i) for i in range(len(names) - 3)] + [
                pa.array(counts),
                pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return scan


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window_words: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``docs`` with three more columns: ``n_words``, ``hit_words`` (word ranges, first included and
    last not, that windows of any item cover) and ``hit_items`` (the items' ids as text, sorted).

    A null or empty text has no words and no hits, as have items without words. Repeated documents
    are each reported, and equal items all count. The words of items without an id are hit, too. Columns of ``docs`` with the three names are
    replaced. Windows never run across documents."""
    names = ("n_words", "hit_words", "hit_items")
    docs = docs.drop(*names).withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_words": F.array().cast(FOUND),
        "hit_items": F.array().cast("array<string>"),
    })
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = F.octet_length("text") + F.coalesce(F.octet_length("id"), F.lit(0))
    total = items.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    blocks = max(1, -(-total // broadcast_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        rows = [(r["id"], r["text"]) for r in part.collect()]
        shared = docs.sparkSession.sparkContext.broadcast(Windows(rows, window_words))
        docs = docs.mapInArrow(_scanner(shared, docs.columns.index(text), docs.columns), schema)
        if block + 1 < blocks:
            docs = staged(docs, "passages")
    return docs


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents of ``docs``, with their columns as they are, that hold no passage of ``items``."""
    own = [c for c in docs.columns if c not in ("n_words", "hit_words", "hit_items")]
    found = find_passages(docs.select(*own), items, **options)
    return found.where(F.size("hit_words") == 0).select(*own)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the hit words of each text cut out, from the first hit word's start to the last
    one's end; texts without hits stay as they are. Columns are those of ``docs``."""
    own = [c for c in docs.columns if c not in ("n_words", "hit_words", "hit_items")]
    found = find_passages(docs.select(*own), items, text=text, **options)

    @F.pandas_udf("string")
    def cut(texts, hits):
        word = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

        def one(value, spans):
            if value is None or not len(spans):
                return value
            places = [m.span() for m in word.finditer(value)]
            for span in reversed(list(spans)):
                value = value[: places[span["first"]][0]] + value[places[span["last"] - 1][1] :]
            return value

        return texts.combine(hits, one)

    return found.withColumn(text, F.when(F.size("hit_words") > 0, cut(F.col(text), F.col("hit_words")))
                            .otherwise(F.col(text))).select(*own)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words that passages cover, ``items_sha256`` is the digest of the items' ids
    joined by commas. A document without words has zeros and is clean."""
    found = find_passages(docs.select("doc_id", "text"), items)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda a, x: a + x["last"] - x["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
