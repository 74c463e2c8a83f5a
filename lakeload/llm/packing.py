"""Packing tokenised documents into fixed-length training sequences, best fit first.

A sequence is a bin. Pieces are dealt over the partitions by hash, so that each has pieces of all lengths
however the documents are ordered, and packed best-fit there; bins that are nearly full, or that nothing
left could complete, are final. The underfull rest moves up a tree: at each node the bins of a
few partitions are items of their own and are packed best-fit again.

What moves up is bounded. After a best-fit pass at most one bin of a group is half full or less, and two
bins over half full never fit together. So ``n`` groups hold at most ``n`` bins that can still move
into others, and those need at most ``n`` hosts. Whatever fits some bin fits the emptiest ones, so each
group passes on only its ``n`` emptiest bins, ``n`` being the number of groups on its level.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import document_runs, frugal, staged, text_bytes
from lakeload.llm.tokens import ENCODED_BYTES, SharedTokenizer

SEQUENCE_TOKENS = 4096
FAN_IN = 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", bin long, offset long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin (numbered from 0) and its offset there. Each item, the largest
    first, goes into the fullest bin with room for it."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r tokens
    count = 0
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, found = capacity, count
            count += 1
        bins[i], offsets[i] = found, capacity - room
        left = room - size
        if left:
            by_room[left].append(found)
            rooms |= 1 << left
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and ``end_id`` after them, cut into pieces of ``sequence_tokens`` at most:
    ``doc_id, piece, start, length, ids_crc32``. Every document has a piece, as it has an end."""
    shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(tokenizer_json))

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder.encode
        for batch in batches:
            _, starts = text_bytes(batch.column(1))
            for a, b in document_runs(starts, ENCODED_BYTES):
                ids, first = encode(batch.column(1).slice(a, b - a))
                rows = []
                for key, x, y in zip(batch.column(0).slice(a, b - a).to_pylist(), first[:-1], first[1:], strict=True):
                    own = np.append(ids[x:y], end_id).astype("<u4")
                    for n, at in enumerate(range(0, len(own), sequence_tokens)):
                        part = own[at : at + sequence_tokens]
                        rows.append((key, n, at, len(part), zlib.crc32(part.tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _pack_partition(capacity: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table["length"].to_numpy(), capacity)
            own = TaskContext.get().partitionId() << 32
            table = table.append_column("bin", pa.array(bins + own)).append_column("offset", pa.array(offsets))
            yield from table.to_batches(max_chunksize=100_000)

    return run


def _merge(capacity: int):
    """Packs the bins of one tree node. A row is a bin: its fill, and the first-level bins in it with
    their offsets."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["fill", "root"], ascending=[False, True]).reset_index(drop=True)
        bins, offsets = best_fit(rows["fill"].to_numpy(), capacity)
        merged = []
        for _, own in rows.groupby(bins, sort=False):
            at = offsets[own.index]
            merged.append((
                own["node"].iloc[0] // FAN_IN, own["root"].iloc[0], own["fill"].sum(),
                [b for x in own["bins"] for b in x],
                [int(o) + int(a) for x, a in zip(own["offsets"], at, strict=True) for o in x],
            ))
        return pd.DataFrame(merged, columns=["node", "root", "fill", "bins", "offsets"])

    return run


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (as ``token_pieces`` makes them) with ``sequence_id`` and ``offset``. Offsets in a sequence
    leave no gaps. Repeated rows are packed like any others; no pieces give no sequences."""
    dealt = pieces.repartition("doc_id", "piece", "length", "ids_crc32").sortWithinPartitions("doc_id", "piece", "ids_crc32")
    packed = staged(dealt.mapInArrow(_pack_partition(sequence_tokens), PACKED), "packed")
    bins = packed.groupBy("bin").agg(F.sum("length").alias("fill")).select(
        F.shiftright("bin", 32).alias("node"), F.col("bin").alias("root"), "fill",
        F.array("bin").alias("bins"), F.array(F.lit(0).cast("long")).alias("offsets"),
    )
    nodes = (packed.agg(F.max(F.shiftright("bin", 32))).first()[0] or 0) + 1
    moved = None
    while nodes > 1:
        emptiest = Window.partitionBy("node").orderBy("fill", "root")
        open_bins = bins.where(F.col("fill") < sequence_tokens).withColumn("rank", F.row_number().over(emptiest))
        open_bins = open_bins.where(F.col("rank") <= nodes).drop("rank")
        schema = "node long, root long, fill long, bins array<long>, offsets array<long>"
        merged = open_bins.groupBy(F.floor(F.col("node") / FAN_IN).alias("parent")).applyInPandas(
            _merge(sequence_tokens), schema)
        bins = merged.checkpoint()
        # A bin's latest place counts: it holds all places within the bins it moved into before.
        level = bins.select("root", F.explode(F.arrays_zip("bins", "offsets")).alias("x"), F.lit(-nodes).alias("level"))
        moved = level if moved is None else moved.unionByName(level)
        nodes = -(-nodes // FAN_IN)
    if moved is None:
        return packed.withColumnRenamed("bin", "sequence_id")
    moved = moved.groupBy(F.col("x.bins").alias("moved_bin")).agg(
        F.max_by(F.struct("root", "x.offsets"), "level").alias("to")).where(F.col("moved_bin") != F.col("to.root"))
    placed = packed.join(moved, packed["bin"] == moved["moved_bin"], "left")
    return placed.select(
        *[c for c in packed.columns if c not in ("bin", "offset")],
        F.coalesce("to.root", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("to.offsets", F.lit(0))).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into sequences: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Only documents longer than a sequence are cut. A null or empty text is one piece with only the end
    id. Repeated documents are all packed; other columns are ignored."""
    return pack(staged(token_pieces(docs, tokenizer_json, end_id, sequence_tokens), "pieces"), sequence_tokens)
