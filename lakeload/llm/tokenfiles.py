"""Token ids in succinct, searchable files: one wavelet matrix for each shard of the corpus.

A wavelet matrix holds ids as one plane of bits for each binary digit, the highest first. Below each plane
the ids are reordered, those with a 0 before those with a 1, so counts of ones (ranks) lead from plane to
plane. A token can be read, counted or located in as many steps as ids have digits, without decoding
the rest of the file.

File layout: an eight-byte mark, the header's length as a little-endian 64-bit number, a JSON header,
then the data it describes. Each plane is cut into blocks of 64 Ki bits, compressed one by one where that
makes them smaller; the header has each block's place, and the ones before it. The documents' keys and
starts are stored in the same way.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import document_runs, new_folder, staged, text_bytes
from lakeload.llm.tokens import ENCODED_BYTES, SharedTokenizer

MARK = b"WAVELET1"
BLOCK_BITS = 1 << 16

# A file is closed after the document with which it reaches this many tokens.
FILE_TOKENS = 4_000_000


def _packed(data: bytes) -> bytes:
    small = zstandard.ZstdCompressor(level=1).compress(data)
    return small if len(small) < len(data) else data


def _unpacked(data: bytes, size: int) -> bytes:
    return data if len(data) == size else zstandard.ZstdDecompressor().decompress(data, size)


def to_bytes(ids: np.ndarray, keys: list[int | None], starts: np.ndarray) -> bytes:
    """A file's contents: ``ids`` of all documents, and each one's key and first position."""
    width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    blobs: list[bytes] = []
    planes = []
    order = ids.astype(np.uint16 if width <= 16 else np.uint32)
    for digit in reversed(range(width)):
        ones = (order >> digit) & 1 != 0
        bits = np.packbits(ones).tobytes()
        step = BLOCK_BITS // 8
        own = [_packed(bits[i : i + step]) for i in range(0, len(bits), step)]
        totals = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BITS), dtype=np.int64) if len(ones) else []
        planes.append({"sizes": [len(b) for b in own], "ones": [int(x) for x in totals]})
        blobs += own
        order = np.concatenate([order.take(np.flatnonzero(~ones)), order.take(np.flatnonzero(ones))])
    known = np.array([k is not None for k in keys], bool)
    tables = [np.array([k or 0 for k in keys], "<i8").tobytes(), np.packbits(known).tobytes(), starts.astype("<i8").tobytes()]
    parts = [_packed(t) for t in tables]
    header = json.dumps({
        "tokens": len(ids), "documents": len(keys), "planes": planes,
        "tables": [[len(p), len(t)] for p, t in zip(parts, tables, strict=True)],
    }).encode()
    return b"".join([MARK, struct.pack("<q", len(header)), header, *parts, *blobs])


class TokenFile:
    """A token file, read block by block as needed."""

    def __init__(self, data: bytes | memoryview):
        data = memoryview(data)
        if bytes(data[:8]) != MARK:
            raise ValueError("not a token file")
        size = struct.unpack("<q", data[8:16])[0]
        head = json.loads(bytes(data[16 : 16 + size]))
        self.data, at = data, 16 + size
        tables = []
        for stored, full in head["tables"]:
            tables.append(_unpacked(bytes(data[at : at + stored]), full))
            at += stored
        self.tokens, self.documents = head["tokens"], head["documents"]
        known = np.unpackbits(np.frombuffer(tables[1], np.uint8), count=self.documents)
        keys = np.frombuffer(tables[0], "<i8").tolist()
        self.keys = [k if x else None for k, x in zip(keys, known, strict=True)]
        self.starts = np.frombuffer(tables[2], "<i8")
        self.planes = []
        for plane in head["planes"]:
            places = at + np.concatenate([[0], np.cumsum(plane["sizes"])]).astype(np.int64)
            before = np.concatenate([[0], np.cumsum(plane["ones"])]).astype(np.int64)
            self.planes.append((places, before, self.tokens - int(before[-1])))
            at = int(places[-1])

    def _block(self, plane: int, block: int) -> np.ndarray:
        """A block's bits, one in each byte."""
        places = self.planes[plane][0]
        count = min(BLOCK_BITS, self.tokens - block * BLOCK_BITS)
        stored = bytes(self.data[places[block] : places[block + 1]])
        return np.unpackbits(np.frombuffer(_unpacked(stored, -(-count // 8)), np.uint8), count=count)

    def _ones(self, plane: int, position: int) -> int:
        """The ones of a plane before ``position``."""
        block, inside = divmod(position, BLOCK_BITS)
        before = int(self.planes[plane][1][block])
        return before + (int(self._block(plane, block)[:inside].sum()) if inside else 0)

    def _find(self, plane: int, bit: int, number: int) -> int:
        """The position of the ``number``-th (from 0) bit of this value in a plane."""
        before = self.planes[plane][1]
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.tokens) - before
        block = int(np.searchsorted(before, number, "right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(plane, block) == bit)[number - before[block]])

    def __getitem__(self, position: int) -> int:
        """The token at a position."""
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        token = 0
        for p, (_, _, zeros) in enumerate(self.planes):
            bit = int(self._block(p, position // BLOCK_BITS)[position % BLOCK_BITS])
            ones = self._ones(p, position)
            token = token << 1 | bit
            position = zeros + ones if bit else position - ones
        return token

    def _range(self, token: int, first: int, last: int) -> tuple[int, int]:
        """Where the token's occurrences within ``[first, last)`` lie below the lowest plane."""
        if token >> len(self.planes):
            return 0, 0
        for p, (_, _, zeros) in enumerate(self.planes):
            a, b = self._ones(p, first), self._ones(p, last)
            one = token >> (len(self.planes) - 1 - p) & 1
            first, last = (zeros + a, zeros + b) if one else (first - a, last - b)
        return first, last

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """How often a token occurs in ``[first, last)``."""
        a, b = self._range(token, first, self.tokens if last is None else last)
        return b - a

    def locate(self, token: int, number: int) -> int:
        """The position of a token's ``number``-th occurrence, from 0."""
        first, last = self._range(token, 0, self.tokens)
        if not 0 <= number < last - first:
            raise IndexError(number)
        at = first + number
        for p in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - p) & 1
            at = self._find(p, bit, at - self.planes[p][2] if bit else at)
        return at

    def all(self) -> np.ndarray:
        """All ids in order. The planes are undone from the lowest up, without any lookups."""
        ids = np.zeros(self.tokens, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for p in reversed(range(len(self.planes))):
            blocks = range(-(-self.tokens // BLOCK_BITS))
            ones = np.concatenate([self._block(p, b) for b in blocks]).astype(bool) if self.tokens else ids.astype(bool)
            above = np.empty_like(ids)
            zeros = self.planes[p][2]
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | (1 << (len(self.planes) - 1 - p))
            ids = above
        return ids


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode whole texts and write their ids, ``end_id`` after each document, in ascending ``doc_id`` order
    to files in ``folder``, a path that all executors share. Returns one row per file in their order:
    ``partition, part, path, tokens, documents``.

    A null or empty text has only its end id. Rows with equal ids follow one another. A repeated task
    writes files of new names, so a file that is listed is complete and never changes."""
    shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder.encode
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        partition, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex[:8]
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        sizes: list[int] = []
        part = 0

        def close() -> pa.RecordBatch:
            name = f"{partition:06d}-{part:06d}-{attempt}.tokens"
            starts = np.concatenate([[0], np.cumsum(sizes)])
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(to_bytes(np.concatenate(ids), keys, starts))
            row = {"partition": [partition], "part": [part], "path": [f"{folder}/{name}"],
                   "tokens": [int(starts[-1])], "documents": [len(keys)]}
            return pa.RecordBatch.from_pydict(row, pa.schema([
                ("partition", pa.int32()), ("part", pa.int32()), ("path", pa.string()), ("tokens", pa.int64()),
                ("documents", pa.int64())]))

        for batch in batches:
            _, places = text_bytes(batch.column(1))
            for a, b in document_runs(places, ENCODED_BYTES):
                found, starts = encode(batch.column(1).slice(a, b - a))
                ids.append(np.insert(found, starts[1:], end_id))
                sizes += (np.diff(starts) + 1).tolist()
                keys += batch.column(0).slice(a, b - a).to_pylist()
                if sum(map(len, ids)) >= file_tokens:
                    yield close()
                    keys, ids, sizes, part = [], [], [], part + 1
        if keys:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(run, "partition int, part int, path string, tokens long, documents long")
    return staged(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in files that ``write_token_files`` listed: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` covers a document's ids as
    little-endian unsigned 32-bit numbers."""
    earlier = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as f:
                    file = TokenFile(f.read())
                ids, starts = file.all().astype("<u4"), file.starts
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.keys, pa.int64()), pa.array(starts[:-1] + row["first"]),
                    pa.array(np.diff(starts)), pa.array(sums, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Write all documents to token files in the shared folder and list the documents read back."""
    return read_token_files(write_token_files(docs, tokenizer_json, end_id, new_folder(docs.sparkSession, "tokens")))
