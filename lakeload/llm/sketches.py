"""Near-duplicate documents by set sketches.

A document is the set of its word shingles. Its sketch has 256 registers; each keeps the smallest of
exponential draws of all shingles, on a logarithmic scale with truncated ends. Sketches of parts merge
into the sketch of the whole by taking the larger register each, and registers of similar sets agree.

1. Documents with the same set are one node; everything below is done once for each node.
2. Bands of registers are hashed to buckets. In each bucket nodes are compared with a few members, the
   pivots, so a large group of copies costs a few comparisons each.
3. The likelihood of both sketches' registers gives the similarity; pairs well below are dropped.
4. The others are confirmed on their full sets of shingles, and components follow from the links.
5. Where that leaves a bucket in several components, all its unconnected pairs are compared within the
   bucket, first by sketch, then on full sets. Only links that join two components leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import Words, document_runs, frugal, mix, sequence_hash, staged, text_bytes, whole_keys
from lakeload.llm.graph import components

REGISTERS = 256
SCALE = 1.001  # ratio of neighbouring register values' draws
RATE = 20.0
# Members and shingles of a bucket that meet in one task; larger buckets are split into blocks.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes end to end, and where each text's begin. A
    text with fewer words has its whole sequence as one shingle; one without words has none."""
    found = Words(data, starts, NOT_SPACE)
    counts = np.diff(found.first)
    hashes = sequence_hash(found.hash, words)
    docs = found.doc[: len(hashes)]
    inside = docs == found.doc[words - 1 :] if len(hashes) else np.zeros(0, bool)
    hashes, docs = hashes[inside], docs[inside]
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        if len(short):
            whole = sequence_hash(found.hash, length)[found.first[short]]
            hashes, docs = np.append(hashes, whole), np.append(docs, short)
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    return hashes, np.searchsorted(docs, np.arange(len(starts)))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of each set, one row of 16-bit numbers per set (all zero for an empty one).

    Each element visits the registers in an order of its own with ever larger draws, so a set is done
    as soon as all its registers are filled."""
    rows = len(first) - 1
    sizes = np.diff(first)
    low = np.full(rows * REGISTERS, 2.0)
    owner = np.repeat(np.arange(rows), sizes)
    at = mix(hashes + np.uint64(11))
    step = (at >> np.uint64(20)) | np.uint64(1)
    for turn in range(REGISTERS):
        register = (at + step * np.uint64(turn)) % np.uint64(REGISTERS)
        draw = (mix(hashes ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) / 2.0**53
        np.minimum.at(low, owner * REGISTERS + register.astype(np.int64), (turn + draw) / REGISTERS)
        # an element of a set without empty registers has only larger draws to come
        unfilled = (low.reshape(rows, REGISTERS) > 1).any(1)[owner]
        if not unfilled.any():
            break
        if turn % 4 == 0 or unfilled.mean() < 0.5:
            hashes, owner, at, step = hashes[unfilled], owner[unfilled], at[unfilled], step[unfilled]
    low = low.reshape(rows, REGISTERS)
    value = np.floor(1 - np.log(-np.log1p(-np.clip(low, 1e-300, 1 - 2**-53)) / RATE) / np.log(SCALE))
    return np.where(low > 1, 0, np.clip(value, 0, 65535)).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, steps: int = 100) -> np.ndarray:
    """The most likely Jaccard similarity for each pair of sketches, given the sets' sizes: how often the
    registers of either side are larger or both agree depends on the similarity alone."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    guess = np.minimum(share_a / share_b, share_b / share_a) * np.linspace(0.0, 1.0, steps)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log(1 - np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    wins_a, wins_b = chance(share_a - share_b * guess), chance(share_b - share_a * guess)
    even = np.clip(1 - wins_a - wins_b, 1e-12, 1)
    likely = more * np.log(wins_a) + less * np.log(wins_b) + (a.shape[1] - more - less) * np.log(even)
    return guess[np.arange(len(guess)), likely.argmax(1)]


def band_width(percent: int, missed: float = 1e-4) -> int:
    """The most registers per band with which a pair at the threshold shares no band at most this often."""
    fitting = [w for w in range(1, 17) if (1 - (percent / 100) ** w) ** (REGISTERS // w) <= missed]
    return max(fitting, default=1)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, starts = text_bytes(column)
    for a, b in document_runs(starts):
        yield a, b, *shingle_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], words)


def _nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _sketcher(words: int, width: int):
    """From ids and texts: the ids with each text's set, its sketch and its buckets, then any further columns."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, first in _sets(batch.column(1), words):
                registers = sketch(hashes, first)
                bands = registers[:, : REGISTERS // width * width].reshape(b - a, -1, width).astype(np.uint64)
                keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for i in range(width):
                    keys = mix(keys * np.uint64(65537) + bands[:, :, i])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(first)),
                    pa.array(_nodes(hashes, first), mask=np.diff(first) == 0), _binary(registers),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())), *(c.slice(a, b - a) for c in batch.columns[2:]),
                ], ["doc_id", "n_shingles", "node", "registers", "bands", *batch.schema.names[2:]])

    return run


def _likely(least: float):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 4096):
                part = batch.slice(i, 4096)
                a, b = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                near = similarity(a, b, part["na"].to_numpy(), part["nb"].to_numpy()) >= least
                yield part.select(["a", "b"]).filter(pa.array(near))

    return run


def _confirm(percent: int):
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part, linked = batch.slice(i, 256), []
                for x, y in zip(part["sa"], part["sb"], strict=True):
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their distinct shingles of ``words`` words (A-Z as a-z) overlap by at
    least ``percent`` hundredths of their union. ``component_id`` is the smallest ``doc_id`` reachable by
    links, and one document of each component is ``kept``. Texts without words link with nothing.
    Rows that repeat a ``doc_id`` are nodes of their own and are reported each."""
    joined = _with_groups(docs, words, percent)
    lowest = joined.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("low"))
    result = joined.join(lowest, F.col("group") == F.col("of"), "left")
    return result.select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"),
                         F.coalesce(F.coalesce("low", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _with_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, group`` for every document: linked documents have the same ``group``, and
    texts without words have none."""
    width = band_width(percent)
    schema = "doc_id long, n_shingles long, node long, registers binary, bands array<long>, text_hash long"
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = staged(docs.mapInArrow(_sketcher(words, width), schema), "sketches")
    nodes = sketched.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"),
        F.first("bands").alias("bands"))
    nodes = staged(nodes, "sketched-sets")
    member = nodes.select(F.posexplode("bands").alias("band", "bucket"), "node", "n")
    order = Window.partitionBy("bucket").orderBy(F.xxhash64("node"), "node")
    shared = member.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")).where(F.col("members") > 1)
    member = staged(member.join(shared, "bucket").withColumn("rank", F.row_number().over(order)), "buckets")
    # The first member of a few buckets connects most of a large group of copies; the first two of every bucket
    # connect most of the rest.
    found = _confirmed(docs, nodes, _likely_pairs(nodes, _pivot_pairs(member.where("band < 4"), 1, percent), percent), words, percent)
    labels = components(found)
    pairs = _likely_pairs(nodes, _pivot_pairs(_unconnected(member, labels), 2, percent), percent)
    links = found.unionByName(_confirmed(docs, nodes, pairs, words, percent))
    labels = components(links)
    rest = _joining(docs, nodes, _unconnected(member.where("members > 3"), labels), words, percent)
    if not rest.isEmpty():
        labels = components(links.unionByName(rest))
    return sketched.join(labels, F.col("node") == F.col("id"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("group"))


def _unconnected(member: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their ``component``."""
    known = member.join(labels, F.col("node") == F.col("id"), "left").withColumn(
        "component", F.coalesce("component", "node")).drop("id")
    mixed = known.groupBy("bucket").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
    return known.join(mixed.select("bucket"), "bucket", "left_semi")


def _pivot_pairs(member: DataFrame, pivots: int, percent: int) -> DataFrame:
    """Each bucket's first ``pivots`` members with those after them, unless connected or of too different sizes."""
    if "component" not in member.columns:
        member = member.withColumn("component", F.col("node"))
    pivot = member.where(F.col("rank") <= pivots).select(
        "bucket", F.col("node").alias("p"), F.col("n").alias("pn"), F.col("rank").alias("pr"), F.col("component").alias("pc"))
    return member.join(pivot, "bucket").where(
        (F.col("rank") > F.col("pr")) & (F.col("component") != F.col("pc"))
        & (100 * F.least("n", "pn") >= percent * F.greatest("n", "pn"))
    ).select(F.least("node", "p").alias("a"), F.greatest("node", "p").alias("b")).distinct()


def _least(percent: int) -> float:
    """The estimate below which a pair is not at the threshold: four standard errors less."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def _comparisons(rows: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row of a bucket's two blocks with a mask of those it may be linked with, and the rows' components,
    which the caller may merge. Rows of the largest component meet the others only."""
    sizes, own = rows["n"].to_numpy(), rows["own"].to_numpy()
    _, group, counts = np.unique(rows["component"].to_numpy(), return_inverse=True, return_counts=True)
    one_block = own.min() == own.max()
    for i in np.flatnonzero(group != counts.argmax()):
        open_pairs = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not one_block:
            open_pairs &= own != own[i]
        if open_pairs.any():
            yield i, open_pairs, group


def _by_sketch(percent: int):
    """The rows of each key that have a likely partner in another component."""
    least = _least(percent)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "key"):
            registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sizes, likely = rows["n"].to_numpy(), np.zeros(len(rows), bool)
            for i, open_pairs, _ in _comparisons(rows, percent):
                near = np.flatnonzero(open_pairs & ~(likely & likely[i]))
                near = near[(registers[near] == registers[i]).mean(1) >= least - 0.02]
                if len(near):
                    same = np.broadcast_to(registers[i], (len(near), REGISTERS))
                    near = near[similarity(same, registers[near], np.full(len(near), sizes[i]), sizes[near]) >= least]
                    likely[near] = True
                    likely[i] |= len(near) > 0
            yield from rows.drop_columns(["registers"]).filter(pa.array(likely)).to_batches()

    return run


def _by_shingles(percent: int):
    """Links between the rows of each key on their full sets: as many as join all components that belong together."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "key"):
            ids, sizes = rows["node"].to_numpy(), rows["n"].to_numpy()
            starts = np.cumsum(sizes) - sizes
            known, codes = np.unique(np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint64), return_inverse=True)
            held, links = np.zeros(len(known), np.int32), []
            for i, open_pairs, group in _comparisons(rows, percent):
                own = codes[starts[i] : starts[i] + sizes[i]]
                held[own] = 1
                both = np.add.reduceat(held[codes], starts)
                held[own] = 0
                linked = np.flatnonzero(open_pairs & (100 * both >= percent * (sizes + sizes[i] - both)))
                for other, at in zip(*np.unique(group[linked], return_index=True), strict=True):
                    links.append(sorted((ids[i], ids[linked[at]])))
                    group[group == other] = group[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    return run


def _joining(docs: DataFrame, nodes: DataFrame, member: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join the components which ``member``'s buckets still hold apart.

    A large bucket is split into blocks, and each two blocks meet under a key of their own."""
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    spread = member.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "own", "node", "n", "component")
    sketched = spread.join(nodes.select("node", "registers"), "node").select("key", "own", "node", "n", "component", "registers")
    likely = sketched.repartition("key").sortWithinPartitions("key").mapInArrow(
        _by_sketch(percent), "key long, own long, node long, n long, component long")
    likely = staged(likely, "likely-members")
    sets = _full_sets(docs, nodes, likely.select("node").distinct(), words)
    full = likely.join(sets, "node").select("key", "own", "node", "n", "component", "shingles")
    full = full.repartition("key").sortWithinPartitions("key")
    return staged(full.mapInArrow(_by_shingles(percent), "a long, b long"), "links")


def _likely_pairs(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave the threshold within reach."""
    side = {x: nodes.select(F.col("node").alias(x), F.col("n").alias("n" + x), F.col("registers").alias("r" + x)) for x in "ab"}
    likely = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_likely(_least(percent)), "a long, b long")
    return staged(likely, "likely-pairs")


def _full_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` for the nodes in ``wanted``, made anew from a text of each."""
    ids = nodes.join(wanted, "node").select("doc_id")

    @frugal
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, first in _sets(batch.column(0), words):
                sets = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(hashes, first)), _binary(sets)], ["node", "shingles"])

    texts = docs.join(ids, "doc_id", "left_semi").select("text")
    return staged(texts.mapInArrow(full, "node long, shingles binary").dropDuplicates(["node"]), "shingles")


def _confirmed(docs: DataFrame, nodes: DataFrame, likely: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of nodes whose full sets are similar enough."""
    wanted = likely.select(F.col("a").alias("node")).unionByName(likely.select(F.col("b").alias("node"))).distinct()
    sets = _full_sets(docs, nodes, wanted, words)
    both = likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
    return staged(both.mapInArrow(_confirm(percent), "a long, b long"), "links")


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest id stays, with its
    columns as they are. Documents that share an id but not a text are judged each on its own; of rows that repeat
    both, one stays. Texts without words and rows without an id stay."""
    grouped = _with_groups(docs.where(F.col("doc_id").isNotNull()), words, percent)
    key = F.struct("doc_id", "text_hash").alias("key")
    first = grouped.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(key).alias("key")).select("key.*")
    kept = first.unionByName(grouped.where(F.col("group").isNull()).select("doc_id", "text_hash")).distinct()
    # As one column, the documents' own columns cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    known = rows.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return known.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))
