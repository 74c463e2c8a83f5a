"""Removing long passages that occur more than once in a corpus.

Every byte goes that lies in a string of 400 bytes which also starts anywhere else, in the same document or
in another. Sorting all suffixes of a corpus would find them, but only suffixes at shared places matter:

1. Of all 64-byte strings within each 400 bytes, the one with the smallest hash is an anchor. Equal
   passages have the same anchors, and there are few: one in about 170 bytes.
2. Occurrences with the same 336 bytes on either side are repeated as far as any comparison looks. A
   128-bit digest of those bytes finds them, so whole copies never meet in one task.
3. One occurrence of each kind that is left for an anchor brings its bytes, gathered by the anchor's hash.
   The occurrences of an anchor are sorted by the text after it, and by the text before it read
   backwards. Suffixes are compared by prefix hashes: a binary search finds the length of their common
   part, and the next byte decides. In either order an occurrence's neighbours share the most text.
4. The shared text is confirmed byte by byte. Where the neighbours leave open whether another occurrence
   reaches further, the 400-byte strings in question are hashed and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import byte_values, document_runs, mix, powers, staged, text_bytes

LENGTH = 400
ANCHOR = 64
REACH = LENGTH - ANCHOR
VALUES = byte_values(False)

# Anchors are chosen on the upper bits of the hash; the lower ones hold the place, so the first of equal
# ones wins. A document can have up to 2**28 bytes.
PLACE_BITS = np.uint64(28)

# Occurrences are compared in blocks of whole anchors of about this many rows.
BLOCK_ROWS = 4096


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and place of each anchor in texts that lie end to end."""
    width = REACH + 1
    count = len(data) - ANCHOR + 1
    if count < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:count])
    ranked = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
    ranked[:count] = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[: count - width + 1], ahead[width - 1 : count])
    window = np.arange(len(least))
    end = starts[np.searchsorted(starts, window, "right")]
    least = least[window + LENGTH <= end]
    places = np.unique(least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return hashes[places], places


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Hashes of each row's first 0, 1, 2, ... bytes."""
    up, _ = powers(rows.shape[1])
    sums = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    np.cumsum(VALUES[rows] * up[: rows.shape[1]], 1, out=sums[:, 1:])
    return sums


def common_prefix(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first bytes rows ``a`` and ``b`` share, by binary search over their prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), hashes.shape[1] - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes[a, middle] == hashes[b, middle]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of rows by group, then by their bytes: a merge sort that compares by hashes."""
    hashes = prefix_hashes(rows)
    closed = np.column_stack([rows, np.zeros(len(rows), np.uint8)])

    def before(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether row ``a`` sorts before row ``b``."""
        result = group[a] < group[b]
        even = np.flatnonzero(group[a] == group[b])
        if len(even):
            x, y = a[even], b[even]
            shared = common_prefix(hashes, x, y)
            left, right = closed[x, shared], closed[y, shared]
            result[even] = (left < right) | ((shared == rows.shape[1]) & or_equal[even])
        return result

    order = np.arange(len(rows))
    run = 1
    while run < len(rows):
        # Each row's new place: its place in its own run, and how many rows of the other run go before it.
        place = np.arange(len(rows))
        own = place // run
        second = own % 2 == 1
        start = np.where(second, (own - 1) * run, np.minimum((own + 1) * run, len(rows)))
        low, high = start.copy(), np.minimum(start + run, len(rows))
        while (low < high).any():
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            earlier = before(order[middle], order[open_], second[open_])
            low[open_] = np.where(earlier, middle + 1, low[open_])
            high[open_] = np.where(earlier, high[open_], middle)
        merged = np.empty_like(order)
        merged[own // 2 * 2 * run + place % run + low - start] = order
        order, run = merged, run * 2
    return order


def _shared(text: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that occurrences ``a`` and ``b`` share before and after their anchor, compared one by one;
    -1000 each where the anchors themselves differ."""
    differ = np.ones((len(a), REACH + 1), bool)
    np.not_equal(text[a, :REACH][:, ::-1], text[b, :REACH][:, ::-1], out=differ[:, :REACH])
    left = np.minimum(differ.argmax(1), np.minimum(ends[a, 0], ends[b, 0]))
    np.not_equal(text[a, -REACH:], text[b, -REACH:], out=differ[:, :REACH])
    right = np.minimum(differ.argmax(1), np.minimum(ends[a, 1], ends[b, 1]))
    wrong = (text[a, REACH:-REACH] != text[b, REACH:-REACH]).any(1)
    return np.where(wrong, -1000, left), np.where(wrong, -1000, right)


def _search_windows(group: np.ndarray, text: np.ndarray, ends: np.ndarray, open_: np.ndarray, bound: np.ndarray, found: np.ndarray) -> None:
    """Settle ``found`` for occurrences whose farthest neighbours before and after the anchor differ: some
    other occurrence may share a full string that starts between those bounds. For each start in question
    the strings of all the anchor's occurrences are hashed, equal ones sorted together and confirmed."""
    low, high = np.full(group.max() + 1, LENGTH), np.full(group.max() + 1, -1)
    np.minimum.at(low, group[open_], REACH - bound[open_, 1])
    np.maximum.at(high, group[open_], bound[open_, 0])
    rows = np.flatnonzero(high[group] >= 0)
    sums = prefix_hashes(text[rows])
    own = mix(group[rows].astype(np.uint64) + np.uint64(1))
    low, high = low[group[rows]], high[group[rows]]
    _, down = powers(text.shape[1])
    for before in range(int(low.min()), int(high.max()) + 1):
        at = REACH - before
        here = np.flatnonzero(
            (low <= before) & (before <= high) & (ends[rows, 0] >= before) & (ends[rows, 1] >= REACH - before))
        strings = (sums[here, at + LENGTH] - sums[here, at]) * down[at] + own[here]
        order = np.argsort(strings, kind="stable")
        strings, here = strings[order], rows[here[order]]
        same = np.flatnonzero(strings[1:] == strings[:-1])
        if len(same):
            a, b = here[same], here[same + 1]
            equal = (text[a, at : at + LENGTH] == text[b, at : at + LENGTH]).all(1)
            hit = np.append(a[equal], b[equal])
            found[hit] = np.maximum(found[hit], [before, REACH - before])


def reach(group: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How far before and after each anchor its text is repeated: two columns, -1 where no string of the
    full length around it is. ``text`` has the bytes around each occurrence, ``ends`` how many of them on
    either side belong to its document, ``group`` the anchor's number."""
    found = np.full((len(text), 2), -1)
    bound = np.zeros((len(text), 2), np.int64)
    for side, rows in enumerate((text[:, :REACH][:, ::-1], text[:, -REACH:])):
        order = suffix_order(np.ascontiguousarray(rows), group)
        a, b = order[:-1], order[1:]
        a, b = a[group[a] == group[b]], b[group[a] == group[b]]
        both = _shared(text, ends, a, b)
        np.maximum.at(bound[:, side], np.append(a, b), np.tile(both[side], 2))
        good = both[0] + both[1] + ANCHOR >= LENGTH
        for end in (0, 1):
            np.maximum.at(found[:, end], np.append(a[good], b[good]), np.tile(both[end][good], 2))
    open_ = (bound.sum(1) + ANCHOR >= LENGTH) & (found < bound).any(1)
    if open_.any():
        _search_windows(group, text, ends, open_, bound, found)
    return found


def surroundings(data: np.ndarray, places: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 128-bit digest, as two columns, of the text around each anchor and of where the anchor lies in it."""
    view = memoryview(data)
    stretches = zip((places - before).tolist(), (places + ANCHOR + after).tolist(), before.tolist(), strict=True)
    digests = b"".join([xxhash.xxh3_128_digest(view[first:last], seed) for first, last, seed in stretches])
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = text_bytes(batch.column(2))
        for a, b in document_runs(starts):
            hashes, places = anchors(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            places = places + starts[a]
            doc = np.searchsorted(starts, places, "right") - 1
            before = np.minimum(places - starts[doc], REACH)
            after = np.minimum(starts[doc + 1] - places - ANCHOR, REACH)
            around = surroundings(data, places, before, after)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(around[:, 0]), pa.array(around[:, 1]),
                batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc)),
                *(pa.array(x.astype(np.int32)) for x in (places - starts[doc], before, after)),
            ], ["anchor", "around", "around2", "doc", "mark", "place", "before", "after"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed anchor; 255, which no text has, stands for those beyond its ends."""
    names = ["anchor", "doc", "mark", "place", "before", "after", "bytes"]
    for batch in batches:
        data, starts = text_bytes(batch.column(2))
        for row, listed in enumerate(batch.column(3).to_pylist()):
            own = np.pad(data[starts[row] : starts[row + 1]], REACH, constant_values=255)
            places = np.array([x["place"] for x in listed])
            size = starts[row + 1] - starts[row]
            text = np.lib.stride_tricks.sliding_window_view(own, LENGTH + REACH)[places]
            yield pa.RecordBatch.from_arrays([
                pa.array([x["anchor"] for x in listed], pa.int64()), batch.column(0).take(pa.array([row] * len(places))),
                batch.column(1).take(pa.array([row] * len(places))), pa.array(places.astype(np.int32)),
                pa.array(np.minimum(places, REACH).astype(np.int32)),
                pa.array(np.minimum(size - places - ANCHOR, REACH).astype(np.int32)),
                pa.array([t.tobytes() for t in text], pa.binary()),
            ], names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, from occurrences sorted by anchor. Only whole anchors are compared."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
        text = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, LENGTH + REACH)
        ends = np.column_stack([rows["before"].to_numpy(), rows["after"].to_numpy()])
        found = reach(group, text, ends)
        hit = pa.array(found[:, 0] >= 0)
        place = rows["place"].to_numpy()
        return pa.Table.from_arrays([
            rows["doc"], rows["mark"], pa.array((place - found[:, 0]).astype(np.int32)),
            pa.array((place + ANCHOR + found[:, 1]).astype(np.int32)),
        ], ["doc", "mark", "first", "last"]).filter(hit).combine_chunks()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        last = batch["anchor"][-1].as_py()
        if sum(map(len, held)) < BLOCK_ROWS or held[0]["anchor"][0].as_py() == last:
            continue
        rows = pa.Table.from_batches(held)
        whole = int(np.argmax(rows["anchor"].to_numpy() == last))
        yield from compare(rows.slice(0, whole)).to_batches()
        held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield from compare(pa.Table.from_batches(held)).to_batches()


def _united(spans: list[dict]) -> list[tuple[int, int]]:
    united: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if united and first <= united[-1][1]:
            united[-1] = (united[-1][0], max(last, united[-1][1]))
        else:
            united.append((first, last))
    return united


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = text_bytes(batch.column(1))
        rows = []
        for row, spans in enumerate(batch.column(2).to_pylist()):
            own, united = data[starts[row] : starts[row + 1]].tobytes(), _united(spans)
            edges = [0, *(x for span in united for x in span), len(own)]
            kept = b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(own), len(own) - len(kept), len(united), kept))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each document's UTF-8 bytes without the repeated ones,
    and how many went in how many runs.

    All copies of a passage go, the first one too; strings are judged on the input. What is kept need not
    be valid UTF-8 where a run ends within a character. Null counts as empty. Repeated rows are copies
    of each other."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("mark"), "doc_id", "text")
    found = staged(keyed.select("doc", "mark", "text").mapInArrow(
        _find_anchors, "anchor long, around long, around2 long, doc long, mark long, place int, before int, after int"), "anchors")
    kind = ["anchor", "around", "around2"]
    differ = (F.min("around") != F.max("around")) | (F.min("around2") != F.max("around2"))
    several = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), differ.alias("differ")).where("n > 1").drop("n")
    shared = staged(found.join(several, "anchor"), "shared-anchors")

    # Anchors whose occurrences all have the same surroundings are settled; of the others, the kinds seen twice.
    kinds = shared.where("differ").groupBy(*kind).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "mark", "place")).alias("one"))
    copies = shared.where("NOT differ").select(*found.columns).unionByName(
        shared.where("differ").join(kinds.where("n > 1").select(*kind), kind).select(*found.columns))
    copied = copies.select("doc", "mark", (F.col("place") - F.col("before")).alias("first"),
                           (F.col("place") + ANCHOR + F.col("after")).alias("last"))

    listed = kinds.select("anchor", "one.*").groupBy("doc", "mark").agg(F.collect_set(F.struct("anchor", "place")).alias("listed"))
    around = keyed.join(listed, ["doc", "mark"]).select("doc", "mark", "text", "listed").mapInArrow(
        _surroundings, "anchor long, doc long, mark long, place int, before int, after int, bytes binary")
    compared = around.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeats, "doc long, mark long, first int, last int")
    spans = staged(copied.unionByName(compared), "repeats").groupBy("doc", "mark").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    return keyed.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
