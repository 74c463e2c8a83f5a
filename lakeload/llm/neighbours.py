"""Near-duplicate vectors through a neighbour graph that refines itself.

1. Equal vectors are one node. Nodes are sorted by several random projections, and each is compared with
   those near it in every order: a first, rough list of neighbours.
2. In each round, the neighbours of a node are compared with one another, since a neighbour's neighbour is
   likely a neighbour. Every node keeps the best it has met.
3. Neighbours above the threshold are links. A list full of links can hide others. So the nodes with such
   lists search again, now only outside the component they are in, until no list is full of links.
4. Each node is compared with its whole component, in blocks that bound what a task holds. Only counts
   leave a block.
5. A sample of nodes is compared with all others. If links are missing, the search for links between
   components goes on with new projections and a wider reach, and at last compares all nodes in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import staged
from lakeload.llm.graph import components

NEIGHBOURS = 10
ORDERS = 8
REACH = 12
BLOCK = 2048
AUDITED = 1000
RECALL = 0.98


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors stored as the bytes of doubles, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            x = np.array([np.nan if c is None else c for c in vector or [0.0]], np.float64)
            top = np.abs(x).max(initial=0.0)
            x = x / top if np.isfinite(top) and top > 0 else x * np.nan
            units.append((x / np.linalg.norm(x)).tobytes() if np.isfinite(x).all() and len(x) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``rows`` that hold whole keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        last = batch[key][-1].as_py()
        if sum(map(len, held)) < rows or held[0][key][0].as_py() == last:
            continue
        table = pa.Table.from_batches(held)
        whole = int(np.argmax(table[key].to_numpy() == last))
        yield table.slice(0, whole)
        held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _nearby(reach: int):
    """Compares each node with those of other components that follow it in an order. Where many of one
    component follow each other, the first ``reach`` stand for them, so that they do not part the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, length = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            own, at = batch["component"].to_numpy(), np.arange(len(batch))
            changes = np.concatenate([[last is None or own[0] != last], own[1:] != own[:-1]])
            place = at - np.maximum.accumulate(np.where(changes, at, -length))
            last, length = own[-1], int(place[-1]) + 1
            table = pa.Table.from_batches([batch.filter(pa.array(place < reach))])
            table = pa.concat_tables([held, table]) if held is not None else table
            held = table.slice(max(0, len(table) - reach))
            if len(table) < 2:
                continue
            ids, group, x = table["node"].to_numpy(), table["component"].to_numpy(), _matrix(table["unit"]).astype(np.float32)
            for step in range(1, min(reach, len(ids) - 1) + 1):
                apart = np.flatnonzero(group[:-step] != group[step:])
                cosine = np.einsum("ij,ij->i", x[apart], x[apart + step]).astype(np.float64)
                for a, b in ((ids[apart], ids[apart + step]), (ids[apart + step], ids[apart])):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine)], ["node", "other", "cosine"])

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the neighbours of each node that are in different components with one another; yields those
    better than a node's worst."""
    for table in _groups(batches, "pivot", 4096):
        pivot, ids, worst, group = (table[c].to_numpy() for c in ("pivot", "node", "worst", "component"))
        x = _matrix(table["unit"]).astype(np.float32)
        edges = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1], [True]]))
        sizes = np.diff(edges)
        slot = np.arange(len(ids)) - np.repeat(edges[:-1], sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.full((len(sizes), sizes.max()), -1)
        at[row, slot] = np.arange(len(ids))
        for i in range(0, len(at), 256):
            part = at[i : i + 256]
            y = x[part] * (part >= 0)[:, :, None]
            cosine = np.matmul(y, y.transpose(0, 2, 1))
            better = (cosine > worst[part][:, :, None] + 1e-6) & (part >= 0)[:, :, None] & (part >= 0)[:, None, :]
            better &= group[part][:, :, None] != group[part][:, None, :]
            g, a, b = np.nonzero(better)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[part[g, a]]), pa.array(ids[part[g, b]]), pa.array(cosine[g, a, b].astype(np.float64)),
            ], ["node", "other", "cosine"])


def _best(found: DataFrame, keep: int, by: str = "node") -> DataFrame:
    best = Window.partitionBy(by).orderBy(F.desc("cosine"), "other" if by == "node" else "node")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def _first_lists(nodes: DataFrame, size: int, seed: int, reach: int, keep: int) -> DataFrame:
    """Neighbours from several orders by the signs of random projections."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((size, ORDERS * 32))
        weights = np.left_shift(np.int64(1), np.arange(32, dtype=np.int64))[::-1]
        for batch in filter(len, batches):
            signs = (_matrix(batch["unit"]) @ planes > 0).reshape(len(batch), ORDERS, 32)
            for n in range(ORDERS):
                code = signs[:, n] @ weights + (np.int64(n) << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), *(batch[c] for c in ("node", "component", "unit"))], ["code", "node", "component", "unit"])

    ordered = nodes.select("node", "component", "unit").mapInArrow(codes, "code long, node long, component long, unit binary")
    ordered = ordered.repartitionByRange("code", "node").sortWithinPartitions("code", "node")
    found = ordered.mapInArrow(_nearby(reach), "node long, other long, cosine double").dropDuplicates(["node", "other"])
    return _best(found, keep).drop("rank")


def _ties(lists: DataFrame, keep: int) -> DataFrame:
    """``pivot, node``: every node's neighbours, and the nodes it is a neighbour of."""
    return lists.select(F.col("node").alias("pivot"), F.col("other").alias("node")).unionByName(
        _best(lists, keep, "other").select(F.col("other").alias("pivot"), "node"))


def _refined(lists: DataFrame, inner: DataFrame | None, nodes: DataFrame, keep: int) -> DataFrame:
    """One round: the nodes around each node meet, those of its own component in ``inner`` included."""
    seen = _ties(lists, keep)
    seen = (seen if inner is None else seen.unionByName(_ties(inner, keep))).distinct()
    worst = lists.groupBy("node").agg(F.when(F.count(F.lit(1)) >= keep, F.min("cosine")).otherwise(F.lit(-1.0)).alias("worst"))
    meeting = seen.join(nodes.select("node", "component", "unit").join(worst, "node", "left").fillna(-1.0, ["worst"]), "node")
    meeting = meeting.repartition("pivot").sortWithinPartitions("pivot")
    met = meeting.mapInArrow(_met, "node long, other long, cosine double")
    merged = lists.unionByName(met).dropDuplicates(["node", "other"])
    return staged(_best(merged, keep).drop("rank"), "neighbours")


def _counted(threshold: float):
    """For each pair of blocks, how many vectors of the second each node of the first is linked with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "key", BLOCK):
            key, left = table["key"].to_numpy(), table["left"].to_numpy(zero_copy_only=False)
            ids, copies, x = table["node"].to_numpy(), table["copies"].to_numpy(), _matrix(table["unit"])
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                one, two = a + np.flatnonzero(left[a:b]), a + np.flatnonzero(~left[a:b])
                for i in range(0, len(one), BLOCK):
                    part = one[i : i + BLOCK]
                    linked = (x[part] @ x[two].T >= threshold) | (ids[part][:, None] == ids[two])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(linked @ copies[two])], ["node", "links"])

    return run


def _block_pairs(member: DataFrame) -> DataFrame:
    """Every node of ``member`` once for each block of its ``whole``, on either side: rows of a ``key`` are two
    blocks to compare. ``blocks`` is their number in the whole."""
    member = member.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sides = F.flatten(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.array(
        F.struct(F.xxhash64("whole", "own", i).alias("key"), F.lit(True).alias("left")),
        F.struct(F.xxhash64("whole", i, "own").alias("key"), F.lit(False).alias("left")))))
    kept = ["node", "component", "unit", "copies"]
    spread = member.select(F.explode(sides).alias("side"), *kept).select("side.*", *kept)
    return spread.repartition("key").sortWithinPartitions("key")


def _link_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: all vectors of its component that a node is linked with, itself included."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    spread = _block_pairs(grouped.join(sizes, "component").withColumn("whole", F.col("component")))
    return spread.mapInArrow(_counted(threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _all_joins(grouped: DataFrame, total: int, threshold: float) -> DataFrame:
    """``a, b``: all components with a link between them, by comparing all nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "key", BLOCK):
            key, left = table["key"].to_numpy(), table["left"].to_numpy(zero_copy_only=False)
            group, x = table["component"].to_numpy(), _matrix(table["unit"])
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                one, two = a + np.flatnonzero(left[a:b]), a + np.flatnonzero(~left[a:b])
                for i in range(0, len(one), BLOCK):
                    part = one[i : i + BLOCK]
                    m, n = np.nonzero((x[part] @ x[two].T >= threshold) & (group[part][:, None] < group[two]))
                    joined = np.unique(np.stack([group[part[m]], group[two[n]]]), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(joined[0]), pa.array(joined[1])], ["a", "b"])

    spread = _block_pairs(grouped.withColumns({"whole": F.lit(0), "blocks": F.lit(-(-total // BLOCK))}))
    return staged(spread.mapInArrow(run, "a long, b long").distinct(), "vector-links")


def _recall(nodes: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The share of its links with other nodes that a node has in ``counts``: the mean of a sample of linked
    nodes, compared with all. Each node counts alike, so a large group does not hide what others miss."""
    rows = nodes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(AUDITED).select("node", "unit").toArrow()
    if not len(rows):
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast((rows["node"].to_numpy(), _matrix(rows["unit"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = shared.value
        for batch in batches:
            links = np.zeros(len(ids), np.int64)
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                linked = (x @ _matrix(part["unit"]).T >= threshold) | (ids[:, None] == part["node"].to_numpy())
                links += linked @ part["copies"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["node", "true"])

    true = nodes.select("node", "unit", "copies").mapInArrow(run, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    both = true.join(nodes.select("node", "copies"), "node").join(counts, "node", "left").where(F.col("true") > F.col("copies"))
    found = both.agg(F.avg((F.coalesce("links", "copies") - F.col("copies")) / (F.col("true") - F.col("copies")))).first()[0]
    return 1.0 if found is None else found


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, rounds: int = 3, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors with a cosine of ``threshold`` or more are linked; ``component_id`` is the smallest ``vec_id``
    reachable by links. Vectors that are null, empty or zero, or have null or non-finite components, link
    with nothing. Vectors of different lengths are not linked: each length is searched by itself. Repeated rows
    are linked with each other."""
    units = staged(vectors.select("vec_id", "embedding").mapInArrow(_unit, "vec_id long, unit binary"), "units")
    keyed = units.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    nodes = staged(keyed.where("node is not null").groupBy("node").agg(
        F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")), "vectors")
    labels, counts = keyed.select("node", F.col("node").alias("component")).limit(0), nodes.select("node", "copies").limit(0)
    # Models give few lengths. A vector alone in its length has no others to be compared with.
    for length, total in nodes.groupBy(F.length("unit")).count().where("count > 1").collect():
        grouped, linked = _search(nodes.where(F.length("unit") == length), length // 8, total, threshold, rounds, recall)
        labels, counts = labels.unionByName(grouped.select("node", "component")), counts.union(linked.select("node", "links"))
    labels, counts = labels.withColumnRenamed("node", "id"), counts.toDF("c", "links")
    grouped = keyed.select("vec_id", "node").join(labels, F.col("node") == F.col("id"), "left").select(
        "vec_id", "node", F.coalesce("component", "node").alias("group"))
    lowest = grouped.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("vec_id").alias("low"))
    result = grouped.join(lowest, F.col("group") == F.col("of"), "left").join(
        nodes.select(F.col("node").alias("n"), "copies"), F.col("node") == F.col("n"), "left").join(
        counts, F.col("node") == F.col("c"), "left")
    return result.select(
        "vec_id", (F.coalesce("links", "copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("low", "vec_id").alias("component_id"), F.coalesce("low", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))


def _search(
    nodes: DataFrame, size: int, total: int, threshold: float, rounds: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """The ``total`` nodes, all of ``size`` components, with their ``component``, and ``node, links``."""
    reach, seed, links, inner = REACH, 1, None, None
    grouped = searching = nodes.withColumn("component", F.col("node"))
    while True:
        lists = staged(_first_lists(searching, size, seed, reach, NEIGHBOURS), "neighbours")
        for _ in range(rounds):
            lists = _refined(lists, inner, searching, NEIGHBOURS)
        found = lists.where(F.col("cosine") >= threshold - 1e-4).select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        found = _exact(found, nodes, threshold)
        inner = lists if inner is None else inner.unionByName(lists)
        seed += 1
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            grouped = _grouped(nodes, links)
            full = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count().where(F.col("count") >= NEIGHBOURS)
            searching = staged(grouped.join(full, "node", "left_semi"), "vectors")
            # Within one component there is nothing to join.
            if searching.agg(F.min("component") < F.max("component")).first()[0]:
                continue
        counts = staged(_link_counts(grouped, threshold), "links")
        if _recall(nodes, counts, threshold) >= recall:
            break
        if reach >= total:
            joins = _all_joins(grouped, total, threshold)
            grouped = _grouped(nodes, joins if links is None else links.unionByName(joins))
            counts = staged(_link_counts(grouped, threshold), "links")
            break
        reach, searching = reach * 4, grouped
    return grouped, counts


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The nodes with their ``component``; a node without links is one of its own."""
    labels = components(links).withColumnRenamed("id", "node")
    return staged(nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "vectors")


def _exact(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine in double precision reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.einsum("ij,ij->i", _matrix(batch["ua"]), _matrix(batch["ub"])) >= threshold if len(batch) else []
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(nodes.select(F.col("node").alias("a"), F.col("unit").alias("ua")), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("unit").alias("ub")), "b")
    return staged(both.select("a", "b", "ua", "ub").mapInArrow(run, "a long, b long"), "vector-links")
