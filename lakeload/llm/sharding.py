"""Placing documents in a tree of regions, racks and shards by weighted hash draws.

A document descends the tree. On each level every child draws a number from a hash of the document's
key and the child's name, scaled by the child's weight, and the smallest draw wins: a child of twice
the weight wins twice as often. A child's draw depends on nothing but its own name and weight, so a
changed weight moves keys only into or out of the children whose weight changed, and below an
unchanged child nothing moves. No table of placements is kept, and no data is read to place a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where it stands and its share of the rows relative to the others."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def shard_tree(shards: int, racks_per_region: int = 5, shards_per_rack: int = 4, settled: int = 40) -> list[Shard]:
    """The tree for shards ``0`` to ``shards - 1``.

    The first ``settled`` shards fill racks and regions in order. Each later one gets a region of its
    own: its weight then shows on the top level only as a new child, so it takes rows from all
    shards alike and no row moves between the old ones."""
    tree = []
    for i in range(min(shards, settled)):
        rack = i // shards_per_rack
        tree.append(Shard(rack // racks_per_region, rack, i))
    regions = len({s.region for s in tree})
    return tree + [Shard(regions + i, settled + i, i + settled) for i in range(shards - len(tree))]


def _draw(key: Column, level: str, name: int, weight: float) -> Column:
    """An exponential draw of rate ``weight``: the smallest among several children falls on each of
    them in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(name), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / F.lit(float(weight))


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The name of the child with the smallest draw (the smaller name on a tie)."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = [F.struct(_draw(key, level, n, w).alias("draw"), F.lit(n).alias("name")) for n, w in weights.items()]
    return F.least(*draws)["name"]


def _totals(tree: list[Shard], level: str) -> dict[int, float]:
    totals: dict[int, float] = {}
    for s in tree:
        totals[getattr(s, level)] = totals.get(getattr(s, level), 0.0) + s.weight
    return dict(sorted(totals.items()))


def _choice(chosen: Column, options: dict[int, Column]) -> Column:
    result = None
    for name, option in options.items():
        result = F.when(chosen == name, option) if result is None else result.when(chosen == name, option)
    return result


def place(df: DataFrame, key: str, tree: list[Shard], prefix: str = "") -> DataFrame:
    """``df`` with the columns ``region``, ``rack`` and ``shard`` (named with ``prefix``) each row's
    key falls on. Shards of weight 0 or less get nothing. Columns of these names are replaced. Rows
    with a null key share one placement, as do rows with the same key."""
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard of positive weight")
    region, rack, shard = (prefix + level for level in ("region", "rack", "shard"))
    df = df.withColumn(region, _winner(F.col(key), "region", _totals(tree, "region")))
    df = df.withColumn(rack, _choice(F.col(region), {
        r: _winner(F.col(key), "rack", _totals([s for s in tree if s.region == r], "rack"))
        for r in _totals(tree, "region")
    }))
    return df.withColumn(shard, _choice(F.col(rack), {
        r: _winner(F.col(key), "shard", _totals([s for s in tree if s.rack == r], "shard"))
        for r in _totals(tree, "rack")
    }))


def number_within(df: DataFrame, group: str, order: list[str], name: str, parts: int) -> DataFrame:
    """``df`` with a gapless number from 0 within each ``group``, as column ``name``.

    A group can hold any share of the rows, so no task numbers a whole one: a hash of the ``order``
    columns splits each group into ``parts``, the parts are counted with map-side sums, and each
    part's rows are numbered on from the parts before it. Rows equal in ``order`` are numbered in any
    order; they should be interchangeable."""
    part, before, count = f"{name}_part", f"{name}_before", f"{name}_count"
    df = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = df.groupBy(group, part).agg(F.count(F.lit(1)).alias(count))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias(f"{name}_group"), F.col(part).alias(f"{name}_of"),
        F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(before),
    )
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    numbered = df.withColumn(name, inside.cast("long"))
    joined = numbered.join(
        counts, numbered[group].eqNullSafe(counts[f"{name}_group"]) & (numbered[part] == counts[f"{name}_of"])
    )
    return joined.withColumn(name, F.col(name) + F.col(before)).drop(part, before, f"{name}_group", f"{name}_of")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Where each document goes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard, region, rack``.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's frame (a null text has none, and no
    bytes to check). ``law`` names what decides the placement: the key and the number of shards.
    ``slot`` counts from 0 within a shard. ``grown_shard`` is the placement with one more shard: the
    same as ``shard``, or the new one. Repeated rows each get a slot; other columns are ignored."""
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = place(rows, "doc_id", shard_tree(shards))
    rows = place(rows, "doc_id", shard_tree(shards + 1), "grown_")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot", parts)
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")
