"""Mixing sources of text in given proportions.

Each source's documents are shuffled by hash and laid end to end, repeated where the source is to count more than
once, and cut into blocks of equally many words. The blocks' order in the mix follows van der Corput points: slot
``i`` has ``i`` with its binary digits reversed, and cumulative numbers of blocks map that point to a source.
Any stretch of the mix then holds the sources in nearly their proportions. A source's slots, in order,
take its blocks, so it gets exactly the words it is due. Reruns give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import staged
from lakeload.operators.keys import consecutive_keys

# Points of one cell meet the sources whose interval touches it; slots of one stretch are ranked together.
CELL = 1 << 10
STRETCH = 1 << 16


def word_count(text: str | Column) -> Column:
    """How many words a text has: runs of anything but ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``number, source, source_size, target`` for each source in ``sizes`` (``source, size``).

    Sources in code-point order, null last, get ``weights`` in turn and share ``share`` times all words by
    weight. No target exceeds ``repeats`` times its source's size; what is left over goes to the others by weight."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("last", F.col("source").isNull())
    numbered = staged(consecutive_keys(totals, ["last", "source"], name="number", start=0), "sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    most = F.lit(repeats) * F.col("source_size")
    wanted = share * (numbered.agg(F.sum("source_size")).first()[0] or 0)
    # Words for each unit of weight. Each round fills more sources up and raises the level for the rest.
    level, full = 0.0, -1
    while True:
        is_full = most <= F.lit(level) * weight
        filled, rest, count = numbered.agg(
            F.coalesce(F.sum(F.when(is_full, most)), F.lit(0)), F.sum(F.when(~is_full, weight)), F.count(F.when(is_full, 1))).first()
        if count == full or not rest:
            break
        level, full = (wanted - filled) / rest, count
    return numbered.select("number", "source", "source_size", F.least(most.cast("double"), F.lit(level) * weight).alias("target"))


def _running(df: DataFrame, group: str, by: Sequence[str], part: Column, value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before each one in its ``group``, as column ``name``.

    ``part`` rises with the order ``by`` and cuts each group into parts that tasks sum on their own, so a group may
    hold any share of the rows."""
    rows = df.withColumn("_part", part).withColumn("_value", value)
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum("_value").alias("_sum"))
    sums = sums.withColumn("_sum", F.coalesce(F.sum("_sum").over(before("_of").partitionBy("_group")), F.lit(0)))
    inside = F.coalesce(F.sum("_value").over(before(*by).partitionBy(group, "_part")), F.lit(0))
    rows = rows.withColumn(name, inside)
    joined = rows.join(sums, (rows[group] == sums["_group"]) & (rows["_part"] == sums["_of"]))
    return joined.withColumn(name, F.col(name) + F.col("_sum")).select(*df.columns, name)


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot, number, block``: which block of which source each slot of the mix takes."""
    spark = sources.sparkSession
    blocks = sources.select("number", F.ceil(F.col("due") / block_words).alias("blocks")).where("blocks > 0")
    # One row for each source: its interval among all blocks.
    ends = staged(_running(blocks.withColumn("all", F.lit(0)), "all", ["number"], F.floor(F.col("number") / STRETCH),
                           F.col("blocks"), "low").withColumn("high", F.col("low") + F.col("blocks")), "intervals")
    total = ends.agg(F.max("high")).first()[0] or 0
    digits = max(1, (total - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), digits, "0")), 2, 10).cast("long")
    slots = spark.range(1 << digits if total else 0).select(F.col("id").alias("slot")).withColumn("point", point)
    slots = slots.where(F.col("point") < total).withColumn("cell", F.floor(F.col("point") / CELL))
    cells = F.sequence(F.floor(F.col("low") / CELL), F.floor((F.col("high") - 1) / CELL))
    held = slots.join(ends.select("number", "low", "high", F.explode(cells).alias("cell")), "cell").where("low <= point AND point < high")
    return _running(held.select("slot", "number"), "number", ["slot"], F.floor(F.col("slot") / STRETCH), F.lit(1), "block")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 1024,
) -> DataFrame:
    """The mix as pieces of documents: ``slot, at, doc_id, draw, size, source_size, target, row, first_word, words``.

    In the order of ``slot`` and ``at``, the pieces make up the mix: ``words`` words of a document from
    ``first_word`` on (from 0). ``draw`` is a hash of id and text; ``row`` tells rows with words apart, copies too.
    Documents that the mix leaves out, among them null and empty texts, have one row with a null slot and no
    words. Null sources are a source of their own. An empty table gives an empty mix."""
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size"), _draw()), "sizes")
    sources = staged(source_targets(sized.select("source", "size"), weights, share, repeats).withColumn(
        "due", F.round("target").cast("long")), "targets")
    known = sources.withColumnRenamed("source", "of")
    placed = sized.join(known, sized["source"].eqNullSafe(known["of"])).drop("of", "source")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    upward = F.shiftrightunsigned("draw", 32)
    share_of = F.shiftright(upward * parts, 32)
    placed = _running(placed.withColumn("turn", upward), "number", ["turn", "draw", "doc_id", "size"], share_of, F.col("size"), "start")

    # A document's places in its source's words, once for each repeat, as far as the source is due.
    lap = lambda i: F.struct((F.col("start") + i * F.col("source_size")).alias("low"),
                             F.least(F.col("start") + F.col("size") + i * F.col("source_size"), F.col("due")).alias("high"))
    laps = F.filter(F.array(*[lap(i) for i in range(repeats)]), lambda x: x["low"] < x["high"])
    placed = placed.withColumn("row", F.struct("number", "start")).withColumn("lap", F.explode_outer(laps))
    block = lambda at: F.floor(at / block_words)
    blocks = F.when(F.col("lap").isNotNull(), F.sequence(block(F.col("lap.low")), block(F.col("lap.high") - 1)))
    pieces = placed.withColumn("block", F.explode_outer(blocks))
    low = F.greatest(F.col("lap.low"), F.col("block") * block_words)
    high = F.least(F.col("lap.high"), (F.col("block") + 1) * block_words)
    pieces = pieces.withColumn("low", low).withColumn("words", F.coalesce(high - low, F.lit(0)))
    slots = _slots(sources, block_words)
    return pieces.join(slots, ["number", "block"], "left").select(
        "slot", (F.col("low") % block_words).alias("at"), "doc_id", "draw", "size", "source_size", "target", "row",
        ((F.col("low") - F.col("start")) % F.col("source_size")).alias("first_word"),
        F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).alias("words"))


def _draw() -> Column:
    return F.xxhash64("doc_id", "text").alias("draw")


_WORD = re.compile("[^\x20\x09-\x0d]+")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, pieces in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "pieces")), strict=True):
            spans = [m.span() for m in _WORD.finditer(text)]
            for p in pieces:
                last = p["first_word"] + p["words"] - 1
                out.append({"slot": p["slot"], "at": p["at"], "doc_id": doc_id, "text": text[spans[p["first_word"]][0] : spans[last][1]]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("slot", pa.int64()), ("at", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string())]))


def mixed_texts(docs: DataFrame, **how) -> DataFrame:
    """The mix as text: ``slot, at, doc_id, text``, each piece as its document has it. ``how`` goes to :func:`mix`."""
    piece = F.struct("slot", "at", "first_word", "words")
    pieces = mix(docs, **how).where("slot IS NOT NULL").groupBy("row", "draw").agg(F.collect_list(piece).alias("pieces"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", _draw()).dropDuplicates(["draw"])
    found = texts.join(pieces.drop("row"), "draw").select("doc_id", "text", "pieces")
    return found.mapInArrow(_cut, "slot long, at long, doc_id long, text string")


def mix_report(docs: DataFrame, **how) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, size, source_size, target, taken``, one row for each row of
    ``docs``. ``taken`` counts repeated words again; over a source they add up to its ``target``, rounded. Repeated
    rows each count. ``how`` goes to :func:`mix`."""
    pieces = mix(docs, **how)
    empty = pieces.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    taken = pieces.where("size > 0").groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.drop("row").unionByName(empty)
