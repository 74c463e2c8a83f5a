"""Phrases of two or three words that belong together, for each language.

Each task turns a run of its words into an acyclic automaton: sorted phrases share their first words as a
path, equal endings share one state, and every arc carries how often it is taken. The automata are cut by ranges of
their first two words; the parts of one range meet in one task, which sums the counts along equal paths. The
counts of a phrase's parts come from composing the summed automata: what follows the first word of a phrase is
looked up as a path of its own.

Words are told apart by 64-bit hashes of language and word. All arithmetic on counts is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import BASE, Words, document_runs, mix, staged, text_bytes

# Words that make one automaton. More words share more paths but take more memory: about 250 bytes a word.
SHARD_WORDS = 1 << 19
# Counted paths that may wait before they are summed.
WAITING = 1 << 20
# Automata of one range whose paths are listed at once.
TOGETHER = 16

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False

_LONGS, _INTS, _TEXTS = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string())
# One range of an automaton. Words: code, text and language, times seen. First level: word, how many second words
# follow. Second level: word, times seen, state after it. States: how many third words, these, times seen.
_PARTS = {
    "word": _LONGS, "text": _TEXTS, "lang": _TEXTS, "word_n": _LONGS,
    "first": _LONGS, "first_fan": _INTS,
    "second": _LONGS, "second_n": _INTS, "next": _INTS,
    "fan": _INTS, "third": _LONGS, "third_n": _INTS,
}
_PARTS_SQL = "part int, word array<long>, text array<string>, lang array<string>, word_n array<long>, " \
    "first array<long>, first_fan array<int>, second array<long>, second_n array<int>, next array<int>, " \
    "fan array<int>, third array<long>, third_n array<int>"


def _part_of(codes: np.ndarray, parts: int) -> np.ndarray:
    """The range, of ``parts`` equal ones, that a code falls into."""
    return ((codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _gather(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``first[i]`` to ``first[i] + sizes[i] - 1`` for every ``i``, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def _shared_states(fan: np.ndarray, third: np.ndarray, third_n: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state of each path and, for each state, a path that leads to it. Paths of one range whose endings and
    counts are equal share a state."""
    arcs = mix(third + third_n.astype(np.uint64) * np.uint64(BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arcs, dtype=np.uint64)])
    at = _starts(fan)
    mark = mix(sums[at[1:]] - sums[at[:-1]] + part.astype(np.uint64) * np.uint64(BASE))
    _, lead, state = np.unique(mark, return_index=True, return_inverse=True)
    like = lead[state]
    if (part[like] == part).all() and (fan[like] == fan).all():
        same = _gather(at[like], fan)
        if (third[same] == third).all() and (third_n[same] == third_n).all():
            # Number states by range, so that each range's lie together.
            order = np.argsort(part[lead], kind="stable")
            place = np.empty(len(lead), np.int64)
            place[order] = np.arange(len(lead))
            return place[state], lead[order]
    return np.arange(len(fan)), np.arange(len(fan))


def automaton(codes: np.ndarray, follows: np.ndarray, texts: dict[int, tuple[str, str]], parts: int) -> pa.RecordBatch:
    """The counted phrases of a run of words, cut into ranges. ``follows`` marks words that continue the piece of
    text of the word before; ``texts`` has text and language of each code."""
    words, word = np.unique(codes, return_inverse=True)
    word = word.astype(np.uint64)
    two = np.flatnonzero(follows[1:])
    pairs, pair, pair_n = np.unique(word[two] << np.uint64(32) | word[two + 1], return_inverse=True, return_counts=True)
    of = np.zeros(len(codes), np.uint64)
    of[two] = pair
    three = np.flatnonzero(follows[1:-1] & follows[2:])
    triples, triple_n = np.unique(of[three] << np.uint64(32) | word[three + 2], return_counts=True)
    low = np.uint64(0xFFFFFFFF)

    first, second = words[pairs >> np.uint64(32)], words[pairs & low]
    part = _part_of(mix(first * np.uint64(BASE) + second), parts)
    order = np.argsort(part, kind="stable")
    fan = np.bincount((triples >> np.uint64(32)).astype(np.int64), minlength=len(pairs))
    inside = _gather(_starts(fan)[:-1][order], fan[order])
    third, third_n = words[triples & low][inside], triple_n[inside]
    first, second, second_n, part, fan = first[order], second[order], pair_n[order], part[order], fan[order]
    state, lead = _shared_states(fan, third, third_n, part)
    opens = np.ones(len(first), bool)
    opens[1:] = (first[1:] != first[:-1]) | (part[1:] != part[:-1])
    heads = np.flatnonzero(opens)
    arcs = _gather(_starts(fan)[:-1][lead], fan[lead])
    states_before = np.searchsorted(part[lead], np.arange(parts))

    word_part = _part_of(mix(words), parts)
    by_part = np.argsort(word_part, kind="stable")
    known = [texts[int(c)] for c in words[by_part]]
    counts = np.bincount(word.astype(np.int64), minlength=len(words))[by_part]

    def lists(kind: pa.ListType, values, owner: np.ndarray) -> pa.Array:
        ends = np.searchsorted(owner, np.arange(parts + 1)).astype(np.int32)
        if isinstance(values, np.ndarray):
            values = values.view(np.int64) if values.dtype == np.uint64 else values
        return pa.ListArray.from_arrays(ends, pa.array(values, kind.value_type))

    owner = part[lead]
    columns = [
        (words[by_part], word_part[by_part]), ([t for t, _ in known], word_part[by_part]),
        ([lang for _, lang in known], word_part[by_part]), (counts, word_part[by_part]),
        (first[heads], part[heads]), (np.diff(np.append(heads, len(first))).astype(np.int32), part[heads]),
        (second, part), (second_n.astype(np.int32), part), ((state - states_before[part]).astype(np.int32), part),
        (fan[lead].astype(np.int32), owner), (third[arcs], np.repeat(owner, fan[lead])),
        (third_n[arcs].astype(np.int32), np.repeat(owner, fan[lead])),
    ]
    made = [lists(kind, values, own) for kind, (values, own) in zip(_PARTS.values(), columns, strict=True)]
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), *made], ["part", *_PARTS])
    return batch.filter(pa.array(np.isin(np.arange(parts), np.concatenate([part, word_part]))))


def _automata(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, follows, texts, size = [], [], {}, 0
        for batch in batches:
            data, starts = text_bytes(batch["text"])
            langs = batch["lang"].to_pylist()
            salt = {lang: mix(np.array([hash_of(lang)], np.uint64))[0] for lang in set(langs)}
            salts = np.array([salt[lang] for lang in langs], np.uint64)
            for first, last in document_runs(starts):
                own = data[starts[first] : starts[last]]
                words = Words(own, starts[first : last + 1] - starts[first], _IN_WORD)
                if not len(words.start):
                    continue
                code = mix(words.hash ^ salts[first:last][words.doc])
                breaks = np.cumsum(_BREAKS[own])[words.start]
                joined = np.zeros(len(code), bool)
                joined[1:] = (breaks[1:] == breaks[:-1]) & (words.doc[1:] == words.doc[:-1])
                found, at = np.unique(code, return_index=True)
                for c, i in zip(found.tolist(), at.tolist(), strict=True):
                    if c not in texts:
                        word = own[words.start[i] : words.end[i]].tobytes().lower().decode("utf-8", "replace")
                        texts[c] = word, langs[first + words.doc[i]]
                codes.append(code)
                follows.append(joined)
                size += len(code)
                if size >= SHARD_WORDS:
                    yield automaton(np.concatenate(codes), np.concatenate(follows), texts, parts)
                    codes, follows, texts, size = [], [], {}, 0
        if size:
            yield automaton(np.concatenate(codes), np.concatenate(follows), texts, parts)

    return run


def hash_of(text: str) -> int:
    """A number for a short text: the sum of its bytes times powers of the hash base."""
    total = 1
    for byte in text.encode():
        total = (total * BASE + byte + 1) % (1 << 64)
    return total


def paths(rows: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    """All counted paths of some automata: phrases of two words ``a, b, n`` and of three ``a, b, c, n``."""
    flat = {name: rows[name].flatten().to_numpy(zero_copy_only=False) for name in _PARTS if name not in ("text", "lang")}
    first = np.repeat(flat["first"], flat["first_fan"])
    size = lambda name: rows[name].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    state = flat["next"] + np.repeat(_starts(size("fan"))[:-1], size("second"))
    fan = flat["fan"][state] if len(state) else flat["fan"]
    arcs = _gather(_starts(flat["fan"])[:-1][state], fan) if len(state) else np.zeros(0, np.int64)
    pairs = pa.table({"a": first, "b": flat["second"], "n": flat["second_n"].astype(np.int64)})
    triples = pa.table({
        "a": np.repeat(first, fan), "b": np.repeat(flat["second"], fan),
        "c": flat["third"][arcs], "n": flat["third_n"][arcs].astype(np.int64)})
    return pairs, triples


class _Sums:
    """Counted rows that are summed by their other columns whenever many wait."""

    def __init__(self, keys: list[str]):
        self.keys, self.rows, self.settled = keys, [], 0

    def add(self, table: pa.Table) -> None:
        self.rows.append(table)
        if sum(map(len, self.rows)) > 2 * self.settled + WAITING:
            self.total()

    def total(self) -> pa.Table | None:
        if not self.rows:
            return None
        summed = pa.concat_tables(self.rows).group_by(self.keys, use_threads=False).aggregate([("n", "sum")])
        self.rows = [summed.rename_columns([*self.keys, "n"])]
        self.settled = len(summed)
        return self.rows[0]


def _union(min_count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the automata of this task's range; phrases seen ``min_count`` times go on."""
        words, pairs, triples = _Sums(["a", "lang", "word"]), _Sums(["a", "b"]), _Sums(["a", "b", "c"])
        for rows in (batch.slice(i, TOGETHER) for batch in batches for i in range(0, len(batch), TOGETHER)):
            words.add(pa.table({
                "a": rows["word"].flatten(), "lang": rows["lang"].flatten(), "word": rows["text"].flatten(),
                "n": rows["word_n"].flatten()}))
            two, three = paths(rows)
            pairs.add(two)
            triples.add(three)
        kept = [words.total()] + [t and t.filter(pc.field("n") >= min_count) for t in (pairs.total(), triples.total())]
        for table in kept:
            if table is not None:
                whole = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in _COUNTED]
                yield from pa.table(whole, schema=_COUNTED).to_batches(1 << 16)

    return run


_COUNTED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])


def count_phrases(docs: DataFrame, min_count: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often words and phrases occur: ``a, b, c, lang, word, n``.

    Rows with ``b`` null are single words, all of them, with their text and language; ``a``, ``b`` and ``c`` are
    codes of words. Of phrases, those seen ``min_count`` times are kept."""
    # Each range is summed in a task of its own: that task's memory grows with the different phrases it holds.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    made = rows.mapInArrow(_automata(parts), _PARTS_SQL).repartitionById(parts, "part")
    return staged(made.mapInArrow(_union(min_count), "a long, b long, c long, lang string, word string, n long"), "phrases")


def _score(a: str, left: str, right: str) -> F.Column:
    """``floor(1000000 * a * a / (left * right))`` in exact decimals; counts may have 14 digits."""
    whole = lambda c: f"CAST({c} AS DECIMAL(14,0))"
    return F.expr(f"(CAST(1000000 AS DECIMAL(7,0)) * ({whole(a)} * {whole(a)})) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, min_count: int = 10, cover: int = 50, limit: int = 2000) -> DataFrame:
    """The first ``limit`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at punctuation and line ends into pieces and at spaces and tabs into words, A-Z as a-z; a phrase is
    two or three words in a row within a piece. ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut with the
    lowest ``score`` (1000000 * a * a / (l * r), rounded down; the shortest first part on a tie), and ``n`` all words
    of the language. A phrase of which ``cover`` percent lie in one longer phrase is left out. Phrases are ranked by
    score, count and byte order. Null languages count as ``und``; null and empty texts have no words."""
    counted = count_phrases(docs, min_count)
    words = counted.where("b IS NULL").select("a", "lang", "word", "n")
    pairs = counted.where("b IS NOT NULL AND c IS NULL").select("a", "b", "n")
    triples = counted.where("c IS NOT NULL").select("a", "b", "c", "n")

    # Compose: the last two words of a phrase are a path of their own, and so are the first two.
    tail = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("tail_n"))
    head = pairs.select("a", "b", F.col("n").alias("head_n"))
    threes = triples.join(tail, ["b", "c"]).join(head, ["a", "b"])
    within = triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longer = within.groupBy("a", "b").agg(F.max("n").alias("longer"))
    twos = pairs.join(longer, ["a", "b"], "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(cover) * F.col("n")))
    none = F.lit(None).cast("long")
    phrases = threes.select("a", "b", "c", "n", "tail_n", "head_n").unionByName(
        twos.select("a", "b", none.alias("c"), "n", none.alias("tail_n"), none.alias("head_n")))

    frequent = words.where(F.col("n") >= min_count)
    named = lambda at: frequent.select(F.col("a").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"))
    spelled = phrases.join(frequent.select("a", "lang", F.col("word").alias("a_word"), F.col("n").alias("a_n")), "a")
    spelled = spelled.join(named("b"), "b").join(named("c"), "c", "left")
    cuts = F.least(
        F.struct(_score("n", "a_n", "coalesce(tail_n, b_n)").alias("score"), F.lit(1).alias("k"),
                 F.col("a_n").alias("l"), F.coalesce("tail_n", "b_n").alias("r")),
        F.when(F.col("c").isNotNull(), F.struct(_score("n", "head_n", "c_n").alias("score"), F.lit(2).alias("k"),
                                                F.col("head_n").alias("l"), F.col("c_n").alias("r"))))
    scored = spelled.select(
        "lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.col("n").alias("a"), cuts.alias("cut"))
    # A language may hold most phrases: many tasks first find the best of a share of them each.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        first = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return first.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"))
