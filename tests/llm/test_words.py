"""Spelling groups, phrases and source mixes against brute force, on small rows built here: nulls, empty and long
texts, ties, repeated rows, empty tables and columns with clashing names are among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import mixing, phrases, spellings
from lakeload.llm.common import BASE, mix

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, slot long, key string, a long"
draw = random.Random(5)
STEMS = ["".join(draw.choices("aabcdeéÀ", k=draw.randint(6, 10))) for _ in range(60)]


def misspelt(word: str) -> str:
    """A made-up misspelling for the test."""
    at, letter = draw.randrange(len(word)), draw.choice("abcdeé")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " ", ".,;", "one", "a b. c", "x" * 70_000, "x" * 70_001, "x" * 70_000 + "y", "x" * 70_001]
    for _ in range(150):
        words = draw.choices(STEMS, weights=range(1, 61), k=40)
        words = [misspelt(w) if draw.random() < 0.2 else w for w in words]
        ends = draw.choices([" ", "  ", "\t", ", ", ".\n", " \r\n", "\xa0", " - "], weights=[20, 1, 1, 1, 1, 1, 1, 1], k=40)
        texts.append("".join(w + e for w, e in zip(words, ends, strict=True)).capitalize())
    texts += ["chainaaa " * 40 + "chainaab " * 10 + "chainabb " * 2] + [texts[12]] * 12 + [" ".join(draw.choices(["AB", "cd", "ef"], k=3000))]
    made = [(i, t, draw.choice(["en", "de", None]), draw.choice(["b", "a", None, "", "é"])) for i, t in enumerate(texts)]
    return [*made, made[20], made[20], (None, "null key here", "en", "a"), (7, "repeated key", "xx", "only one")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "w", 1, 2, "k", 3) for r in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_groups_equal_brute_force(docs, no_docs, rows, symbols):
    counts = Counter(w for _, t, *_ in rows for w in re.findall("[a-zÀ-ÿ]+", fold(t)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 3 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = Counter((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())
    words = spellings.word_counts(docs)
    assert {r["word"]: r["n"] for r in words.collect()} == counts
    assert Counter(tuple(r) for r in spellings.spelling_groups(words, times=3, symbols=symbols).collect()) == want
    assert len(form) > 20 and any(root(w) != form[w] for w in form)
    assert spellings.document_spellings(no_docs).count() == 0
    with pytest.raises(ValueError):
        spellings.spelling_groups(words, times=1)


def brute_phrases(rows, least, cover, limit):
    total, seen = Counter(), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", fold(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    seen[(lang or "und", *words[i : i + size])] += 1
    found = defaultdict(list)
    often = {p: a for p, a in seen.items() if len(p) > 2 and a >= least}
    inside = defaultdict(int)
    for p, a in often.items():
        if len(p) == 4:
            for part in (p[:3], (p[0], *p[2:])):
                inside[part] = max(inside[part], a)
    for p, a in often.items():
        if len(p) == 3 and inside[p] * 100 >= cover * a:
            continue
        cuts = [(seen[p[: k + 1]], seen[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
            for lang, own in found.items() for i, (score, a, p, l, r) in enumerate(sorted(own)[:limit])}


@pytest.mark.parametrize(("least", "cover", "limit", "shard"), [(10, 50, 2000, 1 << 21), (2, 80, 25, 900)])
def test_collocations_equal_brute_force(monkeypatch, docs, no_docs, rows, least, cover, limit, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    want = brute_phrases(rows, least, cover, limit)
    got = phrases.collocations(docs, least, cover, limit).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20
    assert phrases.collocations(no_docs).count() == 0


def test_each_range_of_phrases_is_summed_alone(spark, docs):
    """Otherwise a task holds the phrases of several ranges at once."""
    counted = phrases.count_phrases(docs, 1).where("b IS NOT NULL AND c IS NULL").select("a", "b", F.input_file_name()).collect()
    codes = np.array([r[:2] for r in counted]).astype(np.uint64)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = phrases._part_of(mix(codes[:, 0] * np.uint64(BASE) + codes[:, 1]), parts)
    held = {(r[2], x) for r, x in zip(counted, ranges.tolist(), strict=True)}
    assert len(held) == len({f for f, _ in held}) == len(set(ranges.tolist())) > 4


def test_scores_are_exact(spark):
    counts = [(10**13 + 7, 10**13 + 9, 10**13 + 11), (3, 7, 9), (5, 5, 5)]
    table = spark.createDataFrame(counts, "a long, l long, r long")
    got = [r[0] for r in table.select(phrases._score("a", "l", "r")).collect()]
    assert got == [1_000_000 * a * a // (l * r) for a, l, r in counts]


def wanted_targets(sizes: dict, weights, share, repeats) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while True:
        each = left / sum(weight[s] for s in open_) if open_ else 0
        full = {s for s in open_ if each * weight[s] >= repeats * sizes[s]}
        if not full:
            return target | {s: each * weight[s] for s in open_}
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full


@pytest.mark.parametrize("block", [7, 1024])
def test_mix_meets_its_targets(docs, no_docs, rows, block):
    size = lambda t: len(re.findall("[^\x20\x09-\x0d]+", t or ""))
    sizes = defaultdict(int)
    for _, t, _, source in rows:
        sizes[source] += size(t)
    targets = wanted_targets(sizes, (5, 2, 1), 1.5, 2)
    got = mixing.mix_report(docs, block_words=block).collect()
    want = Counter((i, size(t), sizes[s], round(targets[s], 3)) for i, t, _, s in rows)
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in got) == want
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[round(r["target"], 3)] += r["taken"]
    assert all(abs(n - t) <= 0.5 for t, n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_report(docs.repartition(5), block_words=block).collect()))
    assert mixing.mix_report(no_docs).count() == 0


def test_mixed_text_is_whole_and_evenly_mixed(docs, rows):
    pieces = [r for r in mixing.mix(docs, block_words=50).collect() if r["slot"] is not None]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    cut = mixing.mixed_texts(docs, block_words=50).collect()
    assert Counter((r["slot"], r["at"], len(re.findall("[^\x20\x09-\x0d]+", r["text"]))) for r in cut) == Counter(
        (p["slot"], p["at"], p["words"]) for p in pieces)
    assert all(r["doc_id"] in (None, 7) or r["text"] in texts[r["doc_id"]] for r in cut)
    # Any stretch of the mix holds the sources in nearly the proportions of the whole.
    slots = {p["slot"]: p["row"]["number"] for p in pieces}
    order = [slots[s] for s in sorted(slots)]
    for source, blocks in Counter(order).items():
        for part in (order[: len(order) // 2], order[len(order) // 3 :]):
            assert abs(part.count(source) - blocks * len(part) / len(order)) <= 4
