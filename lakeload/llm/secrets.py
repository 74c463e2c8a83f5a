"""Credentials in texts: exact patterns, and a trained tagger for those that no pattern describes.

The tagger is a linear-chain conditional random field. Each token is outside a secret, begins one or
continues one; features are its shape, the neighbouring words and the look of its surroundings, and the
Viterbi algorithm finds the best tags of a stretch together. Any token can begin a secret. Tagged are the
surroundings of long tokens that mix letters and digits, and those of words that announce a credential.

The tagger learns from the corpus: what the exact patterns find is a secret, the rest of those
surroundings is not. Copies of these examples with other values and other wording teach it to go beyond the
patterns.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import spans
from lakeload.llm.common import mix, staged
from lakeload.llm.spans import Span

KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# At most this many surroundings of known secrets, and as many others, are learned from.
TRAINING_ROWS = 2000

_TOKEN = re.compile(r"[A-Za-z0-9+/_.=@%-]+|[^\sA-Za-z0-9+/_.=@%-]")
_MIXED = re.compile(r"[A-Za-z][+/_.=%-]*[0-9]|[0-9][+/_.=%-]*[A-Za-z]")
# Words that announce a credential; the short ones only where they are not part of another word.
HINTS = ("password", "passphrase", "passwd", "passcode", "secret", "token", "credential", "bearer", "pwd", "login", "apikey", "key", "auth", "pin")
_HINT = re.compile(rf"(?ai:{'|'.join(HINTS[:-3])}|(?<![a-z])(?:{'|'.join(HINTS[-3:])})s?(?![a-z]))")
SHORTEST = 8
REACH = 6  # tokens seen on either side of one that marks a stretch
OUTSIDE, BEGIN, INSIDE = range(3)
DIMENSIONS = 1 << 14


def exact_secrets(text: str) -> list[tuple[Span, int]]:
    """What the patterns find, each with the place where its value starts."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found = [(("assign", *m.span()), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(("access", *m.span()), m.start()) for m in _ACCESS.finditer(text)]
    return found + [(("hex", *m.span()), m.start()) for m in _HEX.finditer(text)]


def _mixed(token: str) -> bool:
    return len(token) >= SHORTEST and bool(_MIXED.search(token))


def _marks(token: str) -> bool:
    return _mixed(token) or bool(_HINT.search(token))


def _places(text: str) -> list[int]:
    """Where mixed tokens and hints are."""
    found = [m.start() for m in _MIXED.finditer(text)]
    lower = text.replace("İ", "I").lower()  # the one letter that is longer in lower case
    for hint in HINTS:
        at = lower.find(hint)
        while at >= 0:
            if _HINT.match(text, at):
                found.append(at)
            at = lower.find(hint, at + 1)
    return sorted(found)


def stretches(text: str) -> Iterator[list[tuple[str, int]]]:
    """The tokens, with their places, around each long mixed one and each hint; near ones share a stretch."""
    end = 0
    for start in _places(text):
        if start < end:
            continue
        # Whole tokens within a bounded distance, so that a very long line is not read again and again.
        left = max(end, start - 120)
        before = [(t[0], t.start()) for t in _TOKEN.finditer(text, left, start) if t.start() > left or left in (0, end)]
        first = before[-1][1] if before and before[-1][1] + len(before[-1][0]) == start else start
        before = [x for x in before if x[1] < first][-REACH:]
        tokens, quiet = [], 0
        for t in _TOKEN.finditer(text, first):
            tokens.append((t[0], t.start()))
            quiet = 0 if _marks(t[0]) else quiet + 1
            if quiet > REACH:
                break
        end = tokens[-1][1] + len(tokens[-1][0])
        if any(_marks(t) for t, _ in tokens):
            yield before + tokens


_DATE = re.compile(r"(?a:\d{4}[-/.]\d\d?[-/.]\d\d?)")


def _shape(token: str) -> str:
    short = re.sub(r"(.)\1+", r"\1", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "0", token[:64]))))
    return short if len(short) <= 4 else f"{len(set(short))}~{min(len(short) // 4, 6)}"


def file_look(text: str) -> str:
    """What kind of file a whole text is: how much of it is code marks, and how long its lines are."""
    marks = sum(map(text.count, "=:;{}()<>"))
    return f"file{min(marks * 40 // (len(text) + 1), 6)},{min((len(text) // (text.count(chr(10)) + 1)).bit_length(), 9)}"


def features(tokens: list[str], file: str = "") -> list[list[int]]:
    """Hashed features of each token, from itself, its neighbours and its file's look."""
    words = [t.lower() if len(t) < 20 else "*" for t in tokens]
    look = f"code{sum(t in '=:;{}()<>' for t in tokens) * 5 // len(tokens)}"
    found = []
    for i, token in enumerate(tokens):
        digits, distinct = sum(map(str.isdigit, token)), len(set(token))
        own = [
            "bias", look, file, "s" + _shape(token), f"cut{token.count('-')},{min(token.count('/'), 3)}", f"date{bool(_DATE.match(token))}", f"n{min(len(token) // 4, 12)}", f"d{digits * 5 // len(token)}",
            f"v{distinct * 5 // len(token)}", f"hex{not token.strip('0123456789abcdef')}", f"at{'@' in token}",
            f"dots{min(token.count('.'), 3)}", f"mixed{_mixed(token)}", f"up{any(map(str.isupper, token))}", f"0{words[i]}",
        ]
        for step in (-3, -2, -1, 1):
            near = words[i + step] if 0 <= i + step < len(words) else "|"
            own.append(f"{step}{near}")
            if step < 0:
                own.append(f"b{near}")
        found.append(own)
    flat = [np.frombuffer(f.encode().ljust(32, b"\0")[:32], np.uint64) for own in found for f in own]
    hashed = mix(np.array(flat) * np.array([1, 3, 5, 7], np.uint64)).sum(1, dtype=np.uint64) % np.uint64(DIMENSIONS)
    return hashed.astype(np.int64).reshape(len(tokens), -1).tolist()


# The tokens of a stretch, their tags and the look of the file.
Example = tuple[list[str], list[int], str]


class Tagger:
    """A linear-chain conditional random field over the three tags."""

    def __init__(self):
        self.emit = np.zeros((DIMENSIONS, 3))
        self.step = np.zeros((3, 3))

    def _scores(self, tokens: list[str], rows: np.ndarray) -> np.ndarray:
        scores = self.emit[rows].sum(1)
        scores[0, INSIDE] = -1e4
        return scores

    def _steps(self) -> np.ndarray:
        steps = self.step.copy()
        steps[OUTSIDE, INSIDE] = -1e4
        return steps

    def fit(self, examples: list[Example], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
        """Raise the likelihood of the examples' tags by stochastic gradient steps with adaptive rates."""
        rows = [np.array(features(tokens, file)) for tokens, _, file in examples]
        emit_seen, step_seen = np.full(self.emit.shape, 1e-6), np.full((3, 3), 1e-6)
        order = list(range(len(examples)))
        shuffle = random.Random(5)
        for _ in range(rounds):
            shuffle.shuffle(order)
            for e in order:
                tokens, tags, _ = examples[e]
                scores, steps = self._scores(tokens, rows[e]), self._steps()
                size = len(tokens)
                ahead, behind = np.zeros((size, 3)), np.zeros((size, 3))
                ahead[0] = scores[0]
                for i in range(1, size):
                    ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + steps, 0)
                for i in range(size - 2, -1, -1):
                    behind[i] = np.logaddexp.reduce(steps + scores[i + 1] + behind[i + 1], 1)
                total = np.logaddexp.reduce(ahead[-1])
                wrong = np.exp(ahead + behind - total)
                wrong[np.arange(size), tags] -= 1
                moved = np.exp(ahead[:-1, :, None] + steps + (scores + behind)[1:, None, :] - total).sum(0)
                np.subtract.at(moved, (tags[:-1], tags[1:]), 1)
                at = rows[e].ravel()
                slope = np.repeat(wrong, rows[e].shape[1], 0) + decay * self.emit[at]
                np.add.at(emit_seen, at, slope**2)
                np.subtract.at(self.emit, at, rate * slope / np.sqrt(emit_seen[at]))
                step_seen += moved**2
                self.step -= rate * moved / np.sqrt(step_seen)
        return self

    def tags(self, tokens: list[str], file: str = "") -> list[int]:
        """The most likely tags, by the Viterbi algorithm."""
        scores, steps = self._scores(tokens, np.array(features(tokens, file))), self._steps()
        best, came = scores[0], []
        for row in scores[1:]:
            options = best[:, None] + steps
            came.append(options.argmax(0))
            best = options.max(0) + row
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def secrets(self, text: str) -> list[Span]:
        """The tagged secrets of a text."""
        found, file = [], file_look(text)
        for stretch in stretches(text):
            for (token, at), tag in zip(stretch, self.tags([t for t, _ in stretch], file), strict=True):
                if tag == BEGIN:
                    found.append(("tagged", at, at + len(token)))
                elif tag == INSIDE:
                    found[-1] = ("tagged", found[-1][1], at + len(token))
        return found


def _example(text: str) -> Iterator[Example]:
    """Each stretch of a text with the tags that the exact patterns give it."""
    file = file_look(text)
    known = [(value, end) for (_, _, end), value in exact_secrets(text)]
    for stretch in stretches(text):
        tags, within = [], -1
        for token, at in stretch:
            hit = next((v for v, end in known if at < end and at + len(token) > v), -1)
            tags.append(OUTSIDE if hit < 0 else INSIDE if hit == within else BEGIN)
            within = hit
        yield [t for t, _ in stretch], tags, file


# Forms that mix letters and digits without being a credential; # stands for a digit, ? for a hex digit, $ for a
# capital letter.
HARMLESS = (
    "user##@mail.example.com", "https://example.com/page#/item-###", "www.example.org/a#/b##.html", "2024-0#-1#T1#:0#:##Z",
    "20##-1#-0# 1#:##:##", "2#/0#/20##", "????????-????-4???-a???-????????????", "version-#.##.#b", "v#.#.##", "IMG_####.jpg",
    "scan##_final.pdf", "order-#####a", "ORD-####-?????", "$$-######", "No.$####", "chapter#.html", "##th-century", "model-x###",
    "19#.16#.#.##", "+## ### #######", "###-#-####-###-#", "$$## ####", "#x## cm", "row##", "$#-$##",
)
# Where a text offers no place for an example, one of these does.
CARRIERS = ("please send it to the office before noon today", "we changed the old one last week and it works again")


def _filled(form: str, draw: random.Random) -> str:
    kinds = {"#": string.digits, "?": "0123456789abcdef", "$": string.ascii_uppercase}
    return re.sub("[#?$]", lambda m: draw.choice(kinds[m[0]]), form)


def _value(draw: random.Random, words: list[str]) -> str:
    """A made-up secret: a key, a passphrase of joined words, a numeric code or a short password."""
    alphabets = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.hexdigits.lower()[:16],
                 string.ascii_letters + string.digits + "+/_-")
    form = draw.random()
    if form < 0.5:
        return draw.choice(("", "", "", "ghp_", "sk_live_", "xoxb-")) + "".join(draw.choices(draw.choice(alphabets), k=draw.randint(12, 44))) + "7x"
    if form < 0.7:
        value = ""
        while len(value) < 13:
            value += draw.choice(words) if words else "".join(draw.choices(string.ascii_lowercase, k=5))
        return value
    if form < 0.85:
        return "".join(draw.choices(string.digits, k=draw.randint(4, 12)))
    return "".join(draw.choices(string.ascii_letters, k=draw.randint(3, 7))) + str(draw.randint(1, 9999))


def varied(examples: list[Example], seed: int = 3) -> list[Example]:
    """The examples, and copies with made-up values, cut into tokens as texts are: secrets of other forms after other
    hints or within an address, and, in the place of secrets, harmless forms without a hint and plain words after one."""
    draw, more = random.Random(seed), []
    cut = _TOKEN.findall
    carriers = [(c.split(), [OUTSIDE] * len(c.split()), "") for c in CARRIERS * 100]
    known = [e for e in examples if BEGIN in e[1]]
    for tokens, tags, file in known or examples + carriers:
        begins = [i for i, t in enumerate(tags) if t == BEGIN]
        i = draw.choice(begins or range(len(tokens)))
        words = [t for t, g in zip(tokens[:i], tags, strict=False) if g == OUTSIDE and t.isalpha()][:-1]
        after = [t for t, g in zip(tokens[i + 1 :], tags[i + 1 :], strict=True) if g == OUTSIDE and t.isalpha()]
        common = [w.lower() for w in words + after if w.isascii()]
        announced = lambda: [draw.choice(HINTS), *draw.choice(([], ["is"], [":"], ["="], ["=", '"']))]
        address = lambda: cut(f"{draw.choice(('postgres', 'mysql', 'redis', 'https', 'amqp'))}://{draw.choice(common or ['app'])}:")
        inside = draw.random() < 0.25
        hint = address() if inside else announced()
        secret = cut(_value(draw, common) + (f"@db{draw.randint(1, 9)}.example.com/shop" if inside else ""))
        more.append((words + hint + secret + after,
                     [OUTSIDE] * (len(words) + len(hint)) + [BEGIN] + [INSIDE] * (len(secret) - 1) + [OUTSIDE] * len(after), file))
        plain = [words + cut(_filled(draw.choice(HARMLESS), draw)) + after for _ in range(2)]
        for own in (*plain, words + announced()[:2] + [draw.choice(common or ["required"])] + after):
            more.append((own, [OUTSIDE] * len(own), file))
    # Where the patterns find nothing, texts with secrets of other forms must not count as harmless.
    return examples + more if known else more


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> Tagger:
    """Learn from at most ``rows`` surroundings with known secrets and as many without, chosen by hash from
    all documents, and from made-up ones, also where the patterns find nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for t in batch.column(0).to_pylist() if t for x in _example(t)]
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0] for x in found], pa.list_(pa.string())), pa.array([x[1] for x in found], pa.list_(pa.int32())),
                pa.array([x[2] for x in found], pa.string()),
            ], ["tokens", "tags", "file"])

    seen = docs.select(text).mapInArrow(run, "tokens array<string>, tags array<int>, file string").where(F.size("tokens") <= 200)
    ranked = staged(seen.withColumns({"secret": F.array_contains("tags", BEGIN), "draw": F.xxhash64("tokens")}), "examples")
    chosen = [r for secret in (True, False) for r in
              ranked.where(F.col("secret") == secret).orderBy("draw", "tokens", "file").limit(rows).collect()]
    examples = [(r["tokens"], r["tags"], r["file"]) for r in sorted(chosen, key=lambda r: (r["draw"], r["tokens"], r["file"]))]
    return Tagger().fit(varied(examples))


def find_secrets(docs: DataFrame, text: str = "text", tagger: Tagger | None = None, name: str = "spans") -> DataFrame:
    """``docs`` without the text, with a column ``name`` of all secrets in it; ``tagger`` is learned from
    ``docs`` where none is given. Null and empty texts have none; repeated rows are each searched; a
    column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(docs, text))

    def finder():
        tagger = shared.value
        learned = bool(tagger.emit.any())

        def secrets(value: str) -> list[dict]:
            exact = [s for s, _ in exact_secrets(value)]
            tagged = tagger.secrets(value) if learned else []
            new = [t for t in tagged if not any(t[1] < e and s < t[2] for _, s, e in exact)]
            return spans.in_order(exact, new, KINDS)

        return secrets

    return spans.find(docs, finder, text, name)


def mask_secrets(docs: DataFrame, text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind, as in ``<access>``."""
    found = find_secrets(docs.withColumn("_text", docs[text]), "_text", tagger, "_spans")
    return found.withColumn(text, spans.masked(text, "_spans")).select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: counts and digest of what the patterns find,
    and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    return found.select("doc_id", *(spans.count("spans", k).alias(f"n_{k}") for k in KINDS[:3]),
                        spans.exact_digest("spans").alias("base_sha256"), spans.written("spans").alias("spans"))
