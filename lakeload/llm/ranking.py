"""Scoring document quality with a Bradley-Terry model of preferences.

Labels say which documents are good. Every pair of a good and a poor document is a preference; the
model gives each document a worth that is linear in features of its text, and the chance that one is
preferred over another is the logistic function of the difference of their worths. Learning lowers
the logistic loss over the feature differences of sampled pairs. The acceptance threshold is the
quantile of the training documents' worths that leaves as many accepted as were labelled good.

Features come from the text alone: shares of byte classes, how often they double, repeated words,
word and line shapes. They are computed over whole texts with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.llm.common import Words, document_runs, text_bytes

# At most this many labelled documents are learned from; a hash of the id chooses them.
TRAINING_ROWS = 20_000
PAIRS = 100_000

CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!?",
    b"|", b"'\"()[]-", b"#$%&*@^~+=<>/\\_`{}",
)
SPACE, LINE = 3, 4
OTHER = len(CLASSES)  # beyond ASCII, and control characters
CLASS_OF = np.full(256, OTHER, np.int64)
for _i, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _i
KINDS = OTHER + 1
FEATURES = 2 * KINDS + 6
IN_WORD = (CLASS_OF != SPACE) & (CLASS_OF != LINE)


def text_features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of features for each text. An empty text has all zeros."""
    rows = len(starts) - 1
    sizes = np.diff(starts)
    doc = np.repeat(np.arange(rows), sizes)
    kind = CLASS_OF[data]
    share = np.bincount(doc * KINDS + kind, minlength=rows * KINDS).reshape(rows, KINDS)
    inner = np.ones(len(data), bool)
    inner[starts[:-1][sizes > 0]] = False  # has a byte before it in the same text
    before = np.concatenate([[OTHER], kind[:-1]]) if len(data) else kind
    double = inner & (before == kind)
    doubled = np.bincount(doc[double] * KINDS + kind[double], minlength=rows * KINDS).reshape(rows, KINDS)
    found = Words(data, starts, IN_WORD)
    words = np.diff(found.first)
    capital = np.bincount(found.doc[kind[found.start] == 1], minlength=rows)
    same = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    repeated = np.bincount(found.doc[1:][same], minlength=rows)
    size, count = np.maximum(sizes, 1), np.maximum(words, 1)
    return np.column_stack([
        share / size[:, None], doubled / size[:, None], np.log1p(sizes), words / size, capital / count, repeated / count,
        np.log1p((size - share[:, SPACE] - share[:, LINE]) / count), np.log1p(count / (share[:, LINE] + 1)),
    ]) * (sizes > 0)[:, None]


@dataclass
class Ranker:
    """Worths of texts: ``weights`` apply to standardised features. ``threshold`` is the worth at which a
    text is accepted, and ``spread`` scales worths to scores."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    spread: float = 1.0

    def worth(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 and more means accepted."""
        return 1 / (1 + np.exp(-np.clip((self.worth(features) - self.threshold) / self.spread, -30, 30)))


def fit(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3, seed: int = 7) -> Ranker:
    """A ranker from the texts' features and whether each is good. With only good or only poor texts
    there are no preferences: all texts are then accepted, or all rejected."""
    good = np.asarray(good, bool)
    width = FEATURES
    if not good.any() or good.all():
        return Ranker(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if good.all() else 1.0)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    ranker = Ranker(mean, scale, np.zeros(width))
    x = np.clip((features - mean) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    difference = x[draw.choice(np.flatnonzero(good), pairs)] - x[draw.choice(np.flatnonzero(~good), pairs)]
    for _ in range(25):  # Newton steps on the convex loss
        chance = 1 / (1 + np.exp(-difference @ ranker.weights))
        gradient = difference.T @ (chance - 1) / pairs + penalty * ranker.weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + penalty * np.eye(width), gradient)
        ranker.weights -= step
        if np.abs(step).max() < 1e-6:
            break
    worths = x @ ranker.weights
    ranker.threshold = float(np.quantile(worths, 1 - good.mean()))
    ranker.spread = float(worths.std() / 4 + 1e-9)
    return ranker


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = text_bytes(batch.column(0))
        for a, b in document_runs(starts):
            x = text_features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float64())), batch.column(1).slice(a, b - a)], ["features", "good"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS) -> Ranker:
    """Learn from the texts of at most ``rows`` labelled documents. ``label`` is 1 for good and 0 for poor;
    null labels are left out, and a key with several labels counts once, as good if any says so."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        (F.max(label) == 1).alias("good")).orderBy(F.xxhash64("_key"), "_key").limit(rows)
    known = docs.join(chosen, docs[key] == chosen["_key"]).select(F.col(text), "good")
    found = known.mapInArrow(_featurise, "features array<double>, good boolean").toArrow()
    return fit(np.array(found["features"].to_pylist(), float).reshape(-1, FEATURES), found["good"].to_numpy())


def score_documents(docs: DataFrame, ranker: Ranker, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with each whole text's score as column ``name`` (replaced if present). Null and empty
    texts get the score of a text without features."""
    docs = docs.drop(name)
    at = docs.columns.index(text)
    columns = [*docs.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(at))
            scores = np.zeros(len(batch))
            for a, b in document_runs(starts):
                scores[a:b] = ranker.score(text_features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], columns)

    fields = [T.StructField(f.name, f.dataType, True) for f in docs.schema.fields]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(name, T.DoubleType())]))


def held_out(key: str) -> F.Column:
    """Whether a key belongs to the third of rows that learning never sees."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    ranker = train(docs, labels.where(~held_out("doc_id")))
    scored = score_documents(docs.select("doc_id", "text"), ranker)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the ranker accepts, with their columns as they are."""
    ranker = train(docs, labels.where(~held_out("doc_id")))
    own = docs.columns
    return score_documents(docs.withColumn("_text", F.col("text")), ranker, "_text", "_score").where(
        F.col("_score") >= 0.5).select(*own)
