"""Ready-to-run corpus jobs: each takes ``(spark, source_dir)``, reads whole tables from
``<source_dir>/<table>.parquet`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm import (
    decontaminate, mixing, neighbours, packing, personal, phrases, ranking, secrets, sharding, sketches, substrings, tokenfiles,
)
from lakeload.llm.tokens import tokenizer_file


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document consists of passages of the evaluation set, and of which items."""
    return decontaminate.contamination_report(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of each document among 40 shards, and its shard once there are 41."""
    return sharding.shard_documents(_table(spark, source_dir, "documents"), shards=40)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labelled documents that are not held out."""
    return ranking.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to searchable files and list the documents found in them."""
    return tokenfiles.token_file_round_trip(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and which one to keep."""
    return sketches.near_duplicates(_table(spark, source_dir, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without the 400-byte passages that occur more than once."""
    return substrings.repeat_report(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document, plain and disguised."""
    return personal.personal_data_report(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document, found by patterns and by a tagger that learns from them."""
    return secrets.secret_report(_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, how many each is linked with, and which one to keep."""
    return neighbours.near_duplicate_vectors(_table(spark, source_dir, "embeddings"), threshold=0.9)


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document goes into a mix of one and a half times all words, weighted by source."""
    return mixing.mix_report(_table(spark, source_dir, "documents"))
