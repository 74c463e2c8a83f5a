"""Connected components of links between rows, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``): the smallest id it is linked with,
    directly or not.

    Each round every id takes the smallest label among its neighbours', then its label's label, which
    halves long chains. Only map-side-combined minima are shuffled, so an id with very many links
    is no burden. Labels only fall, so the rounds end."""
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
        "id", F.least("id", "low").alias("component")).checkpoint()
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("was"), F.least("component", "low").alias("label"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("next"))
        found = lower.join(jump, lower["label"] == jump["at"]).select(
            "id", "was", F.least("label", "next").alias("component")).checkpoint()
        labels = found.select("id", "component")
        if found.where(F.col("was") != F.col("component")).isEmpty():
            return labels
