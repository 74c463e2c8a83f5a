"""Grouping user accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import clean_email, phone_digits
from lakeload.operators.graph import shared_value_components
from lakeload.sources.tables import SourceTables


def account_clusters(users: DataFrame) -> DataFrame:
    """``user_id, component``: accounts that share a cleaned email or phone number, linked transitively, with the
    smallest user id among them. Emails and phones are compared by digest, so none is written to the shared folder."""
    digest = lambda c: F.when(c != "", F.sha2(c, 256))
    return shared_value_components(users, "user_id", [digest(clean_email("email")), digest(phone_digits("phone_number"))])


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of accounts sharing a cleaned email or phone number, linked transitively: each user
    with the smallest user id of its cluster and the cluster's size."""
    comps = account_clusters(SourceTables(spark, source_dir).read("users"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "user_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )
