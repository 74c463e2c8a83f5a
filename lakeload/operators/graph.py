"""Connected components of records linked by shared values, on DataFrames.

Records and the values they hold form a bipartite graph. Each round every value takes the smallest
label among its records, every record the smallest label among its values (two map-side-combined
aggregations, never all pairs within a group), and then labels jump to their label's label, which
halves long chains. Labels only decrease, so the loop stops when a round changes nothing; each
round's labels are checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_value_components(
    df: DataFrame, id_col: str, values: Sequence[Column]
) -> DataFrame:
    """``(id_col, component)``: the smallest id of the record's component, where two records are
    linked when any of ``values`` is equal (NULL and empty values link nothing)."""
    ids = df.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    members = None
    for i, v in enumerate(values):
        m = df.select(F.col(id_col).alias("id"), F.concat(F.lit(f"{i}:"), v).alias("value")).where(
            v.isNotNull() & (v != F.lit(""))
        ).where(F.col("id").isNotNull())
        members = m if members is None else members.unionByName(m)
    members = members.distinct().checkpoint(eager=True)
    labels = ids.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        value_label = members.join(labels, "id").groupBy("value").agg(F.min("label").alias("vlabel"))
        best = members.join(value_label, "value").groupBy("id").agg(F.min("vlabel").alias("cand"))
        stepped = labels.join(best, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        hop = stepped.select(F.col("id").alias("hid"), F.col("label").alias("hlabel"))
        jumped = stepped.join(hop, stepped["label"] == hop["hid"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("hlabel"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        settled = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped
        if settled:
            return labels.select(F.col("id").alias(id_col), F.col("label").alias("component"))
