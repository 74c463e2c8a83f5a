"""Relational source access over JDBC: parallel range extracts, batched appends, typed tables.

Reading a large table splits it into ranges of an integer key read by parallel tasks. Spark's
ranges leave the first and last open-ended (the first also takes NULL keys), so no row is lost
or read twice even when keys come in far-apart blocks. A watermark filter is written into the
source query, so the source database applies it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.schemas import SOURCE_SCHEMAS, TEXT_WIDTHS, primary_key


def _quote_ts(value) -> str:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    num_partitions: int = 8,
    watermark: str | None = None,
    since=None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` from a relational source, in ``num_partitions`` parallel key ranges.

    The key's bounds come from one ``min``/``max`` query run by the source. With ``watermark`` and
    ``since`` only rows changed at or after ``since`` are read, filtered by the source.
    """
    options = dict(properties or {})
    options["url"] = url
    source = table
    if watermark is not None and since is not None:
        source = f"(SELECT * FROM {table} WHERE {watermark} >= TIMESTAMP '{_quote_ts(since)}') extract_rows"
    reader = spark.read.format("jdbc").options(**options)
    if split_column is None:
        return reader.option("dbtable", source).load()
    bounds = (
        spark.read.format("jdbc").options(**options)
        .option("dbtable", f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) key_bounds")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return reader.option("dbtable", source).load()
    lo, hi = int(bounds[0]), int(bounds[1])
    return (
        reader.option("dbtable", source)
        .option("partitionColumn", split_column)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, min(num_partitions, hi - lo + 1)))
        .load()
    )


def column_types(table: str) -> str:
    """The ``createTableColumnTypes`` text for a source table: widths for bounded text and exact
    money; unbounded text keeps the database's default text type."""
    widths = TEXT_WIDTHS.get(table, {})
    parts = []
    for field in SOURCE_SCHEMAS[table].fields:
        if isinstance(field.dataType, T.StringType):
            if field.name in widths:
                parts.append(f"{field.name} VARCHAR({widths[field.name]})")
        elif isinstance(field.dataType, T.DecimalType):
            parts.append(f"{field.name} DECIMAL({field.dataType.precision},{field.dataType.scale})")
    return ", ".join(parts)


def create_source_tables(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None) -> list[str]:
    """Create the nine typed source tables when missing (existing tables are left as they are),
    each with its primary key. Foreign keys are left out, so tables load in any order."""
    created = []
    for table, schema in SOURCE_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        (
            empty.write.format("jdbc").options(**dict(properties or {}))
            .option("url", url).option("dbtable", table)
            .option("createTableColumnTypes", column_types(table))
            .mode("ignore").save()
        )
        created.append(table)
    return created


def primary_key_ddl(table: str) -> str:
    """DDL adding the primary key, for databases where it is added after creation."""
    return f"ALTER TABLE {table} ADD PRIMARY KEY ({primary_key(table)})"


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000, properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to a relational table in batches of ``batch_size`` rows per statement batch.
    A key already present makes the database reject the batch rather than duplicate rows."""
    (
        df.write.format("jdbc").options(**dict(properties or {}))
        .option("url", url).option("dbtable", table).option("batchsize", batch_size)
        .mode("append").save()
    )
