"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them.

The folder holding the scale folders (``sf0.001``, ``sf0.01``, ``sf0.1``) and the ``odd`` folder
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from lakeload.session import apply_recommended_conf
from lakeload.sources.tables import SOURCE_FILE_NAMES

EXPORTED_TABLES = sorted(set(SOURCE_FILE_NAMES.values()))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeload-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in EXPORTED_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 4)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore=()):
    """The job's rows equal the SQL's rows as multisets (floats to 4 decimals)."""
    result = con.execute(sql)
    sql_cols = [d[0] for d in result.description]
    expected_rows = result.fetchall()
    assert spark_df.columns == sql_cols, f"columns differ: {spark_df.columns} vs {sql_cols}"
    keep = [i for i, c in enumerate(sql_cols) if c not in ignore]
    got = normalized([tuple(r[i] for i in keep) for r in spark_df.collect()])
    want = normalized([tuple(r[i] for i in keep) for r in expected_rows])
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"only in job: {extra}\nonly in SQL: {missing}"
        )
