"""Every job on a tiny set of source tables built here: NULL keys and values, repeated rows,
orphans, padded labels, and an empty change feed. Jobs with reference SQL must match it; the
others must run and return their columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lakeload.cli import available_jobs
from lakeload.jobs.oracle import reference_sql
from lakeload.schemas import ORDER_CHANGES_SCHEMA, SOURCE_SCHEMAS
from lakeload.sources.tables import SOURCE_FILE_NAMES
from tests.conftest import assert_same_rows, duck

T = dt.datetime(2026, 3, 20, 10, 0)
D = dt.timedelta(hours=1)

# Made-up source rows for the test, with the faults the loads must tolerate.
ROWS = {
    "users": [
        (1, " A@X.TEST", "pw", "+62 811", T, T),
        (2, "a@x.test", "pw", "0811", T, None),
        (3, None, None, None, None, None),
    ],
    "user_addresses": [(10, 1, " kota  BARU ", "CITY", " 123 ", "Jl. 1\nRT 2"), (11, None, None, None, None, None), (12, 99, "x", "y", None, "z")],
    "brands": [(1, "J&T", "ID"), (2, None, None)],
    "categories": [(1, "   Mobile Phone  "), (2, None)],
    "products": [(1, 1, 1, "Fast Mobile Phone", 100.0, 10, T), (2, None, 9, None, None, None, None), (3, 7, 2, "Thing", 5.5, 1, T)],
    "orders": [
        ("ORD-1", 1, 10, T, 205.0, "\\tPENDING  ", T + D),
        ("ORD-2", 1, None, T, None, None, None),
        ("ord-1", 99, 77, None, 5.0, "cancelled", T + 2 * D),
    ],
    "order_items": [
        (1, "ORD-1", 1, 2, 100.0),
        (2, "ORD-1", 1, 2, 100.0),
        (3, "ORD-2", 2, None, None),
        (4, "ORD-9", 3, 1, 5.5),
    ],
    "payments": [(1, "ORD-1", " credit CARD ", "Success", T + D), (2, "ORD-X", None, None, None)],
    "shipping": [(1, "ORD-1", "sICEPAT", None, 5.0, "packed"), (2, "ord-1", None, "1234567890123456", None, None)],
}


def _dec(table, rows):
    from decimal import Decimal

    schema = SOURCE_SCHEMAS[table]
    out = []
    for r in rows:
        out.append(tuple(
            Decimal(str(v)).quantize(Decimal("0.01")) if v is not None and schema.fields[i].dataType.typeName() == "decimal" else v
            for i, v in enumerate(r)
        ))
    return out


@pytest.fixture(scope="module")
def edge_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    for table, rows in ROWS.items():
        rows = [tuple(v.replace("\\t", "\t") if isinstance(v, str) else v for v in r) for r in rows]
        df = spark.createDataFrame(_dec(table, rows), SOURCE_SCHEMAS[table])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{SOURCE_FILE_NAMES[table]}.parquet"))
    spark.createDataFrame([], ORDER_CHANGES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "order_changes.parquet"))
    return folder


SQL = reference_sql()
NEEDS_TRAINING_DATA = {"order_cancel_risk", "product_category_from_name"}


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_edge_inputs(spark, edge_dir, name):
    if name in NEEDS_TRAINING_DATA:
        pytest.skip("needs labelled rows of every class")
    df = available_jobs()[name](spark, edge_dir)
    if name in SQL:
        assert_same_rows(df, duck(edge_dir), SQL[name])
    else:
        df.collect()
