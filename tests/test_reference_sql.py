"""Every job with reference SQL returns exactly the SQL's rows, on the smallest scale and on the
table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from lakeload.jobs.oracle import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck

JOB_MODULES = [
    importlib.import_module(f"lakeload.jobs.{m}")
    for m in ("bronze", "daily", "faults", "feed", "identity", "keys", "mart", "models", "orders", "quality", "reports", "revenue", "silver", "sketches", "streams")
]
SQL = reference_sql()


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(job(name)(spark, path), duck(path), SQL[name])
