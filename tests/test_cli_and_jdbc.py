"""The command-line job list, and the table definitions the relational source access uses."""

from __future__ import annotations

from lakeload.cli import available_jobs
from lakeload.sources.jdbc import column_types, primary_key_ddl


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("bronze_orders_load", "fact_orders_history", "order_changes_quarantine", "user_identity_clusters"):
        assert name in jobs


def test_source_table_definitions():
    assert column_types("orders") == (
        "order_id VARCHAR(50), total_amount DECIMAL(18,2), order_status VARCHAR(50)"
    )
    assert "full_address" not in column_types("user_addresses")
    assert primary_key_ddl("order_items") == "ALTER TABLE order_items ADD PRIMARY KEY (item_id)"


def test_sizing_conf_targets_partition_size():
    from lakeload.session import sizing_conf

    small = sizing_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sizing_conf(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (128 * 1024**2))
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024**2)


def test_run_writes_the_job_result(tmp_path):
    import os
    import subprocess
    import sys

    import duckdb

    from tests.conftest import data_dir

    out = tmp_path / "result"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "lakeload", "run", "order_total_check", data_dir("sf0.001"), "--out", str(out)],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    orders = duckdb.sql(f"SELECT count(*) FROM read_parquet('{data_dir('sf0.001')}/shop_orders.parquet')").fetchall()[0][0]
    assert n == orders
