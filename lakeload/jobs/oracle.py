"""Reference SQL for jobs whose result can be stated exactly in plain SQL.

Each file in ``sql/`` is a DuckDB query over the exported tables, registered as views under their
export names (``shop_users``, ``shop_orders``, ...), with the job's default parameters. The tests
run a job and its SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> its reference SQL text."""
    folder = resources.files("lakeload.jobs").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
