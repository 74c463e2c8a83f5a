"""Command-line runner. ``spark-submit`` settings apply to all commands.

``python -m lakeload list`` lists the jobs, ``python -m lakeload run <job> <source_dir> --out <folder>`` runs one and
writes its result as parquet, and ``python -m lakeload daily <source_dir> <warehouse>`` brings a lasting
warehouse up to date, or runs one day of it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = (
    "bronze", "daily", "faults", "feed", "identity", "keys", "models", "orders", "quality", "reports",
    "silver", "sketches", "streams",
)


def available_jobs() -> dict:
    """Job name -> function of (spark, source_dir), found in the ``lakeload.jobs`` modules."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"lakeload.jobs.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                jobs[attr] = fn
    return jobs


def run_daily_command(args) -> None:
    """Run the daily job on the warehouse in ``args.warehouse`` and print its run log."""
    import datetime as dt

    from pyspark.sql import SparkSession

    from lakeload.jobs import common, daily
    from lakeload.session import apply_recommended_conf
    from lakeload.sources.storage import Warehouse

    spark = SparkSession.builder.appName("lakeload-daily").getOrCreate()
    apply_recommended_conf(spark)
    warehouse = Warehouse(spark, args.warehouse)
    at = lambda text: text and dt.datetime.fromisoformat(text)
    if args.day:
        source, changes = common.source_frames(spark, args.source_dir), common.order_changes(spark, args.source_dir)
        daily.load_day(warehouse, source, changes, args.day, at(args.run_at), at(args.since))
    else:
        daily.load_outstanding_days(warehouse, args.source_dir)
    daily.run_log(warehouse).orderBy("run", "layer", "table_name").show(200, truncate=False)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lakeload", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as parquet")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder of the exported source tables")
    run.add_argument("--out", required=True, help="folder to write the result to (must not exist)")
    daily = sub.add_parser("daily", help="run the daily job on a lasting warehouse")
    daily.add_argument("source_dir", help="folder of the exported source tables")
    daily.add_argument("warehouse", help="the warehouse's folder; a new one is filled by the first load")
    daily.add_argument("--day", help="run only this day (by default every captured day since the last run)")
    daily.add_argument("--run-at", help="the run's time (by default 00:30 of the day)")
    daily.add_argument("--since", help="merge rows changed since this time (by default the midnight before the day)")
    args = parser.parse_args(argv)
    if args.command == "daily":
        run_daily_command(args)
        return 0

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n", 1)[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m lakeload list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from lakeload.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"lakeload-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    jobs[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.out)
    return 0
