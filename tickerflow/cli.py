"""Run one job from the command line and store its result.

    python -m tickerflow JOB --tables DIR --out PATH [--format parquet]
    spark-submit --py-files tickerflow.zip tickerflow/__main__.py JOB --tables DIR --out PATH
    python -m tickerflow --list

A job is any function of the plan and streaming modules that takes the
session and the tables folder (every other argument has a default). The
result is written to a new folder: an existing output is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerflow.plans import alert_jobs, daily_jobs, market_jobs, monitoring_jobs, screen_jobs, storage_jobs
from tickerflow.streaming import jobs as stream_jobs

JOB_MODULES = [screen_jobs, daily_jobs, market_jobs, alert_jobs, monitoring_jobs, storage_jobs, stream_jobs]


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    if [p.name for p in params[:2]] != ["spark", "root"]:
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan and streaming modules, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if getattr(fn, "__module__", None) == module.__name__ and _is_job(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, job: str, tables: str, out: str, fmt: str = "parquet") -> None:
    """Run `job` over the tables folder and write its result to `out` (which must not exist yet)."""
    jobs = available_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; run with --list to see the jobs")
    jobs[job](spark, tables).write.mode("errorifexists").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerflow", description="Run a tickerflow job and store its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the stored tables (daily_bars.parquet, ...)")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return
    if not (args.job and args.tables and args.out):
        parser.error("a job, --tables and --out are required")
    spark = SparkSession.builder.appName(f"tickerflow-{args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out, args.format)
