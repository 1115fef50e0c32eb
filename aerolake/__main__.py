"""Run one job from the command line.

    python -m aerolake reports.most_delayed_origins /data/modelled
    python -m aerolake tables.dedupe_flight_records /data/modelled --out /data/reports/flights

The job is ``MODULE.FUNCTION`` of ``aerolake.plans`` taking (spark, folder).
Without ``--out`` the first rows are shown; with it the result is written
as Parquet, failing if the path exists.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("reports", "tables", "history", "prediction", "messages", "zones", "repairs", "streams")


def find_job(name: str):
    """The job function named ``module.function`` in ``aerolake.plans``."""
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use one of {', '.join(m + '.<job>' for m in MODULES)}")
    job = getattr(importlib.import_module(f"aerolake.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m aerolake", description="Run one aerolake job.")
    parser.add_argument("job", help="MODULE.FUNCTION of aerolake.plans, e.g. reports.delay_by_origin")
    parser.add_argument("folder", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"aerolake {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
