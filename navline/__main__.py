"""Run one job from the command line and store its result.

    python -m navline mart_fund_quarterly_performance /data/landing /data/out/mart
    spark-submit --py-files navline.zip navline/__main__.py latest_scorecard /data/landing /data/out/scorecard
    python -m navline --list

The result is written as Parquet to a new path; an existing path is never
overwritten.  The session comes from ``SparkSession.builder.getOrCreate()``,
so cluster settings are those of the submitting environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from navline import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "mart_from_raw"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="navline", description="Run a navline job over a folder of raw extracts.")
    parser.add_argument("job", nargs="?", help="job name, for example mart_fund_quarterly_performance")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet or <table>.csv extracts")
    parser.add_argument("output", nargs="?", help="new path for the Parquet result")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"navline-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
