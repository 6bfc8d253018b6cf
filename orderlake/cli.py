"""Run one job from the command line.

    spark-submit orderlake/cli.py daily_revenue /data/raw --out /data/reports/daily_revenue
    python -m orderlake.cli --list

The job reads the raw tables in the given folder; its result is written as
Parquet to ``--out`` (replacing what is there) or, without ``--out``, shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlake import jobs
from orderlake.session import apply_missing, recommended_settings


def job_names() -> list[str]:
    """Every job of :mod:`orderlake.jobs` (functions of a session and a folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one orderlake job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding raw_orders.parquet and the other tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    apply_missing(spark, recommended_settings(spark.sparkContext.defaultParallelism))
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
