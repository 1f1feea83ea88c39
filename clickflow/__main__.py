"""Run one job over a folder of tables and write its result as Parquet.

    python -m clickflow JOB TABLE_FOLDER OUTPUT [--checkpoint-dir DIR] [--master URL]

``JOB`` is a function name in ``clickflow.plans.over_tables`` (for example
``conversion_funnel`` or ``daily_product_metrics``); ``--list`` prints them.
Jobs that write or stream keep their state under ``--checkpoint-dir`` (or
the session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickflow.plans import over_tables


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(over_tables, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == over_tables.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a known JOB, a TABLE_FOLDER and an OUTPUT folder (see --list)")

    from pyspark.sql import SparkSession

    from clickflow.config import apply_defaults

    builder = SparkSession.builder.appName(f"clickflow-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    result = getattr(over_tables, args.job)(spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
