"""Command line: run a named job over stored tables and write its result as Parquet.

    python -m keytally list
    python -m keytally run <job> <tables_dir> <output_dir> [--show N]
"""

from __future__ import annotations

import argparse
import sys

from keytally.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keytally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("output_dir", help="where the result is written as Parquet; must not exist yet")
    run.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:28s} {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keytally-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)
    if args.show:
        spark.read.parquet(args.output_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
