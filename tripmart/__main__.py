"""Run one job from the command line.

    spark-submit -m tripmart <job> <tables_dir> [--show N] [--output PATH]
    python -m tripmart --list

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to PATH (replacing it).  The session runs without the
web UI.
"""

from __future__ import annotations

import argparse
import sys

from tripmart.tasks.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description="Run a tripmart job over stored trip tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet for each stored table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and the tables folder")
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"tripmart {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
