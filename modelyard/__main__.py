"""Run one job from the command line.

    python -m modelyard list
    python -m modelyard <job> <data_dir> [--out PATH] [--rows N]

``data_dir`` holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing what is there); otherwise the
first ``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from modelyard.jobs import available_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m modelyard", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see 'list'")
    spark = SparkSession.builder.appName(f"modelyard-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
