"""Command line: run the whole analysis, or one job, and write the result.

    python -m arealens rate-reports --areas A --facilities F --named N --groups G --out DIR [--n 10]
    python -m arealens region-files --files DIR --regions NAME... --named N --groups G --out DIR
    python -m arealens job NAME --tables DIR --out DIR

With spark-submit, pass this file as the application.  The session comes from
the submit settings (master, checkpoint folder, shuffle sizes).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from arealens.plans import analysis, jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arealens")
    sub = parser.add_subparsers(dest="command", required=True)

    reports = sub.add_parser("rate-reports", help="central table, reports and model importances")
    for name in ("areas", "facilities", "named", "groups", "out"):
        reports.add_argument(f"--{name}", required=True)
    reports.add_argument("--n", type=int, default=10)

    files = sub.add_parser("region-files", help="the same, from delivered JSON files")
    for name in ("files", "named", "groups", "out"):
        files.add_argument(f"--{name}", required=True)
    files.add_argument("--regions", required=True, nargs="+")

    one = sub.add_parser("job", help="run one job over a tables folder and write its result")
    one.add_argument("name", choices=sorted(available_jobs()))
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"arealens-{args.command}").getOrCreate()
    if args.command == "rate-reports":
        analysis.run_rate_reports(
            spark, args.areas, args.facilities, args.named, args.groups, args.out, args.n
        )
    elif args.command == "region-files":
        analysis.analyse_region_files(
            spark, args.files, args.regions, args.named, args.groups, args.out
        )
    else:
        available_jobs()[args.name](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
