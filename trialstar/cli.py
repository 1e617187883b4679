"""Command line for the scheduled runs.

    spark-submit --py-files trialstar.zip trialstar/cli.py daily \\
        --root hdfs:///warehouse/registry --out hdfs:///warehouse/runs/2025-10-31 \\
        --day 2025-10-31 --batch-id 2001 --stages extract,load,model

    python -m trialstar.cli quality --root <warehouse> --out <folder>
    python -m trialstar.cli land --pages <page folder> --out <landed folder> [--stream --checkpoint <folder>]

``daily`` runs the chosen stages in their fixed order and prints one line
per stage with the rows it wrote; ``quality`` builds the marts and writes
the check report; ``land`` turns fetched page files into landed shards, in
one batch or as a checkpointed stream that resumes where it stopped.  The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit``.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession


def _parse(argv: list[str] | None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="trialstar")
    sub = p.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="extract, load and model one ingest date")
    daily.add_argument("--root", required=True, help="warehouse folder (landed, staging, log)")
    daily.add_argument("--out", required=True, help="folder for this run's tables")
    daily.add_argument("--day", required=True, type=date.fromisoformat)
    daily.add_argument("--batch-id", required=True, type=int)
    daily.add_argument("--stages", default="extract,load,model")
    daily.add_argument("--run-ts", type=datetime.fromisoformat, default=None,
                       help="run timestamp (UTC); default now")
    quality = sub.add_parser("quality", help="build the marts and write the check report")
    quality.add_argument("--root", required=True)
    quality.add_argument("--out", required=True)
    land = sub.add_parser("land", help="land fetched page files as Parquet shards")
    land.add_argument("--pages", required=True)
    land.add_argument("--out", required=True)
    land.add_argument("--stream", action="store_true")
    land.add_argument("--checkpoint")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = _parse(argv)
    spark = SparkSession.builder.appName(f"trialstar-{args.command}").getOrCreate()
    if args.command == "daily":
        from trialstar.jobs import loads

        run_ts = args.run_ts or datetime.now(timezone.utc)
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=timezone.utc)
        stages = [s for s in args.stages.split(",") if s]
        out = loads.daily_etl_run(spark, args.root, stages=stages, day=args.day,
                                  batch_id=args.batch_id, run_ts=run_ts, out=args.out)
        for row in out.collect():
            print(f"{row['stage']}\t{row['rows_out']}")
    elif args.command == "quality":
        from trialstar.jobs import loads

        failing = loads.run_quality_checks(spark, args.root, out=args.out).where("failures > 0")
        for row in failing.collect():
            print(f"{row['model']}\t{row['check']}\t{row['column_name']}\t{row['failures']}")
    elif args.command == "land":
        from trialstar.sources import pages

        if args.stream:
            if not args.checkpoint:
                raise SystemExit("--stream needs --checkpoint")
            pages.ingest_pages(spark, args.pages, args.out, args.checkpoint)
        else:
            pages.land_pages(spark, args.pages, args.out)


if __name__ == "__main__":
    main()
