"""Command line: run the warehouse refresh, or write one report.

    python -m tidewater.cli refresh --source DIR --warehouse DIR --staging DIR --watermark DIR
    python -m tidewater.cli refresh --source jdbc:postgresql://HOST/DB --ranges users=id:1:3000000:16 ... (other options as above)
    python -m tidewater.cli report NAME --source DIR --output DIR
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tidewater.plans import report_jobs
from tidewater.plans.refresh import refresh_warehouse
from tidewater.session import build_session
from tidewater.sinks.loads import Warehouse
from tidewater.sinks.staging import StagingArea
from tidewater.sources.tables import JdbcSource, ParquetSource, Source
from tidewater.sources.watermark import DEFAULT_LOOKBACK, WatermarkStore


def open_source(spark: SparkSession, where: str, ranges: list[str], options: list[str]) -> Source:
    """A database for a ``jdbc:`` address, else a folder of Parquet tables.

    ``ranges`` are ``TABLE=COLUMN:LOWER:UPPER:PARTITIONS``, ``options`` further ``NAME=VALUE`` of the JDBC reader.
    """
    if not where.startswith("jdbc:"):
        return ParquetSource(spark, where)
    split = {}
    for table, _, rest in (r.partition("=") for r in ranges):
        column, lower, upper, parts = rest.split(":")
        split[table] = (column, int(lower), int(upper), int(parts))
    return JdbcSource(spark, where, dict(o.split("=", 1) for o in options), split)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="extract, transform and load one run")
    run.add_argument("--source", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--staging", required=True)
    run.add_argument("--watermark", required=True)
    run.add_argument("--ranges", nargs="*", default=[], metavar="TABLE=COLUMN:LOWER:UPPER:PARTITIONS")
    run.add_argument("--jdbc-options", nargs="*", default=[], metavar="NAME=VALUE")
    first = run.add_mutually_exclusive_group()
    first.add_argument("--lookback-days", type=int, default=DEFAULT_LOOKBACK.days, help="how far the first run reaches back")
    first.add_argument("--full-backfill", action="store_true", help="let the first run take everything")
    run.add_argument("--mode", default="reference", choices=["reference", "changed"])
    run.add_argument("--lookups", default="full", choices=["full", "extracted"])
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name")
    rep.add_argument("--source", required=True)
    rep.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"tidewater-{args.command}")
    if args.command == "refresh":
        clock = datetime.now(timezone.utc).replace(tzinfo=None)
        result = refresh_warehouse(
            spark,
            open_source(spark, args.source, args.ranges, args.jdbc_options),
            Warehouse(spark, args.warehouse),
            StagingArea(spark, args.staging),
            WatermarkStore(spark, args.watermark),
            clock=clock,
            lookback=None if args.full_backfill else timedelta(days=args.lookback_days),
            mode=args.mode,
            lookups=args.lookups,
        )
        print(result)
    else:
        job = getattr(report_jobs, args.name, None)
        if job is None or args.name.startswith("_") or not callable(job):
            raise SystemExit(f"unknown report {args.name!r}")
        job(spark, args.source).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
