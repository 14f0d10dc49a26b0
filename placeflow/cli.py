"""Command-line launcher for the daily jobs.

    spark-submit --conf spark.placeflow.runDate=2026-03-05 placeflow/cli.py \\
        city_hot_places --tables /data/tables --out /data/out/city_daily

The run date is taken from ``--date``, else from the job configuration
(``spark.placeflow.runDate``).  A daily job without either stops before it
replaces anything.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from placeflow.plans import (
    catalog,
    daily_tables,
    hot_places,
    personal_history,
    place_counts,
    publishing,
    serving,
    text_tables,
    trips,
)
from placeflow.plans.common import RUN_DATE_KEY, resolve_range, resolve_run_date
from placeflow.sinks import kv_store
from placeflow.sources.tables import days_between
from placeflow.streaming import publish_stream


DAILY_JOBS = (
    "city_hot_places",
    "city_hot_places_own_coords",
    "place_counts",
    "poi_catalog",
    "serving_refresh",
    "personal_history",
)
OTHER_JOBS = ("daily_tables", "text_tables", "publish_catalog", "publish_stream", "trip_documents", "override_table")
NEED_OUTPUT = (*DAILY_JOBS, "daily_tables", "text_tables", "trip_documents")


def _days(spark: SparkSession, args) -> list[dt.date]:
    if args.start or args.end:
        start, end = resolve_range(spark, args.start, args.end)
        return days_between(start, end)
    return [resolve_run_date(spark, args.date)]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="placeflow")
    parser.add_argument(
        "job",
        choices=[*DAILY_JOBS, *OTHER_JOBS],
    )
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs, or catalog:<database>; for text_tables one text folder per table")
    parser.add_argument("--out", help="output root")
    parser.add_argument("--date", help="run date, yyyy-MM-dd or yyyyMMdd")
    parser.add_argument("--start", help="first day of a range")
    parser.add_argument("--end", help="last day of a range")
    parser.add_argument("--log", help="folder for the log of store writes; a stopped publish_catalog goes on from it")
    parser.add_argument("--index", type=int, default=0, help="target store of personal_history")
    parser.add_argument("--redis-host", help="publish to this Redis server instead of a write log")
    parser.add_argument("--redis-port", type=int, default=6379)
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.job in NEED_OUTPUT and not args.out:
        parser.error(f"{args.job} needs --out")

    builder = SparkSession.builder.appName(f"placeflow {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.job in DAILY_JOBS and not (args.date or args.start or args.end or spark.conf.get(RUN_DATE_KEY, None)):
        parser.error(f"{args.job} needs a date: --date, --start and --end, or {RUN_DATE_KEY}")
    factory = kv_store.RedisClientFactory(args.redis_host, args.redis_port) if args.redis_host else None
    report: dict = {"job": args.job}
    if args.job in ("city_hot_places", "city_hot_places_own_coords"):
        days = _days(spark, args)
        position = "own" if args.job.endswith("own_coords") else "destination"
        r = hot_places.run_city_hot_places(spark, args.tables, args.out, days, origin_position=position)
        report |= {"days": [str(d) for d in days], "valid_orders": r.valid_orders,
                   "from_kept": r.from_kept, "to_kept": r.to_kept, "folders": r.folders}
    elif args.job == "place_counts":
        days = _days(spark, args)
        place_counts.store_place_counts(spark, args.tables, args.out, days[0], days[-1])
        report |= {"days": [str(d) for d in days]}
    elif args.job == "poi_catalog":
        days = _days(spark, args)
        catalog.run_daily_poi_catalog(spark, args.tables, args.out, days)
        report |= {"days": [str(d) for d in days]}
    elif args.job == "serving_refresh":
        for day in _days(spark, args):
            made = serving.daily_serving_refresh(spark, args.tables, day, args.out, factory).collect()
            report[str(day)] = {r.output: r.entries for r in made}
    elif args.job == "daily_tables":
        landed = daily_tables.load_daily_partitions(spark, args.tables, out_root=args.out)
        report |= {"partitions": landed.count()}
    elif args.job == "publish_catalog":
        report |= {"keys": publishing.resume_catalog_publish(spark, args.tables, args.log, factory).count()}
    elif args.job == "publish_stream":
        report |= {"keys": publish_stream.catalog_publish_stream(spark, args.tables, args.log, factory).count()}
    elif args.job == "personal_history":
        for day in _days(spark, args):
            places = personal_history.publish_personal_history(spark, args.tables, day, args.index, args.out, factory)
            report[str(day)] = places.count()
    elif args.job == "text_tables":
        folders = {name: f"{args.tables.rstrip('/')}/{name}" for name in text_tables.TEXT_TABLES}
        report |= {"lines": text_tables.land_text_files(spark, folders, args.out).count()}
    elif args.job == "trip_documents":
        docs = trips.trip_serving_documents(spark, args.tables, args.out)
        docs.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/documents")
    elif args.job == "override_table":
        report |= {"overrides": trips.build_override_table(spark, args.tables, args.out).count()}
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
