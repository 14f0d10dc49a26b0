"""The daily point-of-interest catalog and its loads into the serving store.

The daily job reads one day of the suggestion log, walks each payload,
keys each kept place ``POI_<area>_<displayname>``, keeps one JSON record per
key and writes ``poilist.<yyyyMMdd>`` as ``key<TAB>json`` lines.  A separate
load publishes those lines to the key-value store with a 90-day expiry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators import catalog as cat
from placeflow.operators.kv_lines import read_kv_lines
from placeflow.operators.keyed import last_per_key
from placeflow.plans.common import (
    default_output_root,
    fresh_folder,
    resolve_range,
    resolve_run_date,
)
from placeflow.sinks import kv_store
from placeflow.sinks.snapshot import finished_folders, read_lines, write_lines, write_table, written
from placeflow.sources.tables import day_text, days_between, read_days

LOG_TABLE = "suggest_log"


def payloads(spark: SparkSession, root: str, days: list[dt.date] | None) -> DataFrame:
    return cat.extract_log_payload(read_days(spark, root, LOG_TABLE, days))


def walked(spark: SparkSession, root: str, days: list[dt.date] | None) -> DataFrame:
    return cat.walk_payloads(payloads(spark, root, days))


def entries(spark: SparkSession, root: str, days: list[dt.date] | None) -> DataFrame:
    """Kept elements with their keys, values and ``run_date``."""
    return cat.key_catalog_entries(cat.explode_suggestions(walked(spark, root, days)))


# ------------------------------------------------------------- report queries


def extract_log_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's raw payload text with the day it is filed under."""
    return payloads(spark, root, None)


def explode_suggestions(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One row per walked element of the day's payloads, marked keep or skip."""
    day = resolve_run_date(spark, run_date)
    return cat.explode_suggestions(walked(spark, root, [day])).select("log_id", "pos", "status", "element")


def filter_single_line_pois(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's walked elements that are kept: single-line name and addresses, with an area."""
    day = resolve_run_date(spark, run_date)
    rows = cat.explode_suggestions(walked(spark, root, [day]))
    return rows.where(F.col("status") == "keep").select("log_id", "pos", "element")


def key_catalog_entries(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's kept elements with catalog key and whole JSON record."""
    day = resolve_run_date(spark, run_date)
    return entries(spark, root, [day]).select(*cat.ENTRY_COLUMNS)


def dedup_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One record per key over the whole log, with the number of days the key occurs on.

    Entries collapse per (key, day) first, map-side, then per key.
    """
    per_day = cat.catalog_per_key(entries(spark, root, None).withColumnRenamed("run_date", "_day"), by=["_day"])
    return per_day.groupBy("key").agg(
        F.min(F.struct("_day", "value")).getField("value").alias("value"),
        F.count(F.lit(1)).alias("days"),
    )


def daily_poi_catalog(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's catalog: one JSON record per key."""
    day = resolve_run_date(spark, run_date)
    return cat.catalog_per_key(entries(spark, root, [day])).select("key", "value")


def export_catalog_lines(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's catalog as ``key<TAB>json`` lines for the loader."""
    return catalog_lines(daily_poi_catalog(spark, root, run_date))


def catalog_lines(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("line"))


def suggestion_rejects(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's log rows with a missing, malformed or cut-short payload, with the reason."""
    day = resolve_run_date(spark, run_date)
    return cat.suggestion_rejects(walked(spark, root, [day]))


def suggestion_payload_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per day: payloads missing or malformed, and elements kept, skipped or lost."""
    return cat.payload_quality(walked(spark, root, None)).select(
        "run_date", "log_rows", "no_payload", "bad_payload", "elements", "kept", "skipped", "lost"
    )


def catalog_key_conflicts(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's keys suggested with two or more different JSON records."""
    day = resolve_run_date(spark, run_date)
    return cat.key_conflicts(entries(spark, root, [day])).select("key", "elements", "distinct_values")


# ------------------------------------------------------------- writing jobs


def catalog_folder(out_root: str, day: dt.date) -> str:
    return f"{out_root.rstrip('/')}/poilist.{day_text(day)}"


def run_daily_poi_catalog(spark: SparkSession, root: str, out_root: str, days: list[dt.date]) -> DataFrame:
    """Build and write ``poilist.<day>`` for each day; return the catalog rows with ``run_date``.

    All days are computed in one pass and written once to the shared folder;
    each day's folder is then made from its own partition of that result, so
    a rerun of one day replaces only that day's folder.
    """
    by_day = cat.catalog_per_key(entries(spark, root, days), by=["run_date"])
    by_day = written(by_day, fresh_folder(spark, "catalog_days"), "run_date")
    for day in days:
        write_lines(catalog_lines(by_day.where(F.col("run_date") == F.lit(day))), catalog_folder(out_root, day))
    return by_day


def write_daily_poi_catalog(spark: SparkSession, root: str, run_date=None, out_root: str | None = None) -> DataFrame:
    """The daily job: write the day's ``poilist`` lines and return the catalog rows."""
    out_root = out_root or default_output_root(spark, "poi_catalog")
    return run_daily_poi_catalog(spark, root, out_root, [resolve_run_date(spark, run_date)]).select("key", "value")


def write_daily_snapshot(spark: SparkSession, root: str, run_date=None, out_root: str | None = None) -> DataFrame:
    """Replace the day's ``poilist`` folder with its catalog lines; return the lines read back."""
    day = resolve_run_date(spark, run_date)
    out_root = out_root or default_output_root(spark, "poi_catalog")
    write_lines(export_catalog_lines(spark, root, day), catalog_folder(out_root, day))
    return read_lines(spark, catalog_folder(out_root, day))


def poi_catalog_backfill(
    spark: SparkSession, root: str, start_date=None, end_date=None, out_root: str | None = None
) -> DataFrame:
    """The daily catalog of every day of a range, each written to its own folder.

    Returns the rows the folders were written from (the line files cannot be
    split back exactly when a key holds a tab).
    """
    start, end = resolve_range(spark, start_date, end_date)
    days = days_between(start, end)
    out_root = out_root or default_output_root(spark, "poi_catalog")
    return run_daily_poi_catalog(spark, root, out_root, days).select("run_date", "key", "value")


def latest_loads(spark: SparkSession, root: str, days: list[dt.date], ttl_days: int = 90) -> DataFrame:
    """What the store holds of the catalogs of ``days`` after loading them in date order.

    Later loads overwrite, so a key keeps the value of its latest load.
    """
    by_day = cat.catalog_per_key(entries(spark, root, days), by=["run_date"])
    return by_day.groupBy("key").agg(F.max(F.struct("run_date", "value")).alias("_l")).select(
        "key",
        F.col("_l.value").alias("value"),
        F.col("_l.run_date").alias("last_load_date"),
        F.date_add(F.col("_l.run_date"), ttl_days).alias("expires_on"),
    )


def merge_loads(store_table: DataFrame, loads: DataFrame) -> DataFrame:
    """Upsert ``loads`` into the store table: a key's latest load date wins, and a repeated load its earlier run."""
    both = store_table.withColumn("_new", F.lit(0)).unionByName(loads.withColumn("_new", F.lit(1)))
    latest = F.max(F.struct("last_load_date", "_new", "value", "expires_on"))
    return both.groupBy("key").agg(latest.alias("_l")).select(
        "key", *[F.col(f"_l.{c}").alias(c) for c in ("value", "last_load_date", "expires_on")]
    )


def run_catalog_store_merge(
    spark: SparkSession, root: str, store_root: str, days: list[dt.date], ttl_days: int = 90
) -> DataFrame:
    """Upsert the catalogs of ``days`` into the merged store table under ``store_root``.

    Each run reads the newest finished version of the table and writes the
    next one (``version=<number>``), whatever the number of days.  Running
    days again, also after later ones, gives the same table.
    """
    store_root = store_root.rstrip("/")
    versions = finished_folders(spark, f"{store_root}/version=*")
    merged = latest_loads(spark, root, days, ttl_days)
    number = 1
    if versions:
        merged = merge_loads(spark.read.parquet(versions[-1]), merged)
        number += int(versions[-1].rpartition("=")[2])
    folder = f"{store_root}/version={number:08d}"
    write_table(merged, folder)
    return spark.read.parquet(folder)


def catalog_store_merge(
    spark: SparkSession, root: str, start_date=None, end_date=None, ttl_days: int = 90, store_root: str | None = None
) -> DataFrame:
    """The store table after loading each day's catalog of a range; a new table unless ``store_root`` names one."""
    days = days_between(*resolve_range(spark, start_date, end_date))
    return run_catalog_store_merge(spark, root, store_root or fresh_folder(spark, "catalog_store"), days, ttl_days)


def daily_catalog_to_store(
    spark: SparkSession,
    root: str,
    run_date=None,
    out_root: str | None = None,
    client_factory=None,
    ttl_seconds: int = kv_store.NINETY_DAYS,
    batch_size: int = kv_store.DEFAULT_BATCH,
) -> DataFrame:
    """Build the day's catalog, write its line file, load the lines into the store.

    Returns the store state of the loaded keys, as the load's log records it.
    """
    day = resolve_run_date(spark, run_date)
    out_root = out_root or default_output_root(spark, "poi_catalog")
    folder = catalog_folder(out_root, day)
    write_lines(export_catalog_lines(spark, root, day), folder)
    lines = read_lines(spark, folder).withColumn("line_id", F.monotonically_increasing_id())
    kv = last_per_key(read_kv_lines(lines), ["key"], "line_id")
    log = fresh_folder(spark, "store_log")
    kv_store.publish(kv, log, client_factory, ttl_seconds, batch_size)
    return kv_store.store_state(spark, log)
