"""Daily POI catalogs maintained from the suggestion log read as a stream.

Each arriving log row is walked as in the batch job; kept places are keyed
and deduplicated per (run_date, key) by streaming deduplication, whose state
remembers every key already emitted for a day.  Output goes to a Parquet
file sink, which commits each micro-batch exactly once through its own
metadata log, so a restart neither loses rows nor emits a key twice for a
day.  The value kept for a key is the first one that arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import catalog as cat
from placeflow.sources.tables import partition_date
from placeflow.streaming.common import MAX_FILES, read_table_stream, run_folder, run_until_caught_up


def catalog_entries_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    log = read_table_stream(spark, root, "suggest_log", max_files).withColumn("run_date", partition_date())
    walked = cat.walk_payloads(cat.extract_log_payload(log))
    return cat.key_catalog_entries(cat.explode_suggestions(walked))


def poi_catalog_stream(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES,
    timeout_s: float | None = None,
) -> DataFrame:
    """Bring the streaming daily catalogs up to date; return (run_date, key, value)."""
    folder = (folder or run_folder(spark, "poi_catalog_stream", root)).rstrip("/")
    firsts = (
        catalog_entries_stream(spark, root, max_files_per_trigger)
        .select("run_date", "key", "value")
        .dropDuplicates(["run_date", "key"])
    )
    run_until_caught_up(
        spark,
        firsts.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/catalog"),
        f"{folder}/checkpoint",
        timeout_s,
    )
    return spark.read.parquet(f"{folder}/catalog").select("run_date", "key", "value")
