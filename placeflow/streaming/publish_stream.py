"""Keep the key-value store current from catalog lines arriving as a stream.

Lines are parsed as the batch loader parses them.  A streaming aggregation
keeps, per key, the value of the highest line_id seen so far; each
micro-batch emits the keys whose winning line changed (update mode) and
upserts them, value and expiry together.  A line older than one already
applied never wins, and a replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators.kv_lines import read_kv_lines
from placeflow.sinks import kv_store
from placeflow.streaming.common import MAX_FILES, read_table_stream, run_folder, run_until_caught_up


def catalog_publish_stream(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    client_factory=None,
    ttl_seconds: int = kv_store.NINETY_DAYS,
    batch_size: int = kv_store.DEFAULT_BATCH,
    max_files_per_trigger: int | None = MAX_FILES,
    timeout_s: float | None = None,
) -> DataFrame:
    """Apply every available catalog line to the store; return the store state of the keys seen.

    Each micro-batch is one load of the log under the run folder, numbered as
    the batch, so a replayed batch replaces its own record.
    """
    folder = (folder or run_folder(spark, "catalog_publish_stream", root)).rstrip("/")

    lines = read_table_stream(spark, root, "catalog_lines", max_files_per_trigger)
    latest = (
        read_kv_lines(lines)
        .groupBy("key")
        .agg(F.max(F.struct("line_id", "value")).alias("_l"))
        .select("key", F.col("_l.value").alias("value"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kv_store.publish(batch, f"{folder}/store", client_factory, ttl_seconds, batch_size, load=batch_id)

    run_until_caught_up(
        spark,
        latest.writeStream.outputMode("update").foreachBatch(upsert),
        f"{folder}/checkpoint",
        timeout_s,
    )
    return kv_store.store_state(spark, f"{folder}/store")

