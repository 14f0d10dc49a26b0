"""Key-value load files and their publication to the serving store.

A load file holds ``key<TAB>value`` lines in file order (``line_id``).  The
loader keeps the last value per key and upserts each key once, value and
expiry together, in batches.  Every publishing function takes an optional
client factory and a folder for the log of its writes, by default a new one
under the shared folder; the returned DataFrame is read back from that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import keyed
from placeflow.operators import kv_lines as kvl
from placeflow.plans.common import fresh_folder
from placeflow.sinks import kv_store
from placeflow.sinks.snapshot import written
from placeflow.sources.tables import read_table

LINES_TABLE = "catalog_lines"


def load_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES_TABLE).select("line_id", "line")


def read_kv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the load file: line_id, key, value for lines with exactly one tab."""
    return kvl.read_kv_lines(load_lines(spark, root))


def kv_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the load file the loader drops, with their field count."""
    return kvl.kv_line_rejects(load_lines(spark, root))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first entry per key in file order."""
    return keyed.first_per_key(read_kv_lines(spark, root), ["key"], "line_id").select("key", "value", "line_id")


def last_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The last entry per key in file order: what the loader keeps."""
    return keyed.last_per_key(read_kv_lines(spark, root), ["key"], "line_id").select("key", "value", "line_id")


def publish_kv_batched(
    spark: SparkSession,
    root: str,
    client_factory=None,
    batch_size: int = kv_store.DEFAULT_BATCH,
    log: str | None = None,
) -> DataFrame:
    """Load the file with a 90-day expiry in batches; return the writes as recorded.

    One row per recorded write: key, value, ttl_seconds, batch.
    """
    log = log or fresh_folder(spark, "store_log")
    kv_store.publish(last_per_key(spark, root), log, client_factory, kv_store.NINETY_DAYS, batch_size)
    return kv_store.read_write_log(spark, log).select("key", "value", "ttl_seconds", "batch")


def publish_kv_ttl(
    spark: SparkSession,
    root: str,
    ttl_seconds: int = kv_store.THIRTY_DAYS,
    batch_size: int = 10000,
    client_factory=None,
    log: str | None = None,
) -> DataFrame:
    """Load the file with a chosen expiry and batch size; return the recorded store state."""
    log = log or fresh_folder(spark, "store_log")
    kv_store.publish(last_per_key(spark, root), log, client_factory, ttl_seconds, batch_size)
    return kv_store.store_state(spark, log)


def publish_poi_catalog(spark: SparkSession, root: str, client_factory=None, log: str | None = None) -> DataFrame:
    """Load catalog lines: last value per key, 90-day expiry, batches of 180."""
    return publish_kv_ttl(spark, root, kv_store.NINETY_DAYS, kv_store.DEFAULT_BATCH, client_factory, log)


def resume_catalog_publish(
    spark: SparkSession,
    root: str,
    log: str | None = None,
    client_factory=None,
    step_rows: int = kv_store.STEP_ROWS,
) -> DataFrame:
    """Run (or finish) a resumable catalog load and return the recorded store state.

    Steps that finished in an earlier, stopped run of the same load are skipped.
    Writes of the step that was stopped are sent again, which is harmless
    because each sets the same value and expiry together.
    """
    log = log or fresh_folder(spark, "store_log")
    entries = written(last_per_key(spark, root), fresh_folder(spark, "store_entries"))
    kv_store.publish_in_steps(
        entries, log, client_factory, kv_store.NINETY_DAYS, kv_store.DEFAULT_BATCH, step_rows
    )
    return kv_store.store_state(spark, log)
