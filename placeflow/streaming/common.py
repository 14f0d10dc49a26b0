"""Stream sources and run folders shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placeflow.plans.common import default_output_root, local_path
from placeflow.sources.tables import catalog_table, read_table, table_path


MAX_FILES = 1_000  # files in a micro-batch, so that a first load runs in steps that can be resumed


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with the table's own schema.

    A table stored as a folder streams its files as they arrive; a table
    stored as a single file is picked out of ``root`` by name.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table := catalog_table(root, name):
        return reader.table(table)
    path = table_path(root, name)
    reader = reader.schema(read_table(spark, root, name).schema)
    if "://" not in path and not os.path.isdir(local_path(path)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_folder(spark: SparkSession, job: str, root: str) -> str:
    """The job's state and output folder for one input folder; stable across restarts."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{default_output_root(spark, job)}/{tag}"


# State lives on the executors' disks, so that it may outgrow their memory, and each batch saves only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session chooses a state store itself.

    A stream that goes on from a checkpoint keeps the store it began with.
    """
    chosen = {} if next(iter(STATE_SETTINGS)) in spark.conf.getAll else STATE_SETTINGS
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def run_until_caught_up(
    spark: SparkSession, query_builder: DataStreamWriter, checkpoint: str, timeout_s: float | None = None
) -> None:
    """Start a stream that processes all input available now, then wait for it to finish."""
    with state_on_disk(spark):
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"stream with checkpoint {checkpoint} did not catch up in time")
    exc = q.exception()
    if exc is not None:
        raise exc
