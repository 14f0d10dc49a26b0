"""Publishing key-value entries to a serving store with an expiry.

Tasks send their entries in batches of at most ``batch_size``, value and expiry
in the same command, so no key is ever left without an expiry.  Entries are
unique by key, so a retried task writes the same values again and leaves the
same store state.  Concurrency against the store is capped by the number of
partitions.

What a task has sent is also the output of a normal Spark write: every load
keeps a log of its writes as Parquet files under ``<log>/load=<number>``.
Spark commits the files of one attempt per task, on any file system it can
write to, so the log has each write once.  Loads are ordered by their number,
never by a clock.  The log serves audits and dry runs, and it lets a stopped
load continue: the load goes in steps, and steps with a finished log are not
sent again.

Clients are made by a picklable factory called on the executor, such as
:class:`RedisClientFactory`.  Without a factory nothing is sent, and the log
shows what would have been.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.plans.common import local_path, shared_folder
from placeflow.shipping import ship_package
from placeflow.sinks.snapshot import finished_folders

NINETY_DAYS = 90 * 24 * 3600
THIRTY_DAYS = 30 * 24 * 3600
DEFAULT_BATCH = 180
STEP_ROWS = 50_000_000  # entries of a resumable load that are sent before the next point to continue from

WRITES = "key string, value string, ttl_seconds bigint, batch bigint"
LOG_COLUMNS = f"{WRITES}, load bigint, content string, step bigint"


class StoreClient(Protocol):
    def put_batch(self, entries: list[tuple[str, str]], ttl_seconds: int, batch_id: int) -> None:
        """Set every (key, value) with the expiry, value and expiry in one command each."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class RedisClientFactory:
    """Clients for a Redis server; ``SET key value EX ttl`` pipelined per batch."""

    host: str
    port: int = 6379
    db: int = 0

    def __call__(self) -> StoreClient:
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is not installed on this executor") from exc
        return _RedisClient(redis.Redis(host=self.host, port=self.port, db=self.db))


class _RedisClient:
    def __init__(self, conn):
        self._conn = conn

    def put_batch(self, entries, ttl_seconds, batch_id):
        pipe = self._conn.pipeline(transaction=False)
        for key, value in entries:
            pipe.set(key, value, ex=ttl_seconds)
        pipe.execute()

    def close(self):
        self._conn.close()


def _batches(arriving: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of exactly ``size`` rows, the last one shorter."""
    waiting: list[pa.RecordBatch] = []
    missing = size
    for batch in arriving:
        while len(batch):
            waiting.append(batch.slice(0, missing))
            batch = batch.slice(len(waiting[-1]))
            missing -= len(waiting[-1])
            if not missing:
                yield pa.Table.from_batches(waiting)
                waiting, missing = [], size
    if waiting:
        yield pa.Table.from_batches(waiting)


def _sender(client_factory: Callable[[], StoreClient] | None, ttl_seconds: int, batch_size: int):
    def send(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        client = client_factory() if client_factory else None
        try:
            for number, rows in enumerate(_batches(arriving, batch_size), first):
                if client:
                    client.put_batch(list(zip(*(rows[c].to_pylist() for c in ("key", "value")))), ttl_seconds, number)
                for name, value in (("ttl_seconds", ttl_seconds), ("batch", number)):
                    rows = rows.append_column(name, pa.array([value] * len(rows), pa.int64()))
                yield from rows.to_batches()
        finally:
            if client:
                client.close()

    return send


def next_load(spark: SparkSession, log: str) -> int:
    """One more than the number of the last load in the log, finished or not."""
    return 1 + max((_part(f, "load") for f in finished_folders(spark, f"{log}/load=*/*/step=*")), default=0)


def _part(folder: str, name: str) -> int:
    return int(folder.partition(f"/{name}=")[2].partition("/")[0])


def publish(
    entries: DataFrame,
    log: str,
    client_factory: Callable[[], StoreClient] | None = None,
    ttl_seconds: int = NINETY_DAYS,
    batch_size: int = DEFAULT_BATCH,
    partitions: int | None = None,
    load: int | None = None,
) -> None:
    """Upsert ``entries`` (columns key, value; one row per key) into the store.

    ``partitions`` caps the number of concurrent writers.  A ``load`` number
    that was used before replaces that load's log; the default is the next one.
    """
    spark, log = entries.sparkSession, log.rstrip("/")
    load = next_load(spark, log) if load is None else load
    _send(entries, f"{log}/load={load}/content=all/step=0", client_factory, ttl_seconds, batch_size, partitions)


def _send(entries, folder, client_factory, ttl_seconds, batch_size, partitions) -> None:
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ship_package(entries.sparkSession, local_path(shared_folder(entries.sparkSession)) + "/pyfiles")
    rows = entries.select(F.col("key").cast("string"), F.col("value").cast("string"))
    rows = rows if partitions is None else rows.repartition(partitions, "key")
    rows.mapInArrow(_sender(client_factory, ttl_seconds, batch_size), WRITES).write.mode("overwrite").parquet(folder)


def publish_in_steps(
    entries: DataFrame,
    log: str,
    client_factory: Callable[[], StoreClient] | None = None,
    ttl_seconds: int = NINETY_DAYS,
    batch_size: int = DEFAULT_BATCH,
    step_rows: int = STEP_ROWS,
) -> None:
    """As :func:`publish`, in steps of about ``step_rows`` entries; run again after a stop, it goes on.

    A load is recognised by its entries and expiry: if the last load of the log
    is the same one, steps that finished are skipped.  ``entries`` should be
    stored, since every step reads them.
    """
    spark, log = entries.sparkSession, log.rstrip("/")
    rows, digest = entries.agg(F.count("*"), F.sum(F.xxhash64("key", "value").cast("decimal(38,0)"))).first()
    steps = max(1, math.ceil(rows / step_rows))
    content = f"{rows}.{digest or 0}.{ttl_seconds}.{steps}"
    done = finished_folders(spark, f"{log}/load=*/*/step=*")
    load = max((_part(f, "load") for f in done), default=1)
    if not any(f"/load={load}/content={content}/" in f for f in done):
        load = next_load(spark, log)
    for step in range(steps):
        folder = f"{log}/load={load}/content={content}/step={step}"
        if not any(f.endswith(folder.partition("/load=")[2]) for f in done):
            some = entries.where(F.pmod(F.xxhash64("key"), F.lit(steps)) == step)
            _send(some, folder, client_factory, ttl_seconds, batch_size, None)


def read_write_log(spark: SparkSession, log: str) -> DataFrame:
    """Every recorded write of the finished loads and steps in the log, with its ``load`` number."""
    log = log.rstrip("/")
    folders = finished_folders(spark, f"{log}/load=*/*/step=*")
    if not folders:
        return spark.createDataFrame([], LOG_COLUMNS)
    return spark.read.schema(LOG_COLUMNS).option("basePath", log).parquet(*folders)


def store_state(spark: SparkSession, log: str) -> DataFrame:
    """What the store holds per key after the recorded writes: that of the latest load."""
    latest = F.max(F.struct("load", "value", "ttl_seconds"))
    return read_write_log(spark, log).groupBy("key").agg(latest.alias("_w")).select(
        "key", F.col("_w.value").alias("value"), F.col("_w.ttl_seconds").alias("ttl_seconds")
    )
