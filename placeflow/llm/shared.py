"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.plans.common import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on the cluster's shared storage and read back.

    Later steps read the files, so they neither recompute what led to them nor
    depend on any executor staying alive.  What was shuffled for them is removed
    at once, not at some later garbage collection.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, f"llm/{name}")
    before = spark.conf.get(REMOVE_SHUFFLED, None)
    spark.conf.set(REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLED)
        else:
            spark.conf.set(REMOVE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has."""
    taken, name = {c.lower() for c in df.columns}, f"_{name}"
    while name in taken:
        name = f"_{name}"
    return name


SLICE_BYTES = 4 << 20


def in_slices(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``function`` applied to a few megabytes of a batch at a time.

    Batches are limited by rows, not by size.  What a function needs besides its
    result then grows with the slice instead of the batch, and workers, which
    stay alive between tasks, hold less memory.
    """

    @wraps(function)
    def sliced(values: pa.Array) -> pa.Array:
        rows = max(1, len(values) * SLICE_BYTES // max(values.nbytes, 1))
        parts = [function(values.slice(at, rows)) for at in range(0, max(len(values), 1), rows)]
        pa.default_memory_pool().release_unused()
        return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)

    return sliced


BROADCAST_ROWS = 1_000_000  # narrow rows that every executor can hold


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``BROADCAST_ROWS`` rows.

    ``df`` has narrow rows and should be ``stored``, so that counting it is
    cheap.  A larger one is joined by a shuffle.  ``rows`` gives a count that is
    already known.
    """
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Distributed union-find: ``(node, component)`` for every node that has a link.

    ``links`` has two columns of one orderable type; each row joins two nodes.
    ``component`` is the smallest node that can be reached.  Rows with a null
    and links of a node to itself are ignored.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    below the smallest neighbour (alternating stars), which halves the length
    of chains.  The links shrink to one per node; a node with very many links
    is only ever joined with one row, so its rows can be split among tasks.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    edges, before = stored(edges, name), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now
        edges = stored(_small_stars(_large_stars(edges, now[0]), now[0]), name)


def _large_stars(edges: DataFrame, rows: int) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    least = small(least, 2 * rows)
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_stars(edges: DataFrame, rows: int) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(small(least, rows), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return hung.union(least).distinct()
