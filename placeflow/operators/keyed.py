"""Per-key selection: first, last, or all records of each key in input order.

Order is a column of the input (a line or log position); results never
depend on how rows arrive at a task.  First and last are plain aggregations
of a struct led by the order column, combined map-side before the shuffle,
so a key holding a third of all rows still moves one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the record with the lowest ``order`` value."""
    rest = [c for c in df.columns if c not in keys and c != order]
    pick = F.min(F.struct(order, *rest)).alias("_r")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [*rest, order]])


def last_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the record with the highest ``order`` value."""
    rest = [c for c in df.columns if c not in keys and c != order]
    pick = F.max(F.struct(order, *rest)).alias("_r")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [*rest, order]])


def collect_per_key_pieces(df: DataFrame, keys: list[str], order: str, range_bits: int = 20) -> DataFrame:
    """Per key and range of ``order`` values (``order >> range_bits``): the sorted values in it.

    With unique order values every row holds at most 2^range_bits of them,
    so a key holding a large share of all records is spread over many
    bounded rows and tasks.  Concatenating a key's pieces by ``piece``
    gives all its values in order.
    """
    piece = F.shiftright(F.col(order), range_bits)
    return (
        df.groupBy(*keys, piece.alias("piece"))
        .agg(F.array_sort(F.collect_list(order)).alias("ids"))
        .select(*keys, "piece", F.size("ids").cast("bigint").alias("n"), "ids")
    )


def collect_per_key(df: DataFrame, keys: list[str], order: str, range_bits: int = 20) -> DataFrame:
    """Per key: how many records it has and the ``order`` values of all of them, ascending.

    Built from :func:`collect_per_key_pieces`: the pieces cover disjoint
    ranges, so the second step only orders a key's pieces and concatenates
    them.  The final list of a key lives in one row, so its size is bounded
    only by that key's record count; the pieces are the bounded form.
    """
    pieces = collect_per_key_pieces(df, keys, order, range_bits)
    merged = pieces.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("_ps"))
    ids = F.flatten(F.col("_ps.ids"))
    return merged.select(*keys, F.size(ids).cast("bigint").alias("n"), ids.alias("ids"))
