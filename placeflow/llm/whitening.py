"""Whitening of embeddings: projections on their main directions, each scaled to variance one.

Equal vectors are grouped first.  Sums and the covariance come from the
distinct vectors, weighted by how often each occurs (or by one), and every
distinct vector is whitened once; a join gives the result back to its rows.

Vectors are on an integer grid, so their number and sums are exact, and they
are centred before they are multiplied: a mean far from zero costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import read_table, stored
from placeflow.llm.vector_codes import USABLE

GRID = 1024  # grid steps in a unit
SHIFT = 100_000  # added to every step, which keeps them positive
COMPONENTS = 8
FARTHEST = float(1 << 31)  # steps beyond count as this many
ROWS = 4096  # vectors multiplied at once


def on_grid(vector: Column, width: int) -> Column:
    """The vector as whole grid steps, rounded down; a shorter one ends in zeros."""
    filled = F.concat(vector.cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    return F.transform(filled, lambda c: F.floor(F.least(F.greatest(c * GRID, F.lit(-FARTHEST)), F.lit(FARTHEST))) + SHIFT)


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, rows[column].flatten().to_numpy().reshape(len(rows), -1)


def _total(rows: DataFrame, column: str, partial: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a small table that ``partial`` makes of vectors and their weights."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch, vectors in _slices(batches, column):
            some = partial(vectors, batch["weight"].to_numpy())
            total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["i", "values"])

    exact = "decimal(38,0)" if kind == "bigint" else "double"
    found = (
        rows.select(column, "weight")
        .mapInArrow(add, f"i bigint, values array<{kind}>")
        .select("i", F.posexplode("values").alias("j", "value"))
        .groupBy("i", "j")
        .agg(F.sum(F.col("value").cast(exact)).alias("value"))
        .collect()
    )
    total = np.zeros((1 + max(r.i for r in found), 1 + max(r.j for r in found)), np.int64 if kind == "bigint" else float)
    for r in found:
        total[r.i, r.j] = r.value
    return total


def covariance(rows: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance, with divisor ``n``, of vectors that ``centred`` shifts to a mean of zero."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        x = centred(vectors)
        return (x * weights[:, None]).T @ x

    return _total(rows, column, products, "double") / n


def _whitened(n: int, sums: np.ndarray, axes: np.ndarray):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _slices(batches, "x"):
            apart = n * x - sums
            far = np.square(apart.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    batch["weight"],
                    pa.array(np.square(apart).sum(1), mask=~far),
                    pa.array((apart / n @ axes).tolist(), pa.list_(pa.float64())),
                ],
                names=["key", "weight", "deviation", "whitened"],
            )

    return whiten


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding) and component: its whitened value.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.  Components are numbered from 1 by falling variance.
    ``n`` is the number of vectors fitted, ``deviation`` the squared distance of
    n times the row's grid vector to the sum of all, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the
    whitened values' covariance is from the identity at most.  With
    ``by_copies`` false, equal vectors count once in the fit.

    Rows whose vector is null or holds a null or non-finite component are left
    out; repeated rows and null ids stay.  An empty table gives no rows.  Vectors
    shorter than the longest count as ended by zeros.  A component without
    variance has null ``whitened`` values (and no part in ``identity_error``),
    and a ``deviation`` too large for 64 bits is null.
    """
    usable = vectors.select("vec_id", "embedding").where(USABLE)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not width:
        columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {columns}")
    rows = usable.select("vec_id", on_grid(F.col("embedding"), width).alias("x"))
    key = F.md5(F.array_join(F.col("x").cast("array<string>"), ",").cast("binary"))
    weight = F.count("*") if by_copies else F.lit(1).cast("bigint")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")

    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _total(distinct, "x", lambda x, w: (x * w[:, None]).sum(0)[None], "bigint")[0]
    spread = covariance(distinct, "x", lambda x: (n * x - sums) / n, n)
    values, axes = np.linalg.eigh(spread)
    values, axes = np.maximum(values[::-1][:components], 0), axes[:, ::-1][:, :components]
    varied = values > width * 1e-15 * values[0]
    axes = axes[:, varied] / np.sqrt(values[varied])

    once = stored(
        distinct.select("x", "weight", key.alias("key")).mapInArrow(
            _whitened(n, sums, axes), "key string, weight bigint, deviation bigint, whitened array<double>"
        ),
        "whitened-vectors",
    )
    error = None
    if varied.any():
        mean = _total(once, "whitened", lambda y, w: (y * w[:, None]).sum(0)[None], "double")[0] / n
        of_whitened = covariance(once, "whitened", lambda y: y - mean, n)
        error = float(np.abs(of_whitened - np.eye(len(mean))).max())
    share = [float(v / np.trace(spread)) if varied.any() else None for v in values]
    numbers = F.explode(F.sequence(F.lit(1), F.lit(len(values))))
    return (
        rows.select("vec_id", key.alias("key"))
        .join(once, "key")
        .select("vec_id", numbers.alias("component"), "deviation", "whitened")
        .select(
            "vec_id",
            "component",
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            F.get("whitened", F.col("component") - 1).alias("whitened"),
            F.get(F.lit(share).cast("array<double>"), F.col("component") - 1).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened values for the main components."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
