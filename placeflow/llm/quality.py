"""Quality classifier: Naive Bayes log-count ratios feeding a linear hinge-loss model.

A text's features are the byte trigrams it holds, hashed into ``BUCKETS``, and
for each length from 3 to ``LONGEST_ECHO`` whether one word is repeated that
many times in a row.
Each indicator is scaled by its class log-count ratio, and a linear support
vector machine is fitted to the scaled indicators by dual coordinate descent.
Its margin becomes a score between 0 and 1 by a logistic curve fitted on rows
that the machine has not seen.

The fit uses at most ``fit_rows`` labelled documents, picked by a hash of their
id; every document is scored on its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import read_table

BITS = 18
LONGEST_ECHO = 16
BUCKETS = (1 << BITS) + LONGEST_ECHO + 1
SHORT = 10.0  # length added to a text's vector, so that a few trigrams alone decide little
FIT_ROWS = 10_000  # labelled documents used to fit, at most
EPOCHS = 12
COST = 1.0  # largest weight of one document
SMOOTHING = 1.0  # added to each bucket's count
KEEP_FROM = 0.7  # score from which a document counts as good


def ngram_buckets(text: str) -> np.ndarray:
    """The distinct buckets of a text's byte trigrams (in UTF-8) and repeated words."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, np.int32)
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    trigrams = np.unique((codes * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)
    longest = max((sum(1 for _ in run) for _, run in groupby(text.split())), default=0)
    return np.append(trigrams, np.arange(3, min(longest, LONGEST_ECHO) + 1, dtype=np.int32) + (1 << BITS))


@dataclass
class QualityModel:
    """``ratios`` scale the indicators; ``weights`` hold the ratio times the fitted weight."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum()) / _length(self.ratios[buckets]) + self.bias

    def score(self, text: str) -> float:
        z = self.slope * self.margin(ngram_buckets(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on each row's buckets and whether it is good.

    Every fifth row is kept for the logistic curve.  Without rows of both
    classes there is nothing to learn, and every text gets the share of good
    rows as its score (0.5 without rows).
    """
    zero = np.zeros(BUCKETS, np.float32)
    share = (good.sum() + 1) / (len(good) + 2)
    flat = QualityModel(zero, zero, 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~held)
    if len({*good[fit]}) < 2:
        return flat
    count = [
        SMOOTHING + np.bincount(np.concatenate([rows[i] for i in fit if good[i] == c]), minlength=BUCKETS)
        for c in (False, True)
    ]
    ratios = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
    w, bias = _dual_coordinate_descent([rows[i] for i in fit], np.where(good[fit], 1.0, -1.0), ratios)
    model = QualityModel(ratios.astype(np.float32), (w * ratios).astype(np.float32), bias, 1.0, 0.0)
    unseen = np.flatnonzero(held) if len({*good[held]}) == 2 else fit
    model.slope, model.offset = _logistic(np.array([model.margin(rows[i]) for i in unseen]), good[unseen])
    return model


def _length(scaled: np.ndarray) -> float:
    return float(np.sqrt(np.square(scaled).sum() + SHORT**2))


def _dual_coordinate_descent(rows: list[np.ndarray], sign: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    values = []
    for r in rows:
        values.append(ratios[r] / _length(ratios[r]))
    w, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], values[i], sign[i]
            gradient = y * (w[r] @ x + bias) - 1
            new = min(max(dual[i] - gradient / (x @ x + 1), 0.0), COST)
            if step := (new - dual[i]) * y:
                w[r] += step * x
                bias += step
                dual[i] = new
    return w, bias


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve, by Newton's steps on smoothed targets."""
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x = np.stack([margin, np.ones(len(margin))])
    b = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * b)
        b += np.clip(step, -2, 2)
    return max(float(b[0]), 0.0), float(b[1])


def _buckets_column(text: Column) -> Column:
    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array((ngram_buckets(t.as_py() or "").tobytes() for t in texts), pa.binary())

    return buckets(text)


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Labels with a null are ignored; of a repeated doc_id the lowest label
    counts.  At most ``fit_rows`` labels are used, whatever the size of the
    tables, so the joined side and what reaches the driver stay bounded.
    """
    some = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(some), "doc_id")
        .select("doc_id", "quality", _buckets_column(F.col("text")).alias("buckets"))
        .groupBy("doc_id", "quality")
        .agg(F.min("buckets").alias("buckets"))
        .toPandas()
        .sort_values("doc_id")
    )
    return fit_model([np.frombuffer(b, np.int32) for b in found.buckets], found.quality.to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column, 0 to 1; higher means more likely good.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py() or "") for t in texts), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a fixed quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below ``KEEP_FROM``; all columns stay."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(F.col("text"), model) >= KEEP_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; evaluation documents take no part in the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = train(docs, labels)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
