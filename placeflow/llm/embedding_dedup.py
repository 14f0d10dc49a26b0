"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection.  Vectors close to a split go to both sides, so near ones rarely
part, and several trees make up for those that do.  Vectors are compared by
exact cosine within leaves, and distributed union-find joins the links.

The medians come from at most ``FIT_VECTORS`` vectors; every vector is placed
in every tree.  Equal vectors of a label are compared once, as one vector with
a number of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import connected_components, read_table, stored

SIMILARITY = 0.98
TREES = 6
LEAF = 500  # vectors in a leaf, about, before overlap
MARGIN = 0.2  # of a typical projection's size; vectors as near as this to a split go to both sides
FIT_VECTORS = 5_000
BLOCK = 1_000  # vectors of a leaf that are compared at once with as many others


def unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not vector or None in vector:
        return None
    v = np.asarray(vector, np.float64)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v = v / largest
    return v / np.sqrt(v @ v)


class Forest:
    """Trees over unit vectors of any dimension; ``sample`` sets where they split."""

    def __init__(self, sample: list[np.ndarray], depth: int):
        self.depth = depth
        self.sample = {d: np.stack([v for v in sample if len(v) == d]) for d in {*map(len, sample)}}

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """For each row, the leaves that hold it, over all trees."""
        found: list[list[int]] = [[] for _ in vectors]
        sample = self.sample.get(vectors.shape[1], vectors[:0])
        for tree in range(TREES):
            self._split(tree, 1, vectors, np.arange(len(vectors)), sample, found)
        return found

    def _split(self, tree: int, node: int, vectors, rows, sample, found) -> None:
        if not len(rows):
            return
        if node >> self.depth:
            for r in rows:
                found[r].append(node * TREES + tree)
            return
        size = vectors.shape[1]
        direction = np.random.default_rng([tree, node, size]).standard_normal(size)
        direction /= np.sqrt(direction @ direction)
        of_sample = sample @ direction
        middle = float(np.median(of_sample)) if len(sample) else 0.0
        at, margin = vectors[rows] @ direction, MARGIN / math.sqrt(size)
        self._split(tree, 2 * node, vectors, rows[at < middle + margin], sample[of_sample < middle], found)
        self._split(tree, 2 * node + 1, vectors, rows[at >= middle - margin], sample[of_sample >= middle], found)


def _placed(forest: Forest):
    def place(arrays: pa.Array) -> pa.Array:
        vectors = [unit(a) for a in arrays.to_pylist()]
        found: list[list[int] | None] = [None] * len(vectors)
        for size in {len(v) for v in vectors if v is not None}:
            rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == size]
            for i, leaves in zip(rows, forest.leaves(np.stack([vectors[i] for i in rows]))):
                found[i] = leaves
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(place, "array<bigint>")


def _compare(similarity: float):
    """Links within a leaf: for each vector how many, and a few that connect the same ones.

    A pair that shares several leaves counts in the lowest of them only.
    """

    def links(rows: pa.Table) -> pa.Table:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        leaf, left, right = (rows[c][0].as_py() for c in ("leaf", "left", "right"))
        block = rows["block"].to_numpy()
        vectors = np.stack([unit(v) for v in rows["embedding"].to_pylist()])
        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        linked = vectors[a] @ vectors[b].T >= similarity
        lower = [[x for x in leaves if x < leaf] for leaves in rows["leaves"].to_pylist()]
        column = {x: i for i, x in enumerate({x for leaves in lower for x in leaves})}
        member = np.zeros((len(ids), len(column)), np.float32)
        for i, leaves in enumerate(lower):
            member[i, [column[x] for x in leaves]] = 1
        linked &= member[a] @ member[b].T == 0
        if left == right:
            np.fill_diagonal(linked, False)
        n = np.zeros(len(ids), np.int64)
        n[a] += linked @ copies[b]
        if left != right:
            n[b] += copies[a] @ linked
        joined = _spanning(linked, a, b, len(ids))
        some = np.flatnonzero(n)
        kind = rows.schema.field("id").type
        return pa.table(
            {
                "id": pa.array([*ids[some], *(ids[x] for x, _ in joined)], kind),
                "other": pa.array([*[None] * len(some), *(ids[y] for _, y in joined)], kind),
                "links": pa.array([*n[some], *[0] * len(joined)], pa.int64()),
            }
        )

    return links


def _spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that connect what all links connect, at most one per vector, by breadth-first search."""
    beside = [linked, linked.T]
    place = [dict(zip(a.tolist(), range(len(a)))), dict(zip(b.tolist(), range(len(b))))]
    new, joined = np.ones(n, bool), []
    for start in range(n):
        if not new[start]:
            continue
        new[start], queue = False, [start]
        while queue:
            x = queue.pop()
            for side, others in ((0, b), (1, a)):
                if (i := place[side].get(x)) is not None:
                    near = others[beside[side][i]]
                    near = near[new[near]]
                    new[near] = False
                    joined += [(x, int(y)) for y in near]
                    queue += near.tolist()
    return joined


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors are linked when their labels are equal and not null and their cosine
    is at least ``similarity``.  ``n_links`` counts the linked rows,
    ``component_id`` is the smallest vec_id that links reach, and the row that
    has it is ``kept``.  Vectors that are null, empty or zero or hold a null or
    non-finite value are linked with nothing, as are vectors of different sizes.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = vectors.where(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "vectors")
    sample = classes.select("embedding").orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).collect()
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    forest = Forest([unit(r[0]) for r in sample], max(0, math.ceil(math.log2(max(largest, 1) / LEAF))))
    placed = stored(classes.withColumn("leaves", _placed(forest)("embedding")), "placed-vectors")
    each = placed.select("*", F.size("embedding").alias("size"), F.explode("leaves").alias("leaf"))
    leaf = ["label", "size", "leaf"]
    blocks = each.groupBy(leaf).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = (
        each.join(blocks, leaf)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    )
    kind = vectors.schema["vec_id"].dataType.simpleString()
    links = stored(
        pairs.groupBy(*leaf, "left", "right").applyInArrow(
            _compare(similarity), f"id {kind}, other {kind}, links bigint"
        ),
        "vector-links",
    )
    components = connected_components(links.select("id", "other").where("other is not null"), "similar-vectors")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(components.toDF("id", "component"), "id", "left")
        .join(counts, "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        vectors.join(found, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group of near-duplicates."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
