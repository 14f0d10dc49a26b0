"""Short codes for vectors: product quantization fitted by Lloyd's rounds over cover trees.

Vectors are put on an integer grid and cut into equal parts; each part position
has a codebook, and a vector's code names the nearest entry for each part.

Tasks build a cover tree over each part of a block of vectors, once.  A round
then walks down from the roots: where the nearest entry leads the second
nearest by more than the width of a subtree, the triangle inequality gives the
whole subtree to that entry, and cumulative sums give its total without looking
at its vectors.  Only subtrees between entries descend, in the end to exact
comparisons.  What leaves a task is one sum per codebook entry.

All arithmetic is on whole numbers below 2**53, so the result doesn't depend on
how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import read_table, small, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
GRID = 1024  # grid steps in a unit
BLOCK_VALUES = 1 << 18  # vector components in a block of trees
LEAF = 8  # rows that aren't split further
NET = 256  # candidates for centres that are looked at together

USABLE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    return np.square(a).sum(1)[:, None] - 2 * (a @ b.T) + np.square(b).sum(1)


class CoverTree:
    """A cover tree over points, which it keeps in an order where each subtree is one run.

    A node's centre is the first point of its run and ``radius`` reaches its
    farthest one.  The centres of a node's children are at least half its
    radius apart, and every point lies within that distance of its child's.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        far = np.sqrt(squared_distances(points, points[:1])[:, 0])
        start, end, radius, child, children = [0], [len(points)], [far.max()], [0], [0]
        split = [0]
        while split:
            node = split.pop()
            if end[node] - start[node] <= LEAF or radius[node] == 0:
                continue
            run = slice(start[node], end[node])
            rows = self.order[run]
            centre, far = _net(points[rows], radius[node] / 2)
            sort = np.lexsort((far, centre))
            self.order[run] = rows[sort]
            first = np.flatnonzero(np.diff(centre[sort], prepend=-1))
            child[node], children[node] = len(start), len(first)
            split += range(len(start), len(start) + len(first))
            start += (first + run.start).tolist()
            end += (np.append(first[1:], len(rows)) + run.start).tolist()
            radius += np.maximum.reduceat(far[sort], first).tolist()
            child += [0] * len(first)
            children += [0] * len(first)
        self.points = points[self.order]
        self.start, self.end, self.child, self.children = map(np.array, (start, end, child, children))
        self.radius = np.array(radius)

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points (start, end) and the book entry nearest to all of a run; of equal ones the first."""
        entries, index = np.unique(book, axis=0, return_index=True)
        by_index = np.argsort(index)
        entries, index = entries[by_index], index[by_index]
        found, nodes = [], np.array([0])
        while len(nodes):
            distance = np.sqrt(squared_distances(self.points[self.start[nodes]], entries))
            best = distance.argmin(1)
            lead = np.full(len(nodes), np.inf)
            if len(entries) > 1:
                two = np.partition(distance, 1, axis=1)
                lead = two[:, 1] - two[:, 0]
            sure = (self.radius[nodes] == 0) | (lead > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6)
            found.append((self.start[nodes[sure]], self.end[nodes[sure]], index[best[sure]]))
            nodes = nodes[~sure]
            leaves = nodes[self.children[nodes] == 0]
            rows = _runs(self.start[leaves], self.end[leaves] - self.start[leaves])
            found.append((rows, rows + 1, index[squared_distances(self.points[rows], entries).argmin(1)]))
            nodes = _runs(self.child[nodes], self.children[nodes])
        return tuple(np.concatenate(x) for x in zip(*found))


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all runs, end to end."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _net(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres at least ``reach`` apart that cover all points: each one's centre and its distance."""
    centre, far = np.zeros(len(points), np.int64), np.zeros(len(points))
    left = np.arange(len(points))
    while len(left):
        some = left[:NET]
        near = squared_distances(points[some], points[some]) <= reach * reach
        chosen, free = [], np.ones(len(some), bool)
        for i in range(len(some)):
            if free[i]:
                chosen.append(some[i])
                free &= ~near[i]
        distance = squared_distances(points[left], points[chosen])
        best = distance.argmin(1)
        distance = distance[np.arange(len(left)), best]
        inside = distance <= reach * reach
        centre[left[inside]] = np.array(chosen)[best[inside]]
        far[left[inside]] = np.sqrt(distance[inside])
        left = left[~inside]
    return centre, far


def on_grid(vectors: list, width: int, grid: int = GRID) -> np.ndarray:
    """Vectors as whole grid steps, rounded down; shorter ones end in zeros.

    Steps are kept below a bound at which squared distances stay exact (about
    11,000 units for 64 components in 4 parts).
    """
    steps = np.zeros((len(vectors), width))
    for row, v in zip(steps, vectors):
        row[: len(v)] = v
    bound = math.isqrt((1 << 51) // max(width // PARTS, 1))
    return np.clip(np.floor(steps * grid), -bound, bound)


def _cut(steps: np.ndarray) -> np.ndarray:
    """(part, row, component)"""
    return steps.reshape(len(steps), PARTS, steps.shape[1] // PARTS).transpose(1, 0, 2)


def _blocks(width: int):
    rows_at_once = max(1, BLOCK_VALUES // width)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                rows = batch.slice(at, rows_at_once)
                trees = [CoverTree(part) for part in _cut(on_grid(rows["embedding"].to_pylist(), width))]
                columns = [pa.ListArray.from_arrays([0, len(rows)], rows[c]) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([pickle.dumps(trees)], pa.binary())], names=["vec_id", "label", "trees"]
                )

    return build


def _sums(books: np.ndarray):
    """Per part and entry that is used: how many parts are nearest to it, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    start, end, entry = tree.nearest(books[part])
                    ones = np.ones((len(tree.points), 1), np.int64)
                    upto = np.cumsum(np.hstack([ones, tree.points.astype(np.int64)]), axis=0)
                    upto = np.vstack([np.zeros_like(upto[:1]), upto])
                    np.add.at(total[part], entry, upto[end] - upto[start])
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"],
        )

    return add


def _codes(books: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["trees"]):
                codes, error = [], 0
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    start, end, entry = tree.nearest(books[part])
                    nearest = np.empty((len(tree.points), 2), np.int64)
                    rows = tree.order[_runs(start, end - start)]
                    nearest[rows, 0] = np.repeat(entry, end - start)
                    nearest[tree.order, 1] = np.square(tree.points - books[part][nearest[tree.order, 0]]).sum(1)
                    codes.append(nearest[:, 0])
                    error = error + nearest[:, 1]
                text = ["".join(f"{e:02x}" for e in row) for row in zip(*(c.tolist() for c in codes))]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"][i].values, batch["label"][i].values, pa.array(text, pa.string()), pa.array(error)],
                    names=["vec_id", "label", "code", "error"],
                )

    return code


def vector_codes(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` per vector, and the codebooks by part, entry and component.

    ``vectors`` has vec_id, embedding and label; its other columns are ignored.
    A code holds two hex digits per part, and ``error`` is the squared distance
    in grid steps to the entries it names.  Codebooks start as the vectors with
    the lowest vec_ids and move ``rounds`` times to the mean, rounded down, of
    what is nearest to them; an entry that nothing is nearest to stays.

    Rows whose vector is null or holds a null or non-finite component have no
    code and are left out.  Repeated rows count and return as often as they
    occur; null labels and ids are kept.  An empty table gives no rows and empty
    codebooks.  Vectors shorter than the longest count as ended by zeros, and so
    does a length that can't be cut evenly.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    usable = vectors.select("vec_id", "label", "embedding").where(USABLE)
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // PARTS), 1) * PARTS
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries)
    books = _cut(on_grid([r[0] for r in first.collect()], width))
    blocks = stored(
        usable.mapInArrow(
            _blocks(width), f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary"
        ),
        "vector-trees",
    )
    for _ in range(rounds if books.size else 0):
        sums = (
            blocks.select("trees")
            .mapInArrow(_sums(books), "part bigint, entry bigint, sums array<bigint>")
            .select("part", "entry", F.posexplode("sums").alias("pos", "value"))
            .groupBy("part", "entry", "pos")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
        )
        total = {(r.part, r.entry, r.pos): int(r.value) for r in sums.collect()}  # one number per component of a book
        books = books.copy()
        for (part, entry, pos), value in total.items():
            if pos:
                books[part, entry, pos - 1] = value // total[part, entry, 0]
    coded = blocks.mapInArrow(
        _codes(books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    )
    return coded, books.astype(np.int64)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a digest of the codebooks."""
    coded, books = vector_codes(read_table(spark, folder, "embeddings"))
    coded = stored(coded, "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(small(stored(per_label, "label-errors")), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
