"""Vector codes and whitening against brute force in plain numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from placeflow.llm import vector_codes, whitening

COLUMNS = "vec_id bigint, embedding array<float>, label int, code string, weight string"


def made_up_vectors() -> list[tuple]:
    """Clusters, copies, ties and unusable vectors; the last two columns clash with names used inside."""
    random = np.random.default_rng(7)
    centres = random.normal(0, 1, (5, 8))
    found = [centres[i % 5] + random.normal(0, 0.2, 8) for i in range(300)]
    found += [found[0]] * 150 + [np.zeros(8)] * 3
    rows = [(i, [float(np.float32(c)) for c in v], i % 3 or None, "clash", "clash") for i, v in enumerate(found)]
    nan, infinite = float("nan"), float("inf")
    for vector in (None, [None] * 8, [nan] * 8, [1.0] * 7 + [infinite]):
        rows.append((len(rows), vector, 1, None, None))
    return rows


def steps(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    kept = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    return [r[0] for r in kept], np.floor(1024 * np.array([r[1] for r in kept])).astype(np.int64)


def test_codes_equal_plain_lloyd_rounds(spark):
    rows = made_up_vectors()
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, COLUMNS).repartition(5), entries=20)
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    ids, x = steps(rows)
    codes, errors = [], 0
    for part in range(4):
        points = x[:, part * 2 : part * 2 + 2]
        book = points[:20].copy()
        for last in [False] * 4 + [True]:
            distance = np.square(points[:, None] - book).sum(2)
            nearest = distance.argmin(1)
            for entry in set(nearest.tolist()) if not last else ():
                members = points[nearest == entry]
                book[entry] = members.sum(0) // len(members)
        codes.append(nearest)
        errors = errors + distance.min(1)
        assert (books[part] == book).all()
    want = {i: ("".join(f"{c:02x}" for c in code), e) for i, code, e in zip(ids, zip(*codes), errors.tolist())}
    assert got == want


def test_cover_tree_keeps_its_promises():
    points = np.random.default_rng(1).integers(-50, 50, (400, 3)).astype(float)
    tree = vector_codes.CoverTree(points)
    assert sorted(tree.order) == list(range(400))
    for node in range(len(tree.start)):
        run = tree.points[tree.start[node] : tree.end[node]]
        far = np.sqrt(vector_codes.squared_distances(run, run[:1])).max()
        assert far <= tree.radius[node] + 1e-9
        centres = tree.points[tree.start[tree.child[node] : tree.child[node] + tree.children[node]]]
        apart = vector_codes.squared_distances(centres, centres) + np.eye(len(centres)) * 1e9
        assert not len(centres) or np.sqrt(apart.min()) >= tree.radius[node] / 2 * (1 - 1e-9)


def test_codes_of_odd_tables(spark):
    nothing, books = vector_codes.vector_codes(spark.createDataFrame([], COLUMNS))
    assert nothing.count() == 0 and books.size == 0
    # Repeated ids, a null id and vectors of other lengths, among them one far outside.
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [1e30], None), (2, [], None), (3, [0.5] * 5, 2)]
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert books.shape == (4, 5, 2)
    assert sorted(r.error for r in coded.collect()) == [0] * 5


@pytest.mark.parametrize("by_copies", [True, False])
def test_whitening_equals_numpy(spark, by_copies):
    rows = made_up_vectors()
    got = whitening.whiten_vectors(spark.createDataFrame(rows, COLUMNS).repartition(5), 3, by_copies).toPandas()
    ids, x = steps(rows)
    x = x + 100_000
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = ((n * x - sums) / n @ axes / np.sqrt(values))[:, ::-1][:, :3]
    deviation = dict(zip(ids, np.square(n * x - sums).sum(1).tolist()))
    assert len(got) == 3 * len(ids) and set(got.n) == {n}
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation))
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:3] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    rows = whitening.whiten_vectors(one).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 2, 0, None, None)] * 4
    # Vectors on a line vary in one direction only; a missing component counts as zero.
    line = spark.createDataFrame([(None, [1.0, 1.0]), (2, [3.0, 3.0]), (3, [])], "vec_id bigint, embedding array<float>")
    rows = whitening.whiten_vectors(line).collect()
    assert {r.component: r.whitened is None for r in rows} == {1: False, 2: True}
    assert all(r.identity_error < 1e-9 for r in rows)
