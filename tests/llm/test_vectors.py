"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtide.llm import near_vectors, vector_search


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters of near copies, exact copies, and vectors that have no cosine."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = np.concatenate([c + rng.normal(scale=0.12, size=(20, 16)) for c in centres])
    points = np.concatenate([points, points[:15], rng.normal(size=(60, 16))])
    out = [(i, p.tolist(), int(i % 2) if i % 11 else None) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15,
           [1.0, 2.0]]
    return out + [(1000 + i, v, 1) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


def _good(rows):
    good = [r for r in rows if r[0] < 1000]
    points = np.array([r[1] for r in good])
    return good, points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [16, 1024])
def test_near_duplicates(vectors, rows, block):
    good, points = _good(rows)
    label = np.array([-1 - r[0] if r[2] is None else r[2] for r in good])
    linked = (points @ points.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(good), dtype=bool)
    group = np.arange(len(good))
    for _ in good:
        group = np.minimum(group, np.where(linked, group, len(good)).min(axis=1))
    wanted = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(good))}
    wanted |= {r[0]: (0, r[0]) for r in rows if r[0] >= 1000}
    found = near_vectors.near_duplicates(vectors, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == wanted
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("lean", [0.0, 1.0])
@pytest.mark.parametrize("count", [256, 1024])
def test_index_narrows_the_search(lean, count):
    """Also where all vectors lean to one direction, few meet by chance, and near ones do."""
    rng = np.random.default_rng(5)
    unit = near_vectors.unit
    draw = lambda n: unit(rng.normal(size=(n, 64)) + lean * np.eye(64)[0] * 8)
    index = near_vectors.fit_index(draw(1000), 0.93, count)
    one = draw(2000)
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    near = index.describe(one)
    share = lambda other: ((near[:, :, None] == other[:, None, :]).sum(axis=(1, 2)) >= 2).mean()
    assert share(index.describe(0.93 * one + (1 - 0.93 ** 2) ** 0.5 * aside)) > 0.985
    assert share(np.roll(near, 1, axis=0)) < 0.12
    assert np.bincount(near.ravel()).max() < 0.2 * len(near)


def test_copies_count_as_links(spark):
    """Made-up copies of two near vectors, one row twice, and an id that has two vectors."""
    one, two, far = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(5, one), (3, one), (3, one), (4, two), (9, two), (7, far), (8, far), (9, far)]
    found = near_vectors.near_duplicates(spark.createDataFrame(
        [(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")).distinct().collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        3: (3, 3), 5: (3, 3), 4: (3, 3), 7: (2, 3), 8: (2, 3), 9: (5, 3)}


def test_nearest(vectors, rows):
    good, points = _good(rows)
    found = vector_search.nearest(vectors, F.col("vec_id") % 7 == 0, query_rows=8, point_rows=32,
                                  blocks_per_task=1).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in found}
    for q in range(0, len(good), 7):
        scores = np.where(np.arange(len(good)) == q, -9, points @ points[q]).round(12)
        best = sorted(range(len(good)), key=lambda i: (-scores[i], i))[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, round(float(scores[i]), 9)) for i in best]
    assert not [r for r in found if r.query_id >= 1000]


def test_repeated_query_rows_take_no_place(vectors):
    query = F.col("vec_id") == 7
    repeated = vectors.union(vectors.filter(query).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(8))))
                             .drop("copy"))
    wanted = vector_search.nearest(vectors, query).collect()
    assert len(wanted) == 5
    assert sorted(vector_search.nearest(repeated, query).collect()) == sorted(wanted)


def test_empty_tables(vectors):
    none = vectors.limit(0)
    assert near_vectors.near_duplicates(none).count() == 0
    assert vector_search.nearest(none, F.col("vec_id") % 7 == 0).count() == 0
