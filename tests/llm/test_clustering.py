"""Clusters of whole-number vectors against a plain version of the algorithm."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from adtide.llm import clustering


def _plain(rows, dimensions, count, rounds, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted((r for r in kept if r[0] is not None),
                                      key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), n in zip(kept, near) if n == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), dict(enumerate(centroids))


def _rows(size: float) -> list[tuple]:
    rng = random.Random(1)
    centres = [[rng.gauss(0, size) for _ in range(10)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, size / 3) for x in centres[i % 5]]) for i in range(200)]
    odd = [None, [], [1.0], [float("nan")] * 10, [float("inf")] * 10, [None] * 10, [0.0] * 10, rows[0][1]]
    return rows + list(enumerate(odd, 1000))


@pytest.mark.parametrize("size", [0.3, 1e5])
def test_matches_plain_version(spark, size):
    rows = _rows(size)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found, centroids = clustering.clusters(vectors, 10, 6, rounds=4, seed=3, width=4, rows=16)
    wanted, last = _plain(rows, 10, 6, 4, 1024, 3)
    assert sorted(map(tuple, found.collect())) == wanted
    assert {r.cluster: r.centroid for r in centroids.collect()} == last


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(7, [1.0, 2.0], "x"), (9, [1.0, 2.0], "y"), (9, None, None)],
                                    "vec_id long, embedding array<double>, cluster string")
    found, centroids = clustering.clusters(vectors, 2, 8, rounds=2)
    assert sorted(map(tuple, found.collect())) == [(7, 0, 0), (9, 0, 0)]
    assert centroids.count() == 2
    assert clustering.clusters(vectors.limit(0), 2, 8, rounds=2)[0].count() == 0
