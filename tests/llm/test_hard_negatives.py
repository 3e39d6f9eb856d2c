"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtide.llm import hard_negatives as mining


def _plain(rows, every, positives=5, negatives=5):
    good = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, label, v in (r for r in good if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in good
                        if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(a, i, k, n, -p, -s) for k, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 6]], rng.randrange(4)) for i in range(400)]
    rows += [(500 + i, [0.0] * 8, 1) for i in range(3)] + [(600 + i, rows[i][1], i % 4) for i in range(30)]
    odd = [None, [], [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0, 2.0], [3.0, 1.0]]
    return rows + [(700 + i, v, i % 2) for i, v in enumerate(odd)] + [(720, rows[3][1], None), rows[7], rows[10]]


@pytest.mark.parametrize("small", [{}, {"window_rows": 8, "windows_per_task": 4, "anchors_per_task": 16}])
def test_matches_comparison_of_all_rows(spark, rows, small):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **small)
    wanted = _plain(rows, 10)
    assert len(wanted) > 200
    assert sorted(map(tuple, found.collect())) == wanted


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(2)
    anchors, window = rng.integers(-300, 300, (20, 8)), rng.integers(100, 140, (30, 8))
    norms, own = mining.angles(anchors, 16)
    sizes, others = mining.angles(window, 16)
    low, high = mining.score_bounds(norms, own, others.min(axis=0), others.max(axis=0), sizes.min(), sizes.max())
    score = mining.scores(anchors, window)
    assert (low[:, None] <= score).all() and (score <= high[:, None]).all()


def test_large_components_stay_exact():
    big = np.array([[2 ** 30 + 1, 3]])
    assert mining.scores(big, big).tolist() == [[(2 ** 30 + 1) ** 2 + 9]]


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int, key string")
    assert mining.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
