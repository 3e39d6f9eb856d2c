"""Hard negatives by integer score, with angles to reference directions as a filter."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.vectors import matrix, whole_parts
from adtide.session import run_dir, write_parquet

#: How far a computed angle can be off (a rounding error of the cosine weighs most near 0).
_SLACK = 1e-6


def _directions(dimensions: int, count: int) -> np.ndarray:
    """The same random unit vectors in every task and run."""
    found = np.random.default_rng(dimensions).normal(size=(count, dimensions))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def angles(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's norm and its angles to ``count`` reference directions."""
    norms = np.linalg.norm(points.astype(float), axis=1)
    cosines = points @ _directions(points.shape[1], count).T / np.maximum(norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, least: float,
                 most: float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that any vector of a window can have with each anchor.

    ``own`` has the anchors' angles; the window's lie from ``low`` to ``high``, its norms from
    ``least`` to ``most``. By the triangle inequality for angles, two vectors are at least as far
    apart as their angles to a direction differ, and at most as far as these add up to.
    """
    near = np.maximum(low - own, own - high).max(axis=1, initial=0)
    far = np.minimum(own + high, 2 * np.pi - own - low).min(axis=1, initial=np.pi)
    top, bottom = np.cos(np.maximum(near - _SLACK, 0)), np.cos(np.minimum(far + _SLACK, np.pi))
    return (norms * np.where(bottom >= 0, least, most) * bottom - 1,
            norms * np.where(top >= 0, most, least) * top + 1)


def scores(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    most = int(np.abs(one).max(initial=0)) * int(np.abs(two).max(initial=0)) * one.shape[1]
    if most < 2 ** 53:  # sums stay whole numbers in floating point
        return (one.astype(float) @ two.astype(float).T).astype(np.int64)
    return one @ two.T


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each key, ties by the smaller id: key, score, id."""
    key, score, ids = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((ids, -score, key))
    key, score, ids = key[order], score[order], ids[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    rank = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    return key[rank < k], score[rank < k], ids[rank < k]


_WINDOW = ("label string, size int, ids array<long>, points array<long>, low array<double>, "
           "high array<double>, least double, most double")


def _windows(rows: int, directions: int):
    """Turn sorted vectors into windows of up to ``rows`` with one label and length."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            labels, sizes, nearest = (part[c].to_numpy(zero_copy_only=False) for c in ("label", "size", "nearest"))
            new = (labels[1:] != labels[:-1]) | (sizes[1:] != sizes[:-1]) | (nearest[1:] != nearest[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), part.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                for at in range(start, stop, rows):
                    held = part.slice(at, min(rows, stop - at))
                    points = matrix(held["v"])
                    norms, own = angles(points, directions)
                    yield pa.RecordBatch.from_pylist([{
                        "label": labels[at], "size": int(sizes[at]), "ids": held["id"].to_pylist(),
                        "points": points.ravel(), "low": own.min(axis=0), "high": own.max(axis=0),
                        "least": norms.min(), "most": norms.max()}], schema=pa.schema([
                            ("label", pa.string()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())),
                            ("points", pa.list_(pa.int64())), ("low", pa.list_(pa.float64())),
                            ("high", pa.list_(pa.float64())), ("least", pa.float64()), ("most", pa.float64())]))
    return batches


def _sorted_rows(directions: int):
    """Each vector's nearest reference direction and its angle to that."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = part["v"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = part.filter(pa.array(sizes == size))
                own = angles(matrix(rows["v"]), directions)[1]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("id", "v", "label")), pa.array(np.full(len(own), size, np.int32)),
                     pa.array(own.argmin(axis=1).astype(np.int32)), pa.array(own.min(axis=1))],
                    ["id", "v", "label", "size", "nearest", "angle"])
    return batches


def _search(k: int, same: bool, directions: int):
    """The best matches for every range of wanted scores; a row holds anchors and windows."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                asked, found = _Anchors(part["anchors"][i].values, directions), []
                for window in _each(part["windows"][i].values):
                    if now := asked.matches(window, same):
                        found += now
                    if sum(len(f[0]) for f in found) > 8 * k * asked.low.size:
                        found = [_best(found, k)]
                        asked.raise_floor(found[0], k)
                if found:
                    key, score, ids = _best(found, k)
                    anchor, slot = np.divmod(key, asked.low.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked.keys[anchor]), pa.array(slot.astype(np.int32)), pa.array(ids),
                         pa.array(score)], ["key", "slot", "id", "score"])
    return batches


def _each(windows: pa.StructArray) -> Iterator[dict]:
    for i in range(len(windows)):
        yield {f.name: (v.values.to_numpy() if pa.types.is_list(f.type) else v.as_py())
               for f in windows.type for v in [windows.field(f.name)[i]]}


class _Anchors:
    """A group of anchors as arrays, with ranges of wanted scores."""

    def __init__(self, rows: pa.StructArray, directions: int):
        self.keys, self.ids = rows.field("key").to_numpy(), rows.field("id").to_numpy()
        self.labels = np.array(rows.field("label").to_pylist(), object)
        self.points, self.low, self.high = (matrix(rows.field(c)).copy() for c in ("v", "low", "high"))
        self.norms, self.angles = angles(self.points, directions)

    def matches(self, window: dict, same: bool) -> list[tuple[np.ndarray, ...]]:
        """Range, score and id of the window's rows whose score lies in a range.

        ``same`` tells whether they must have the anchor's label or another one. Only anchors
        with a range that the window can reach are scored.
        """
        low, high = score_bounds(self.norms, self.angles, window["low"], window["high"],
                                 window["least"], window["most"])
        reached = ((self.low <= high[:, None]) & (self.high >= low[:, None])).any(axis=1)
        rows = np.flatnonzero(reached & ((self.labels == window["label"]) == same))
        if not len(rows):
            return []
        score = scores(self.points[rows], window["points"].reshape(len(window["ids"]), -1))
        other = self.ids[rows][:, None] != window["ids"]
        found = []
        for slot in range(self.low.shape[1]):
            a, b = np.nonzero(other & (score >= self.low[rows, slot][:, None])
                              & (score <= self.high[rows, slot][:, None]))
            found.append((rows[a] * self.low.shape[1] + slot, score[a, b], window["ids"][b]))
        return found

    def raise_floor(self, best: tuple[np.ndarray, ...], k: int) -> None:
        """Once a range has ``k`` matches, only scores from the last of them on matter."""
        key, score, _ = best
        full = np.bincount(key, minlength=self.low.size) == k
        last = np.append(np.diff(key) > 0, True) & full[key]
        self.low.flat[key[last]] = score[last]


def _matches(asks: DataFrame, windows: DataFrame, k: int, same: bool, directions: int, groups: int,
             shares: int) -> DataFrame:
    """``key``, ``slot``, ``id``, ``score`` and ``rank`` of the ``k`` best rows for every range.

    Tasks are the cells of a grid: a group of anchors with a share of the windows.
    """
    cell = ["group", "share", "size"]
    hashed = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = (asks.groupBy(hashed("key", groups).alias("group"), F.size("v").alias("size"))
               .agg(F.collect_list(F.struct("key", "id", "label", "v", "low", "high")).alias("anchors"))
               .withColumn("share", every(shares)).repartition(groups * shares, *cell))
    dealt = (windows.groupBy(hashed("ids", shares).alias("share"), "size")
             .agg(F.collect_list(F.struct(*(c for c in windows.columns if c != "size"))).alias("windows"))
             .withColumn("group", every(groups)).repartition(groups * shares, *cell))
    found = anchors.join(dealt, cell).select("anchors", "windows").mapInArrow(
        _search(k, same, directions), "key long, slot int, id long, score long")
    order = Window.partitionBy("key", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_column: str = "vec_id",
                   vector: str = "embedding", label: str = "label", directions: int = 16,
                   window_rows: int = 256, windows_per_task: int = 32,
                   anchors_per_task: int = 2048) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its own label's best.

    Components are taken as ``floor(scale * x)``, and a score is the inner product with the
    anchor. Higher scores come first, ties by the smaller id. The ``positives`` best other rows
    of the anchor's label are its positives. For each of them, the best ``negatives`` rows of
    other labels that reach ``least_percent`` % of its score, but don't exceed it, are returned:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. With fewer rows, all are. A positive with a negative score has none.

    The result is exact. Rows without an id or label, or whose vector is null or holds a null or
    non-finite component, take no part; zero vectors score 0. Vectors of different lengths don't
    meet. Exactly repeated rows count once. Scores must fit a long.

    Rows are sorted by label, nearest reference direction and angle to it, and cut into windows
    that keep the range of their angles and norms. Those bound what a window can score for an
    anchor; only windows that can reach a wanted score are scored, in whole numbers.
    """
    folder = run_dir(vectors.sparkSession, "hard-negatives")
    rows = whole_parts(vectors, id_column, vector, scale, vectors[label].cast("string").alias("label"),
                       is_anchor.alias("is_anchor"))
    rows = rows.filter("id is not null and label is not null and size(v) > 0").distinct()
    order = ["label", "size", "nearest", "angle"]
    windows = write_parquet(
        rows.select("id", "v", "label")
        .mapInArrow(_sorted_rows(directions), "id long, v array<long>, label string, size int, nearest int, "
                    "angle double")
        .repartitionByRange(*order, "id").sortWithinPartitions(*order, "id")
        .mapInArrow(_windows(window_rows, directions), _WINDOW), f"{folder}/windows")
    anchors = rows.filter("is_anchor").select(F.xxhash64("id", "label", "v").alias("key"), "id", "label", "v")
    anchors = write_parquet(anchors, f"{folder}/anchors")
    groups = max(1, -(-anchors.count() // anchors_per_task))
    shares = max(1, -(-windows.count() // windows_per_task))

    def ranged(*bounds: Column) -> list[Column]:
        return [b.cast("array<long>").alias(n) for n, b in zip(("low", "high"), bounds, strict=True)]

    whole = ranged(F.array(F.lit(-2 ** 63)), F.array(F.lit(2 ** 63 - 1)))
    best = write_parquet(_matches(anchors.select("*", *whole), windows, positives, True, directions, groups, shares)
                         .select("key", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), f"{folder}/positives")
    # Every anchor has as many ranges; those without a positive are empty.
    high = [F.max(F.when(F.col("slot") == s, F.col("positive_score"))).alias(f"s{s}") for s in range(positives)]
    wanted = best.filter("positive_score >= 0").groupBy("key").agg(*high)
    tops = [F.coalesce(F.col(f"s{s}"), F.lit(-1)) for s in range(positives)]
    lows = [F.when(t >= 0, F.expr(f"(s{s} * {least_percent} + 99) div 100")).otherwise(F.lit(0))
            for s, t in enumerate(tops)]
    asks = anchors.join(wanted, "key").select("key", "id", "label", "v", *ranged(F.array(*lows), F.array(*tops)))
    found = _matches(asks, windows, negatives, False, directions, groups, shares)
    return (found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(best, ["key", "slot"])
            .join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
