"""Centroid clustering of whole-number vectors, sharded by dimension."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.vectors import matrix, whole_parts
from adtide.session import run_dir, write_parquet


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number arrays."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if points.shape[1] * (2 * most) ** 2 < 2 ** 53:  # sums stay whole numbers in floating point
        p, c = points.astype(float), centroids.astype(float)
        return ((p * p).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * p @ c.T).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _pack(width: int, rows: int):
    """Cut vectors into chunks of up to ``rows``, and those into slices of ``width`` dimensions."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for part in parts:
            for at in range(0, part.num_rows, rows):
                held = part.slice(at, rows)
                points = matrix(held["v"])
                for number, start in enumerate(range(0, points.shape[1], width)):
                    values = np.ascontiguousarray(points[:, start:start + width])
                    small = np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max()), np.int8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([number], pa.int32()), pa.array([len(held)], pa.int32()),
                         pa.array([held["id"].to_pylist() if not number else None], pa.list_(pa.int64())),
                         pa.array([str(small)]), pa.array([values.astype(small).tobytes()])],
                        ["chunk", "slice", "rows", "ids", "kind", "points"])
                chunk += 1
    return batches


def _slices(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for i, (rows, kind, points) in enumerate(zip(*(part[c].to_pylist() for c in ("rows", "kind", "points")))):
        yield i, np.frombuffer(points, kind).reshape(rows, -1).astype(np.int64)


def _partial(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one slice of dimensions adds to the distances of a chunk's vectors."""
    for part in parts:
        for i, points in _slices(part):
            centroids = np.array(part["centroids"][i].as_py(), np.int64).reshape(-1, points.shape[1])
            found = squared_distances(points, centroids)
            if found.max(initial=0) < 2 ** 31:
                found = found.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["chunk"].slice(i, 1), part["rows"].slice(i, 1), pa.array([str(found.dtype)]),
                 pa.array([found.tobytes()])], ["chunk", "rows", "kind", "points"])


def _nearest(table: pa.Table) -> pa.Table:
    """Add up the slices of one chunk and take each vector's nearest centroid."""
    whole = sum(found for part in table.to_batches() for _, found in _slices(part))
    cluster = whole.argmin(axis=1)
    return pa.table({"chunk": table["chunk"].slice(0, 1),
                     "cluster": pa.array([cluster.astype(np.int32)], pa.list_(pa.int32())),
                     "distance": pa.array([whole[np.arange(len(whole)), cluster]], pa.list_(pa.int64()))})


def _sums(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of each cluster's vectors in a chunk, per dimension of one slice."""
    for part in parts:
        for i, points in _slices(part):
            cluster = np.array(part["cluster"][i].as_py())
            order = np.argsort(cluster, kind="stable")
            found, starts, n = np.unique(cluster[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(points[order], starts, axis=0)
            width = sums.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(sums.size, part["slice"][i].as_py(), np.int32)),
                 pa.array(np.repeat(found, width).astype(np.int32)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), len(found))),
                 pa.array(sums.ravel()), pa.array(np.repeat(n, width))],
                ["slice", "cluster", "at", "total", "n"])


def clusters(vectors: DataFrame, dimensions: int, count: int = 8, rounds: int = 10, scale: int = 1024,
             seed: int = 0, id_column: str = "vec_id", vector: str = "embedding", width: int = 32,
             rows: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Lloyd's algorithm in whole numbers, so every run gives the same clusters.

    Components are taken as ``floor(scale * x)``. The first centroids are the ``count`` vectors
    whose ``seed:id`` has the smallest SHA-256. Every round assigns each vector to the nearest
    centroid (ties: the smaller number) and moves every centroid to the floor of its vectors'
    mean; one without vectors stays. Vectors are assigned once more after the last round.

    Returns ``id_column``, ``cluster`` and ``distance`` (squared) of every vector, and
    ``cluster`` and ``centroid`` (its components in order). Only vectors of exactly
    ``dimensions`` finite components take part. Repeated rows count each; rows without an id
    are assigned but never start a centroid. Fewer vectors than ``count`` give as many
    centroids, none give no rows. Squared distances must fit a long, which they do for scaled
    components up to 2**27 at 64 dimensions.

    Vectors are stored as slices of ``width`` dimensions. A task knows only the matching slice
    of the centroids: it adds that part of the distances, which are summed by chunk of vectors,
    and it updates that slice. Only these sums and the assignments (a few bits per vector)
    travel between rounds; centroids, ``count`` times ``dimensions`` numbers, are broadcast in
    slices. What a round finds is written to the shared folder, so a lost executor costs part
    of one round.
    """
    folder = run_dir(vectors.sparkSession, "clusters")
    kept = whole_parts(vectors, id_column, vector, scale).filter(F.size("v") == dimensions)
    columns = write_parquet(kept.select("id", "v").mapInArrow(
        _pack(width, rows), "chunk long, slice int, rows int, ids array<long>, kind string, points binary"),
        f"{folder}/columns")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.filter("id is not null").select(order.alias("o"), "v").orderBy("o", "v").limit(count)
    at = F.col("at")
    centroids = write_parquet(
        first.select((F.row_number().over(Window.orderBy("o", "v")) - 1).alias("cluster"), "v")
        .select("cluster", F.posexplode("v").alias("at", "value"))
        .select((at / width).cast("int").alias("slice"), "cluster", (at % width).alias("at"), "value"),
        f"{folder}/centroids-0")
    key = ["slice", "cluster", "at"]

    def assigned() -> DataFrame:
        slices = centroids.groupBy("slice").agg(
            F.array_sort(F.collect_list(F.struct("cluster", "at", "value")))["value"].alias("centroids"))
        return (columns.join(F.broadcast(slices), "slice").select("chunk", "rows", "kind", "points", "centroids")
                .mapInArrow(_partial, "chunk long, rows int, kind string, points binary")
                .groupBy("chunk").applyInArrow(_nearest, "chunk long, cluster array<int>, distance array<long>"))

    for number in range(1, rounds + 1):
        found = write_parquet(assigned().select("chunk", "cluster"), f"{folder}/assigned-{number}")
        sums = (columns.join(found, "chunk").select("slice", "rows", "kind", "points", "cluster")
                .mapInArrow(_sums, "slice int, cluster int, at int, total long, n long")
                .groupBy(key).agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        mean = F.expr("(total - pmod(total, n)) div n")
        centroids = write_parquet(centroids.join(sums, key, "left").select(
            *key, F.coalesce(mean, "value").alias("value")), f"{folder}/centroids-{number}")
    last = write_parquet(assigned(), f"{folder}/assigned")
    ids = columns.filter("slice = 0").select("chunk", "ids")
    out = last.join(ids, "chunk").select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("r"))
    whole = centroids.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("slice", "at", "value")))["value"].alias("centroid"))
    return out.select(F.col("r.ids").alias(id_column), "r.cluster", "r.distance"), whole
