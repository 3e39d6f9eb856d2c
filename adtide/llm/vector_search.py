"""Nearest neighbours by a block matrix join with int8 products."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.vectors import matrix, unit, usable


def quantised(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, each row's scale, and how far the row is from its codes."""
    scale = np.abs(points).max(axis=1) / 127
    codes = np.rint(points / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(points - codes * scale[:, None], axis=1)


def _pack(rows: int):
    """Turn vectors into blocks of up to ``rows`` with the same cell and length."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, cells = part["v"].value_lengths().to_numpy(), part["cell"].to_numpy()
            for size, cell in np.unique(np.stack([sizes, cells]), axis=1).T.tolist():
                chosen = part.filter(pa.array((sizes == size) & (cells == cell)))
                ids, points = chosen["id"].to_numpy(), matrix(chosen["v"])
                for at in range(0, len(ids), rows):
                    yield pa.RecordBatch.from_pylist([{
                        "cell": cell, "size": size, "ids": ids[at:at + rows].tobytes(),
                        "points": points[at:at + rows].tobytes()}], schema=pa.schema([
                            ("cell", pa.int32()), ("size", pa.int32()), ("ids", pa.binary()),
                            ("points", pa.binary())]))
    return batches


def tile(queries: np.ndarray, points: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that can be among a query's ``k`` nearest of the tile.

    Both are unit rows. The product of two rows differs from that of their codes by no more
    than their distances from the codes allow. A point stays if its best possible product
    reaches the k-th best guaranteed one, so no true neighbour is lost. Pairs marked in
    ``own`` are a query's own rows, however many; they neither stay nor take a place.
    """
    qc, qs, qe = quantised(queries)
    pc, ps, pe = quantised(points)
    exact = np.float32 if queries.shape[1] <= 1000 else np.float64  # sums stay whole numbers
    about = (qc.astype(exact) @ pc.astype(exact).T) * qs[:, None] * ps
    slack = qe[:, None] + pe * (1 + qe[:, None]) + 1e-9
    if len(points) <= k:
        return np.nonzero(~own)
    least = np.partition(np.where(own, -np.inf, about - slack), len(points) - k, axis=1)[:, len(points) - k]
    return np.nonzero((about + slack >= least[:, None]) & ~own)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
            vector: str = "embedding", query_rows: int = 1024, point_rows: int = 4096,
            blocks_per_task: int = 4) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score`` (the cosine in double
    precision); equal scores go to the smaller id, and a query with fewer candidates gets all
    of them. The result is exact. Vectors that are null, zero or not finite take no part, and
    vectors of different lengths don't meet. Rows with a query's own id are no candidates for
    it; other repeated rows are candidates each.

    Queries and points are packed into blocks and laid out as a grid of tiles; a task takes
    one cell of query blocks and some point blocks. int8 products find the few pairs worth an
    exact cosine, and a heap per query merges them.
    """
    rows = usable(vectors, id_column, vector, is_query.alias("is_query"))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    cells, groups = max(1, -(-asked // query_rows)), max(1, -(-n // (point_rows * blocks_per_task)))
    schema = "cell int, size int, ids binary, points binary"
    cell = F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("cell")
    asks = (rows.filter("is_query").distinct().select("id", "v", cell).repartition(cells, "cell")
            .mapInArrow(_pack(query_rows), schema)
            .select("cell", "size", F.col("ids").alias("query_ids"), F.col("points").alias("queries"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    blocks = (rows.select("id", "v", group).mapInArrow(_pack(point_rows), schema)
              .withColumnRenamed("cell", "group")
              .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))))

    def search(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for part in parts:
            for row in range(part.num_rows):
                size = part["size"][row].as_py()
                read = lambda c, t: np.frombuffer(part[c][row].as_buffer(), t)
                asked, ids = read("query_ids", np.int64), read("ids", np.int64)
                one = unit(read("queries", np.float64).reshape(-1, size))
                two = unit(read("points", np.float64).reshape(-1, size))
                a, b = tile(one, two, asked[:, None] == ids, k)
                scores = (one[a] * two[b]).sum(axis=1)
                for q, score, i in zip(asked[a].tolist(), scores.tolist(), ids[b].tolist(), strict=True):
                    heap = best.setdefault(q, [])
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -i))
                    elif (score, -i) > heap[0]:
                        heapq.heapreplace(heap, (score, -i))
        found = [(q, -i, s) for q, heap in best.items() for s, i in heap]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            ["query_id", "id", "score"])

    found = (asks.join(blocks, ["cell", "group", "size"])
             .mapInArrow(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
