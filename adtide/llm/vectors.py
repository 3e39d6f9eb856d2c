"""What the vector operators share: which vectors count, and packing them into arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_column: str, vector: str, *others: Column) -> DataFrame:
    """``id`` (long), ``v`` (array of double) and ``others`` of the rows that can have a cosine.

    Vectors that are null, empty or all zero, or that hold a null or non-finite component,
    and rows without an id, are left out.
    """
    v = vectors[vector].cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(vectors[id_column].cast("long").alias("id"), v.alias("v"), *others)
            .filter(vectors[id_column].isNotNull() & fine & F.exists(v, lambda x: x != 0)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length lists as the rows of one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest part first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def whole_parts(vectors: DataFrame, id_column: str, vector: str, scale: int, *others: Column) -> DataFrame:
    """``id`` (long), ``v`` (``floor(scale * x)`` of each component, as longs) and ``others``.

    Vectors that are null, or that hold a null or non-finite component, are left out.
    """
    v = vectors[vector].cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(fine).select(
        vectors[id_column].cast("long").alias("id"),
        F.transform(v, lambda x: F.floor(x * float(scale))).alias("v"), *others)
