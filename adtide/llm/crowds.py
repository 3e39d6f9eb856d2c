"""Exact links inside crowds: groups of sets too large to compare neighbours only.

Members of a crowd are packed into blocks, and every two blocks with members that are not joined
yet are compared as a whole by matrix products. The work for one crowd spreads over many tasks,
and a task returns at most one link for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import write_parquet

_BLOCK = pa.schema([("crowd", pa.int64()), ("block", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                    ("ids", pa.binary()), ("components", pa.binary()), ("sizes", pa.binary()),
                    ("items", pa.binary())])


def _pack(rows: int, items: int):
    """Blocks of sorted members of one crowd, with up to ``rows`` sets or about ``items`` items."""
    def block(held: list[tuple]) -> pa.RecordBatch:
        crowd, components, ids, sets = zip(*held, strict=True)
        return pa.RecordBatch.from_pylist([{
            "crowd": crowd[0], "block": ids[0], "low": min(components), "high": max(components),
            "ids": np.array(ids, np.int64).tobytes(), "components": np.array(components, np.int64).tobytes(),
            "sizes": np.array([len(s) // 8 for s in sets], np.int64).tobytes(), "items": b"".join(sets)}],
            schema=_BLOCK)

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for part in parts:
            for row in zip(*(part[c].to_pylist() for c in ("crowd", "component", "id", "items")), strict=True):
                if held and (row[0] != held[0][0] or len(held) >= rows or size >= 8 * items):
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield block(held)
    return batches


def shared_items(one: np.ndarray, one_sizes: np.ndarray, two: np.ndarray, two_sizes: np.ndarray,
                 width: int = 2048) -> np.ndarray:
    """How many items each set of one block shares with each set of the other."""
    common = np.intersect1d(one, two)
    sides = []
    for items, sizes in ((one, one_sizes), (two, two_sizes)):
        place = np.searchsorted(common, items)
        found = np.append(common, 0)[place] == items
        found &= place < len(common)
        owner = np.repeat(np.arange(len(sizes)), sizes)[found]
        order = np.argsort(place[found], kind="stable")
        sides.append((place[found][order], owner[order], len(sizes)))
    out = np.zeros((len(one_sizes), len(two_sizes)), np.int64)
    for at in range(0, len(common), width):
        parts = []
        for place, owner, n in sides:
            a, b = np.searchsorted(place, [at, at + width])
            part = np.zeros((n, min(width, len(common) - at)), np.float32)  # sums stay whole numbers
            part[owner[a:b], place[a:b] - at] = 1
            parts.append(part)
        out += (parts[0] @ parts[1].T).astype(np.int64)
    return out


def spanning(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same rows and columns as ``linked`` does, one for each of them."""
    out = []
    rows_left, columns_left = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(rows_left):
        if not rows_left[start]:
            continue
        rows = np.array([start])
        while len(rows):
            rows_left[rows] = False
            columns = np.flatnonzero(linked[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            out += [(np.full(len(ids), one[start]), ids) for ids in (one[rows], two[columns])]
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & rows_left)
    return out


def _compare(percent: int):
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(part.num_rows):
                held = {c: np.frombuffer(part[c][row].as_buffer(), np.uint64 if "items" in c else np.int64)
                        for c in part.schema.names}
                sizes = held["sizes"], held["sizes_b"]
                both = shared_items(held["items"], sizes[0], held["items_b"], sizes[1])
                linked = (both > 0) & (100 * both >= percent * (sizes[0][:, None] + sizes[1] - both))
                linked &= held["components"][:, None] != held["components_b"]
                if found := spanning(linked, held["ids"], held["ids_b"]):
                    a, b = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return batches


def links(members: DataFrame, sets: DataFrame, percent: int, folder: str, rows: int = 1024,
          items: int = 400_000) -> DataFrame:
    """Links ``a``, ``b`` that join all members of a crowd that similar sets connect.

    ``members`` has ``crowd``, ``id`` and ``component`` (all long): members of one component
    are joined already and not compared. ``sets`` has a row per ``id`` with its distinct
    ``items`` (64-bit numbers as binary). Two sets are similar if they share at least
    ``percent`` % of their union. Every pair in a crowd is considered, whatever its size.
    """
    order = ["crowd", "component", "id"]
    blocks = write_parquet(
        members.join(sets, "id").select(*order, "items").repartitionByRange(*order)
        .sortWithinPartitions(*order).mapInArrow(_pack(rows, items), ", ".join(
            f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in _BLOCK)), f"{folder}/blocks")
    about = blocks.select("crowd", "block", "low", "high")
    other = about.toDF("crowd", "block_b", "low_b", "high_b")
    tiles = about.join(other, "crowd").filter(
        (F.col("block") <= F.col("block_b"))
        & (F.least("low", "low_b") != F.greatest("high", "high_b"))).select("crowd", "block", "block_b")
    content = ["ids", "components", "sizes", "items"]
    one = blocks.select("crowd", "block", *content)
    two = blocks.select("crowd", F.col("block").alias("block_b"), *(F.col(c).alias(f"{c}_b") for c in content))
    return write_parquet(tiles.join(one, ["crowd", "block"]).join(two, ["crowd", "block_b"])
                         .select(*content, *(f"{c}_b" for c in content))
                         .mapInArrow(_compare(percent), "a long, b long"), f"{folder}/links")
