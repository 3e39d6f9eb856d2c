"""Near-duplicate vectors through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.components import components
from adtide.llm.key_filter import smallest_hashes
from adtide.llm.vectors import matrix, unit, usable
from adtide.session import run_dir, write_parquet


@dataclass(frozen=True)
class Index:
    """How vectors of one length are described: by their ``nearest`` of ``points``, seen from ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    nearest: int

    def describe(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of each unit vector's nearest reference points, in ascending order."""
        found = np.empty((len(vectors), self.nearest), np.int64)
        for at in range(0, len(vectors), 1024):  # bounds the table of products
            products = (vectors[at:at + 1024] - self.centre) @ self.points.T
            found[at:at + 1024] = np.argpartition(-products, self.nearest - 1, axis=1)[:, :self.nearest]
        return np.sort(found, axis=1)


def fit_index(sample: np.ndarray, cosine: float, most_points: int, found: float = 0.995) -> Index:
    """The index that narrows the search most and still finds a share ``found`` of pairs at ``cosine``.

    ``sample`` holds unit vectors. Each gets a made-up partner at exactly that cosine; a pair is
    found if it shares two reference points. Vectors that lean to a common direction are told
    apart from their mean, others from the origin: whichever leaves fewer chance pairs. If
    nothing else finds enough, two points remain, which every vector shares.
    """
    size = sample.shape[1]
    random = np.random.default_rng(size)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = cosine * sample + np.sqrt(1 - cosine * cosine) * aside
    points = unit(random.normal(size=(most_points, size)))
    others = np.roll(np.arange(len(sample)), 1)

    def sharing(one: np.ndarray, two: np.ndarray) -> float:
        return ((one[:, :, None] == two[:, None, :]).sum(axis=(1, 2)) >= 2).mean()

    choices = []
    for centre in (np.zeros(size), sample.mean(axis=0)):
        counts = [most_points >> n for n in range(most_points.bit_length() - 1)]
        for count, nearest in ((c, n) for c in counts for n in (4, 5, 6, 8, 10, 12) if n <= c // 2 or c == 2):
            index = Index(points[:count], centre, min(nearest, count))
            near = index.describe(sample)
            if sharing(near, index.describe(partners)) >= found:
                choices.append((sharing(near, near[others]), len(choices), index))
                break
    return min(choices)[2]


def _smallest(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pass the smallest id along the links of a tile until nothing changes."""
    top = np.iinfo(np.int64).max
    while True:
        new_one = np.minimum(one, np.where(linked, two, top).min(axis=1))
        new_two = np.minimum(two, np.where(linked, new_one[:, None], top).min(axis=0))
        if (new_one == one).all() and (new_two == two).all():
            return one, two
        one, two = new_one, new_two


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    label: str = "label", cosine: float = 0.93, most_points: int = 4096,
                    sample_rows: int = 2000, block: int = 1024) -> DataFrame:
    """Groups of vectors with one label whose cosine is at least ``cosine``.

    Returns one row per input row: ``id_column``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its
    own). Vectors that are null, zero or not finite, or have no label, link with nothing, and
    vectors of different lengths don't either. Exactly repeated rows count as one vector; all
    vectors of a repeated id belong together, and their links add up. A row without an id has no
    ``component_id`` and is kept.

    Every vector is described by its nearest reference points and posted under each two of them,
    so vectors meet only if they share two. There are about a quarter as many points as the root
    of the table's length, 32 to ``most_points``, which keeps lists at some hundreds; :func:`fit_index` fits the rest on
    ``sample_rows`` vectors. Whoever meets is compared exactly, once, in the list of the first
    two points shared. Equal vectors are compared as one. A list longer than ``block`` is cut
    into blocks that are compared two by two, in tasks of bounded size. Only counts and one link
    per vector leave a tile, not its pairs.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near-vectors")
    kind = vectors.schema[vector].dataType
    rows = usable(vectors, id_column, vector, vectors[label].cast("string").alias("label"))
    # Two 64-bit hashes tell vectors apart without comparing them whole.
    rows = write_parquet(rows.filter("label is not null").select(
        "id", "label", F.col("v").cast(kind).alias("v"), F.xxhash64("label", "v").alias("h"),
        F.xxhash64("v", "label", F.lit(1)).alias("g")).distinct(), f"{folder}/rows")
    members = rows.select("id", "h", "g")
    groups = members.groupBy("h", "g").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    single = rows.join(groups, ["id", "h", "g"])

    sample = smallest_hashes(single.select("id", "h", "v"), sample_rows, "h", "id").select("v").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row.v), []).append(row.v)
    count = 1 << min(most_points.bit_length() - 1, max(5, round(np.log2(1 + groups.count()) / 2) - 2))
    indexes = {size: fit_index(unit(np.array(found, np.float64)), cosine, count) for size, found in by_size.items()}

    def post(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = part.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = part.filter(pa.array(sizes == size))
                near = np.tile(np.arange(2), (len(rows), 1))  # lengths too rare for the sample
                if size in indexes:
                    near = indexes[size].describe(unit(matrix(rows["v"]).astype(np.float64)))
                one, two = np.triu_indices(near.shape[1], 1)
                lists = near[:, one] * most_points + near[:, two]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("id", "h", "label", "copies", "v")),
                     pa.array(near.tolist(), pa.list_(pa.int32())), pa.array(lists.tolist(), pa.list_(pa.int32()))],
                    ["id", "h", "label", "copies", "v", "near", "lists"])

    element = kind.elementType.simpleString()
    posted = write_parquet(single.select("id", "h", "label", "copies", "v").mapInArrow(
        post, f"id long, h long, label string, copies long, v array<{element}>, near array<int>, lists array<int>"),
        f"{folder}/posted")
    # Lists are matched on ids alone; vectors travel only to lists where they meet others.
    key = ["label", "size", "list"]
    lists = posted.select("id", "h", "label", F.size("v").alias("size"), F.explode("lists").alias("list"))
    lengths = lists.groupBy(key).agg(F.count("*").alias("length")).filter("length > 1").select(
        *key, F.ceil(F.col("length") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id", "h"), F.col("blocks")).cast("int")
    places = lists.join(lengths, key).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    # Tiles are told apart by number, which includes all that defines them.
    places = places.select("id", "h", F.xxhash64(*key, "i", "j").alias("tile"), "list", "i", "j", "own")
    tiles = places.join(posted.drop("lists", "label"), ["id", "h"])

    def compare(pair: int, diagonal: bool, ids: np.ndarray, copies: np.ndarray, points: np.ndarray,
                near: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = np.flatnonzero(side), np.flatnonzero(side if diagonal else ~side)
        linked = points[a] @ points[b].T >= cosine
        if diagonal:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return ids[:0], ids[:0], ids[:0]
        first, second = divmod(pair, most_points)
        earlier = np.unique(near[(near < second) & (near != first)])
        if len(earlier):  # pairs that share an earlier point are compared in another list
            has = (near[:, :, None] == earlier).any(axis=1).astype(np.float32)
            linked &= has[a] @ has[b].T == 0
        one, two = _smallest(linked, ids[a], ids[b])
        out = [(ids[a], linked @ copies[b], one)]
        if not diagonal:
            out.append((ids[b], copies[a] @ linked, two))
        found, n, root = map(np.concatenate, zip(*out, strict=True))
        return found[n > 0], n[n > 0], root[n > 0]

    def compare_tiles(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile; a tile is compared once its last row is there."""
        names = ["tile", "list", "i", "j", "own", "id", "copies"]
        held: pa.Table | None = None
        for part in chain(parts, [None]):
            if part is not None:
                now = pa.Table.from_batches([part])
                held = pa.concat_tables([held, now]) if held is not None else now
            if held is None or not len(held):
                continue
            tile, pair, i, j, own, ids, copies = (held[c].to_numpy() for c in names)
            cuts = np.flatnonzero(np.diff(tile, prepend=tile[0] - 1))
            stops = np.append(cuts[1:], len(tile))
            if part is not None:
                cuts, stops = cuts[:-1], stops[:-1]
            results = []
            for a, b in zip(cuts.tolist(), stops.tolist(), strict=True):
                if b - a > 1:
                    rows = held.slice(a, b - a)
                    results.append(compare(int(pair[a]), i[a] == j[a], ids[a:b], copies[a:b],
                                           unit(matrix(rows["v"]).astype(np.float64)), matrix(rows["near"]),
                                           own[a:b] == i[a]))
            if results:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*results, strict=True)],
                    ["id", "n", "root"])
            held = held.slice(int(stops[-1]) if len(stops) else 0)

    sorted_tiles = (tiles.select("tile", "list", "i", "j", "own", "id", "copies", "v", "near")
                    .repartition("tile").sortWithinPartitions("tile"))
    found = write_parquet(sorted_tiles.mapInArrow(compare_tiles, "id long, n long, root long"),
                          f"{folder}/links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "first")
    firsts = members.join(groups.withColumnRenamed("id", "first"), ["h", "g"])
    of = firsts.join(counts, "first", "left").groupBy("id").agg(
        F.min("first").alias("first"), F.max("first").alias("last"),
        F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    of = write_parquet(of, f"{folder}/members")
    repeated = of.filter("first < last").select("id", F.col("last").alias("b"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(
        firsts.join(repeated, "id").select("first", "b")))
    out = (vectors.select(vectors[id_column].cast("long").alias("id")).join(of, "id", "left")
           .join(joined.withColumnRenamed("node", "first"), "first", "left"))
    component = F.coalesce("component", "first", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).alias("n_links"),
                      component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
