"""Near-duplicate documents by word shingles: an LSH forest finds pairs, full sets confirm.

Where more documents share a bucket of the forest than it compares, all of them are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm import crowds
from adtide.llm.components import components, shortened
from adtide.llm.key_filter import with_key
from adtide.llm.words import LOWER, batches, split
from adtide.session import run_dir, write_parquet

#: Each signature has one minimum per hash function. Each tree sorts by eight of them, and no
#: two trees share their first four, which two documents must share to be compared. At a
#: similarity of 0.75, all trees miss a pair once in 40,000 times.
TREES, DEPTH, SHARED = 28, 8, 4
HASHES = 128


def _constants(n: int) -> np.ndarray:
    """``n`` fixed odd multipliers that look random."""
    seeds = np.arange(1, n + 1, dtype=np.uint64)
    return _mixed(seeds * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer than ``width`` words has one shingle, all its words; one without words has none.
    """
    for held in batches(texts):
        yield from _sets([t.encode().translate(LOWER) for t in held], width)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    distinct, index, spans = split(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[index]
    weights = _constants(width)
    n = max(0, len(hashes) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled += hashes[k:k + n] * weights[k]
    rolled = _mixed(rolled)
    for a, b in spans:
        if b - a >= width:
            yield _distinct(rolled[a:b - width + 1])
        elif b > a:
            yield _mixed((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and without repeats. Sorting outruns ``np.unique``, which hashes."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


#: The hash functions: each flips bits of a shingle and multiplies it by an odd number.
_FACTORS, _FLIPS = ((_constants(2 * HASHES)[k::2] >> np.uint64(32)).astype(np.uint32)[:, None]
                    | np.uint32(1 - k) for k in (0, 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the set (32 bits each)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 512):
        part = short[at:at + 512] ^ _FLIPS
        part *= _FACTORS
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _describe(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        sizes, prints, signatures = [], [], []
        for shingles in shingle_sets(t.as_py() for t in part.column("text")):
            sizes.append(len(shingles))
            full = len(shingles) > 0
            prints.append(hashlib.blake2b(shingles, digest_size=16).digest() if full else None)
            signatures.append(signature(shingles).tobytes() if full else None)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(signatures, pa.binary())], ["id", "n_shingles", "print", "signature"])


def _tree_rows(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: its sort key and a sketch of 128 bits.

    ``k1`` holds the four levels that must be shared and ``k2`` the deeper ones.
    """
    rng = np.random.default_rng(7)
    columns = np.arange(TREES * SHARED).reshape(TREES, SHARED)
    deeper = np.array([rng.choice(np.setdiff1d(np.arange(HASHES), c), DEPTH - SHARED, False)
                       for c in columns])
    order = np.hstack([columns, deeper])
    for part in parts:
        if not part.num_rows:
            continue
        ids = part.column("id").to_numpy()
        mins = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32)
        mins = mins.reshape(len(ids), HASHES)
        bits = np.packbits((mins >> 9 & 1).astype(np.uint8), axis=1).view(">u8").astype(np.int64)
        for tree, chosen in enumerate(order):
            levels = np.ascontiguousarray((mins[:, chosen] & 0xFFFF).astype(">u2"))
            keys = levels.view(">u8").astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), tree, np.int32)), pa.array(keys[:, 0].copy()),
                 pa.array(keys[:, 1].copy()), pa.array(bits[:, 0].copy()),
                 pa.array(bits[:, 1].copy()), pa.array(ids)],
                ["tree", "k1", "k2", "s1", "s2", "id"])


def _buckets(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of rows of one bucket starts, and how many there are."""
    first = np.ones(len(rows["id"]), bool)
    first[1:] = (rows["tree"][1:] != rows["tree"][:-1]) | (rows["k1"][1:] != rows["k1"][:-1])
    starts = np.flatnonzero(first)
    return starts, np.diff(np.append(starts, len(first)))


def neighbours(rows: dict[str, np.ndarray], reach: int, sure: float = 0.92,
               possible: float = 0.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows, sorted by tree and key, that share a long enough prefix.

    Each row is compared with the next ``reach`` ones that share its first levels. Sketches drop
    pairs that are clearly different. In a run of rows that are each clearly alike, the links
    between neighbours join the whole run, and longer ones inside it are left out. The third
    result marks direct neighbours.

    Buckets with more than ``reach`` rows only get pairs of direct neighbours, as they are
    searched as a whole later.
    """
    tree, k1, ids = rows["tree"], rows["k1"], rows["id"]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    run = np.zeros(len(ids), np.int64)
    sizes = _buckets(rows)[1]
    crowded = np.repeat(sizes > reach, sizes)
    for step in range(1, min(reach, len(ids) - 1) + 1):
        near = np.flatnonzero((tree[step:] == tree[:-step]) & (k1[step:] == k1[:-step]))
        unlike = np.zeros(len(near), np.int64)
        for s in ("s1", "s2"):
            unlike += np.bitwise_count((rows[s][near + step] ^ rows[s][near]).view(np.uint64))
        alike = 1 - 2 * unlike / 128
        if step == 1:
            joined = np.zeros(len(ids), bool)
            joined[near[alike >= sure] + 1] = True
            run = np.cumsum(~joined)
            keep = alike >= possible
        else:
            keep = (alike >= possible) & (run[near] != run[near + step]) & ~crowded[near]
        near = near[keep & (ids[near] != ids[near + step])]
        first, second = ids[near], ids[near + step]
        found.append((np.minimum(first, second), np.maximum(first, second),
                      (tree[near] < 2) & (step == 1)))
    if not found:
        return ids[:0], ids[:0], np.zeros(0, bool)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}


def _pairs(reach: int):
    """Pairs within each sorted partition, and its first and last rows as they are.

    Those edge rows (``a`` is null) let a second pass compare across partitions. Rows that also
    have no ``id`` name buckets with more rows than each row was compared with.
    """
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, began = None, False
        for part in parts:
            if not part.num_rows:
                continue
            now = pa.Table.from_batches([part])
            if not began:
                yield _edge(now.slice(0, reach))
                began = True
            both = pa.concat_tables([held, now]) if held is not None else now
            a, b, first = neighbours(_columns(both), reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array(first), *(pa.nulls(len(a), t) for t in _EDGE)],
                _NAMES)
            yield _edge(_crowded(both, reach))
            held = both.slice(max(0, len(both) - reach))
        if held is not None:
            yield _edge(held)
    return batches


def _crowded(rows: pa.Table, reach: int) -> pa.Table:
    """The buckets that hold more than ``reach`` of these sorted rows, without ids."""
    starts, sizes = _buckets(_columns(rows))
    chosen = rows.take(starts[sizes > reach])
    return chosen.set_column(chosen.column_names.index("id"), "id", pa.nulls(len(chosen), pa.int64()))


_EDGE = [pa.int32(), *[pa.int64()] * 5]
_NAMES = ["a", "b", "first", "tree", "k1", "k2", "s1", "s2", "id"]


def _edge(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    n = len(rows)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_()),
         *(rows[c].combine_chunks() if rows[c].num_chunks != 1 else rows[c].chunk(0)
           for c in _NAMES[3:])], _NAMES)


def candidate_pairs(described: DataFrame, reach: int = 16) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of ids that the forest finds similar, and whether to check them
    ``first``; and ``crowd`` and ``id`` of all rows in buckets that hold more than ``reach``
    others, where pairs are missing. ``described`` has ``id`` (long, unique) and ``signature``."""
    trees = described.select("id", "signature").mapInArrow(
        _tree_rows, "tree int, k1 long, k2 long, s1 long, s2 long, id long")
    order = ["tree", "k1", "k2", "id"]
    schema = "a long, b long, first boolean, tree int, k1 long, k2 long, s1 long, s2 long, id long"
    folder = run_dir(described.sparkSession, "forest")
    found = write_parquet(trees.repartitionByRange(*order).sortWithinPartitions(*order)
                          .mapInArrow(_pairs(reach), schema), folder)
    # Few rows per partition are left to compare across partitions, so one task sorts them.
    edges = (found.filter("a is null and id is not null").select("tree", "k1", "k2", "s1", "s2", "id").distinct()
             .coalesce(1).sortWithinPartitions(*order).mapInArrow(_pairs(reach), schema))
    edges = write_parquet(edges, f"{folder}-edges")
    both = found.union(edges)
    pairs = both.filter("a is not null").groupBy("a", "b").agg(F.max("first").alias("first"))
    full = write_parquet(both.filter("a is null and id is null").select("tree", "k1").distinct(),
                         f"{folder}-crowded")
    return pairs, trees.join(full, ["tree", "k1"], "left_semi").select(
        F.xxhash64("tree", "k1").alias("crowd"), "id")


def _crowd_links(members: DataFrame, joined: DataFrame, source: DataFrame, width: int, percent: int,
                 folder: str) -> DataFrame:
    """Links in crowded buckets between documents that are not ``joined`` (``node``, ``component``)."""
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [s.tobytes() for s in shingle_sets((t.as_py() for t in part["text"]), width)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "items"])

    members = write_parquet(members.join(joined, members["id"] == joined["node"], "left").select(
        "crowd", "id", F.coalesce("component", "id").alias("component")), f"{folder}/members")
    split = members.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(split.filter("low < high").select("crowd"), "crowd", "left_semi")
    texts = with_key(source, members.select("id").distinct()).dropDuplicates(["id"])
    return crowds.links(members, texts.mapInArrow(batches, "id long, items binary"), percent, folder)


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough.

    ``texts`` has unique ``id`` and ``text``. Texts travel to their pairs, as they are
    smaller than their sets; adaptive joins split a text that has very many pairs.
    """
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            sets = (shingle_sets((t.as_py() for t in part.column(c)), width) for c in ("ta", "tb"))
            for one, two in zip(*sets, strict=True):
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("ta"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("tb"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "ta", "tb")
            .mapInArrow(batches, "a long, b long"))


def near_duplicates(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents that share most of their ``width``-word shingles.

    Two documents are linked if their shingle sets' intersection is at least ``percent`` % of
    their union. Returns one row per input row: ``id_column``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included) and ``kept``
    (whether that is its own). Texts that are null, empty or white space have no shingles and
    no links. Rows with one id count as one document. A row without an id is linked with
    nothing, has no ``component_id`` and is kept.

    Equal sets are grouped first, however many there are, and one document stands for each.
    The forest finds similar pairs among those. A few links per document are confirmed on full
    texts; then only pairs that these did not already join are confirmed too, so a large group
    of near copies costs a few comparisons for each member and loses no link between groups.
    Where a bucket is too crowded for that, all its documents that are not joined yet are compared.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-texts")
    source = documents.select(documents[id_column].cast("long").alias("id"),
                              documents[text].cast("string").alias("text"))
    described = write_parquet(source.mapInArrow(
        _describe, "id long, n_shingles long, print binary, signature binary"),
        f"{folder}/described")
    named = described.filter("id is not null and print is not null")
    groups = named.groupBy("print").agg(F.min("id").alias("node"))
    nodes = write_parquet(groups, f"{folder}/nodes")
    first = named.join(nodes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    pairs, crowded = candidate_pairs(first.dropDuplicates(["id"]))
    pairs = write_parquet(pairs, f"{folder}/pairs")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = write_parquet(with_key(source, ends).dropDuplicates(["id"]), f"{folder}/texts")
    links = write_parquet(confirmed(pairs.filter("first"), texts, width, percent),
                          f"{folder}/links-1")
    # Some rounds join most of each group; the pairs that they leave are merely confirmed too.
    links = shortened(links, rounds=3)
    joined = links.groupBy("a").agg(F.min("b").alias("ca"))
    left, right = joined, joined.select(F.col("a").alias("b"), F.col("ca").alias("cb"))
    rest = (pairs.filter("not first").join(left, "a", "left").join(right, "b", "left")
            .filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")))
    more = write_parquet(confirmed(rest, texts, width, percent), f"{folder}/links-2")
    whole = components(links.union(more))
    missed = _crowd_links(crowded, whole, source, width, percent, f"{folder}/crowds")
    if not missed.isEmpty():
        whole = components(whole.toDF("a", "b").union(missed))
    whole = whole.withColumnRenamed("node", "member")

    known = nodes.join(whole, nodes["node"] == whole["member"], "left").select(
        "print", F.coalesce("component", "node").alias("component"))
    out = described.drop("signature").join(known, "print", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
