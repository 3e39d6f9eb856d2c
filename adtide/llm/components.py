"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import run_dir, write_parquet


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two long columns ``a`` and ``b``. Direction, repeats, self-links and nulls
    don't matter; nodes without a link to another node are not returned.

    Links are rewired until every component is a star around its smallest node, which takes
    about log2 of the longest path in rounds. Each round's links are written to the shared
    folder, so lineage stays short and a lost executor costs one round at most.
    """
    before = None
    for links in _rounds(links, max_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def shortened(links: DataFrame, rounds: int) -> DataFrame:
    """Links ``a`` > ``b`` with the same components as ``links`` but shorter paths."""
    return list(_rounds(links, rounds))[-1]


def _rounds(links: DataFrame, rounds: int) -> Iterator[DataFrame]:
    """The links after each round: first each node passes its smallest neighbour to its
    larger ones, then to its smaller ones."""
    folder = run_dir(links.sparkSession, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_parquet(links.distinct(), f"{folder}/round-0")
    for number in range(1, rounds + 1):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = (both.join(least, both["a"] == least["k"]).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # The least smaller neighbour of each node; a node links to it, and so do the others.
        small = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        moved = (large.join(small, large["a"] == small["k"]).filter("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = write_parquet(moved.union(small.select("k", "m")).distinct(), f"{folder}/round-{number}")
        yield links
