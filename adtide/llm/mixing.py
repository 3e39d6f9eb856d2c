"""Mixing document sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.session import run_dir, write_parquet

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], most_epochs: int = 3) -> DataFrame:
    """Share the total size among sources by weight.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources take ``weights`` in
    turn, by code point with null last. No target exceeds ``most_epochs`` times its source; what
    is over goes to the others by weight. Adds ``target`` (double).
    """
    # One row per source, so one task may order them all.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sizes = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    # Sources reach their cap in order of cap per weight. The share per weight is what is
    # left over from those that have, spread over the rest, at the first that stays under.
    most = F.col("source_size") * F.lit(float(most_epochs))
    by_cap = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(so_far), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0))
    shared = sizes.withColumn("share", left / rest)
    fits = F.when(F.col("share") <= most / F.col("weight"), F.col("share"))
    first = F.first(fits, ignorenulls=True).over(everything)
    return (shared.withColumn("share", F.coalesce(first, F.lit(float("inf"))))
            .withColumn("target", F.least(most, F.col("share") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: list[int], text: str = "text", id_column: str = "doc_id",
        source: str = "source", most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``id_column``, ``size`` (words of the text, 0 if null), ``source_size`` and
    ``target`` of the document's source, and ``taken``. A source whose target exceeds its size
    is taken whole as often as fits; the rest comes from its documents in a random order that
    is the same in every run, up to the exact target, so one document per source may be taken
    in part. Null is a source like any other. Rows that are equal in id and text are taken
    alike. A source without words has a target of 0.

    Documents get hash-random keys. Ranges of keys are summed within each source, a prefix sum
    over the ranges finds the one in which the target is reached, and only its documents are
    sorted. Texts are read once and never shuffled, and a source with most of the rows has as
    many more ranges.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "mix")
    sized = write_parquet(documents.select(
        documents[id_column].alias("id"), documents[source].alias("source"),
        F.coalesce(F.regexp_count(documents[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), documents[id_column], F.crc32(documents[text])).alias("key")),
        f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("rows"))
    targets = source_targets(sources, weights, most_epochs)
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
    targets = targets.withColumn("epochs", F.coalesce(whole, F.lit(0)))
    targets = write_parquet(targets.withColumn(
        "rest", budget - F.col("epochs") * F.col("source_size")), f"{folder}/targets")

    # About 4096 documents to a range, so that both steps stay small.
    bits = max(4, (sized.count() // 4096).bit_length())
    ranged = sized.withColumn("range", F.shiftright("key", 64 - bits))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("sum"))
    before = (Window.partitionBy("source").orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    t = targets.select(F.col("source").alias("s"), "rest")
    cut = (sums.join(t, F.col("source").eqNullSafe(F.col("s")))
           .filter("before < rest and before + sum >= rest")
           .select("s", F.col("range").alias("r"), "before", "rest"))
    inside = ranged.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    running = (Window.partitionBy("source").orderBy("key", "id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (inside.withColumn("upto", F.col("before") + F.sum("size").over(running))
            .filter("upto >= rest").groupBy("source")
            .agg(F.min(F.struct("key", "id", (F.col("size") - F.col("upto") + F.col("rest"))
                                .alias("part"))).alias("cut"))
            .select(F.col("source").alias("cut_source"), "cut"))
    plan = (targets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("s"), "source_size", "target", "epochs", "cut"))
    at, cut_at = F.struct("key", "id"), F.struct("cut.key", "cut.id")
    extra = (F.when(F.col("cut").isNull(), 0).when(at < cut_at, F.col("size"))
             .when(at == cut_at, F.col("cut.part")).otherwise(0))
    # One source may hold most rows: its row of the plan is repeated, so they stay spread out.
    plan = plan.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(63))))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("s"))
                       & (F.pmod("key", F.lit(64)) == F.col("spread")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, weights: list[int], text: str = "text",
                    id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix, whole, each as often as :func:`mix` takes it.

    A document taken in part comes once more if at least half of it is. Documents without
    words come never.
    """
    taken = mix(documents, weights, text, id_column, source).filter("size > 0").groupBy(
        F.col(id_column).alias("id")).agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies"))
    # Documents travel as one column each, so their own column names can't clash.
    rows = documents.select(F.struct("*").alias("document"), documents[id_column].alias("own"))
    return (rows.filter(F.regexp_like(documents[text], F.lit(WORD)))
            .join(taken.filter("copies > 0"), F.col("own").eqNullSafe(F.col("id")))
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
