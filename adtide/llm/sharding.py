"""Shards of equal bytes from a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.session import run_dir, write_parquet

#: A row's place along a dimension: 18 bits of its value, 27 of its text, 18 of its id.
_VALUE, _TEXT, _ID = 18, 27, 18
_STEP = 15


def text_order(column: Column) -> Column:
    """A number that sorts strings by their first four bytes, and tells longer ones apart."""
    start = F.rpad(F.encode(column, "UTF-8"), F.lit(4), F.lit("\x00").cast("binary"))
    return (F.conv(F.hex(start), 16, 10).cast("long") * 2 ** 20 + F.pmod(F.xxhash64(column), F.lit(2 ** 20))).cast("double")


def shards(documents: DataFrame, dimensions: dict[str, Column], count: int, text: str = "text",
           id_column: str = "doc_id") -> DataFrame:
    """Cut documents into ``count`` shards of nearly equal bytes with related metadata.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text, 0 if null, plus 1),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard). Null
    metadata sorts first. Equal texts stay together, placed by the smallest metadata that any of
    them has, unless they hold over half a percent of what is cut and the cut has to go through
    them for balance. An empty table gives no rows.

    ``dimensions`` are numeric columns. Starting with all documents, each part is cut along the
    dimension in which it is widest (relative to the whole), at the weighted median of bytes, or
    where the sizes match if it holds an odd number of shards. The median comes from sums over
    ranges of places, refined until one range holds almost nothing; ties are broken by text and
    then by id, so a value or a text that most rows share is cut as evenly as any other.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "shards")
    names = [f"d{i}" for i in range(len(dimensions))]
    content = F.coalesce(documents[text], F.lit(""))
    rows = documents.select(
        documents[id_column].alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("h"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        *(d.cast("double").alias(n) for n, d in zip(names, dimensions.values(), strict=True)),
        F.lit(0).alias("shard"), F.lit(count).alias("n"))
    rows = write_parquet(rows, f"{folder}/rows")
    copied = rows.groupBy("h").agg(F.count("*").alias("copies"), *(F.min(n).alias(f"{n}_all") for n in names))
    own = [F.when(F.col("copies").isNull(), F.col(n)).otherwise(F.col(f"{n}_all")).alias(n) for n in names]
    rows = write_parquet(rows.join(copied.filter("copies > 1"), "h", "left").select(
        *(c for c in rows.columns if c not in names), *own), f"{folder}/level-0")
    low = {n: F.min(n).alias(f"{n}_low") for n in names}
    high = {n: F.max(n).alias(f"{n}_high") for n in names}
    whole = rows.agg(*low.values(), *high.values()).first()
    width = {n: (whole[f"{n}_high"] or 0) - (whole[f"{n}_low"] or 0) or 1.0 for n in names}
    level = 0
    while count > 1 << level:
        level += 1
        rows = write_parquet(_cut(rows, names, width), f"{folder}/level-{level}")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("c"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(first, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot")))


def _cut(rows: DataFrame, names: list[str], width: dict[str, float]) -> DataFrame:
    """Cut every part that holds more than one shard in two."""
    parts = rows.filter("n > 1").groupBy("shard", "n").agg(
        F.sum("size").alias("bytes"), *(F.min(n).alias(f"{n}_low") for n in names),
        *(F.max(n).alias(f"{n}_high") for n in names))
    spans = [F.struct(((F.col(f"{n}_high") - F.col(f"{n}_low")) / width[n]).alias("span"),
                      F.lit(-i).alias("first"), F.lit(n).alias("name"),
                      F.col(f"{n}_low").alias("low"), F.col(f"{n}_high").alias("high"))
             for i, n in enumerate(names)]
    widest = F.array_max(F.array(*spans))
    # The shares on the two sides are as the numbers of shards that they will hold.
    goal = F.floor(F.col("bytes") * F.floor(F.col("n") / 2) / F.col("n"))
    parts = parts.select("shard", widest.alias("w"), goal.alias("goal"), "bytes")
    parts = parts.select("shard", "w.name", "w.low", "w.high", "goal", "bytes")
    value = F.coalesce(*(F.when(F.col("name") == n, F.col(n)) for n in names))
    scaled = F.coalesce(F.try_divide(value - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    place = (F.shiftleft((scaled * ((1 << _VALUE) - 1)).cast("long"), _TEXT + _ID)
             .bitwiseOR(F.shiftleft(F.shiftrightunsigned("h", 64 - _TEXT), _ID))
             .bitwiseOR(F.shiftrightunsigned(F.xxhash64("id", "row"), 64 - _ID)))
    # There are never more parts than shards. A join on the shard alone would put one in a task.
    placed = rows.join(F.broadcast(parts), "shard", "left").withColumn(
        "place", F.when(F.col("name").isNotNull(), place))
    # (part, start of the range the cut lies in, bytes before it), refined step by step.
    open_ranges: dict[int, tuple[int, int]] = {}
    done: dict[int, int] = {}
    shift = _VALUE + _TEXT + _ID
    while shift > 0:
        step = min(_STEP, shift)
        known = F.lit(True)
        before = F.lit(0)
        if open_ranges:
            known = F.lit(False)
            for shard, (start, sum_before) in open_ranges.items():
                here = F.col("shard") == shard
                known |= here & (F.shiftrightunsigned("place", shift) == start)
                before = F.when(here, F.lit(sum_before)).otherwise(before)
        shift -= step
        sums = (placed.filter(F.col("place").isNotNull() & known)
                .groupBy("shard", F.shiftrightunsigned("place", shift).alias("range"))
                .agg(F.sum("size").alias("sum"), F.first("goal").alias("goal"),
                     F.first("bytes").alias("bytes")))
        upto = Window.partitionBy("shard").orderBy("range").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        hit = (sums.withColumn("upto", before + F.sum("sum").over(upto)).filter("upto >= goal")
               .groupBy("shard").agg(F.min(F.struct("range", "upto", "sum", "bytes", "goal")).alias("hit"))
               .collect())  # one row per part
        open_ranges = {}
        for shard, (at, reached, size, total, goal) in hit:
            if size * 4096 <= total or not shift or (shift <= _ID and size * 200 <= total):
                with_it = reached - goal < goal - (reached - size)
                done[shard] = ((at + with_it) << shift) - 1
            else:
                open_ranges[shard] = (at, reached - size)
        if not open_ranges:
            break
    last = F.lit(None).cast("long")
    for shard, place_of_cut in done.items():
        last = F.when(F.col("shard") == shard, F.lit(place_of_cut)).otherwise(last)
    left = F.floor(F.col("n") / 2).cast("int")
    upper = F.col("place") > last
    return placed.select(
        *[c for c in rows.columns if c not in ("shard", "n")],
        F.when(upper, F.col("shard") + left).otherwise(F.col("shard")).alias("shard"),
        F.when(upper, F.col("n") - left).when(F.col("n") > 1, left).otherwise(F.col("n")).alias("n"))
