"""Fetch history of landed entities: version intervals and refetch audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.operators.changes import comparable, differing


def versions(df: DataFrame, key: str = "id", at: str = "_fetched_at") -> DataFrame:
    """One row per run of equal consecutive fetches of a key, with what changed and when.

    Copies (equal key and fetch time) collapse first. A version starts at a key's first
    fetch and wherever any column other than the fetch time differs from the previous
    fetch (nulls equal, nested values compared whole). Its ``valid_from`` takes the place of the
    fetch time, ``valid_to`` is the next version's start, and ``changed_columns`` are sorted and
    empty for the first. A column ``_compared``, a struct of the values to compare, may stand in
    for the columns themselves.
    """
    values = [c for c in df.columns if c not in (at, "_compared")]
    own = [c for c in values if c != key]
    if "_compared" not in df.columns:
        df = df.withColumn("_compared", F.struct(*own))
    by_time = Window.partitionBy(key).orderBy(at)
    before, now = F.col("_prev"), F.col("_compared")
    starts = df.dropDuplicates([key, at]).withColumn("_prev", F.lag("_compared").over(by_time)).where(
        before.isNull() | ~before.eqNullSafe(now))
    changed = F.when(before.isNull(), F.array().cast("array<string>")).otherwise(differing(before, now, own))
    return starts.select(*values, F.col(at).alias("valid_from"), F.lead(at).over(by_time).alias("valid_to"),
                         changed.alias("changed_columns"))


def version_history(df: DataFrame, key: str = "id", at: str = "_fetched_at") -> DataFrame:
    """The :func:`versions` of each key; ``is_current`` marks the last one."""
    return versions(df, key, at).drop("changed_columns").withColumn("is_current", F.col("valid_to").isNull())


def snapshot_versions(stored: DataFrame, new: DataFrame, gone: DataFrame) -> DataFrame:
    """Versions of each ``id`` over stored fetches and a new extract, ended where it left the listing.

    Of a stored and a new row fetched at the same time, the new one counts. ``gone`` has the
    ``id`` and ``gone_at`` of records no longer listed; the last version of one ends then, and has
    ``removed`` set, unless the record was fetched at that time or later.
    """
    series = stored.join(new, ["id", "_fetched_at"], "left_anti").select(*new.columns).unionByName(new)
    last = series.groupBy("id").agg(F.max("_fetched_at").alias("last_at"))
    ended = gone.join(last, "id").where("last_at < gone_at").select("id", "gone_at")
    same = comparable(series.withColumn("_targets", F.col("targets"))) if "targets" in series.columns else series
    same = same.withColumn("_compared", F.struct(*[c for c in new.columns if c not in ("id", "_fetched_at")]))
    if "targets" in series.columns:
        same = same.withColumn("targets", F.col("_targets")).drop("_targets")
    return versions(same).join(ended, "id", "left").select(
        *[c for c in new.columns if c != "_fetched_at"], "valid_from",
        F.coalesce("valid_to", "gone_at").alias("valid_to"), "changed_columns",
        (F.col("valid_to").isNull() & F.col("gone_at").isNotNull()).alias("removed"))


def fetch_audit(df: DataFrame, stream: str, key: str = "id",
                at: str = "_fetched_at") -> DataFrame:
    """Keys fetched at least twice: fetches, distinct versions, first/last fetch, changed columns."""
    values = [c for c in df.columns if c not in (key, at)]
    aggs = [F.count_distinct(at).alias("fetches"),
            F.count_distinct(F.struct(*[F.col(c) for c in values])).alias("versions"),
            F.min(at).alias("first_fetched_at"), F.max(at).alias("last_fetched_at")]
    # A column changed if its least and greatest value differ; a distinct count of each column
    # would shuffle every row once per column. In a struct, null is a value of its own.
    wrapped = {c: F.struct(F.col(c)) for c in sorted(values)}
    aggs.append(F.array_compact(F.array(*[
        F.when(~F.min(v).eqNullSafe(F.max(v)), F.lit(c)) for c, v in wrapped.items()])).alias("changed"))
    per_key = df.groupBy(key).agg(*aggs).where(F.col("fetches") >= 2)
    return per_key.select(F.lit(stream).alias("stream"), F.col(key).alias("id"), "fetches",
                          "versions", "first_fetched_at", "last_fetched_at",
                          F.col("changed").alias("changed_columns"))


def audit_streams(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for stream, df in tables:
        part = fetch_audit(df, stream)
        out = part if out is None else out.unionByName(part)
    return out
