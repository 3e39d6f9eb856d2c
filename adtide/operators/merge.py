"""Merging extracts into stored tables, and incremental selection by bookmark."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(stored: DataFrame, new: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Stored rows whose key the new side lacks, plus every new row: the new version wins.

    Both sides must already hold one row per key. Nothing is deleted, and merging the
    same new side again changes nothing; null key values are equal. The anti-join shuffles both
    sides on the key (or broadcasts the new side when adaptive execution measures it small).
    """
    keys = new.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    same = reduce(Column.__and__, [stored[k].eqNullSafe(keys[f"_new_{k}"]) for k in key])
    kept = stored.join(keys, same, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def selected_rows(df: DataFrame, sync_state: DataFrame, stream: str,
                  lookback: _dt.timedelta = _dt.timedelta(0),
                  replication_key: str = "updated_at", account: str = "_account_id") -> DataFrame:
    """The rows of one stream selected by its accounts' bookmarks, all columns kept."""
    st = (sync_state.where(F.col("stream") == stream)
          .select(F.col("account_id").alias("_acct"), "bookmark")
          .dropDuplicates(["_acct"]))
    joined = df.join(st, df[account] == st["_acct"], "left")
    keep = (F.col("bookmark").isNull() | F.col(replication_key).isNull()
            | (F.col(replication_key) >= F.col("bookmark") - F.lit(lookback)))
    return joined.where(keep).drop("_acct", "bookmark")


def new_bookmarks(selected: Mapping[str, DataFrame], sync_state: DataFrame,
                  replication_key: str = "updated_at") -> DataFrame:
    """Bookmarks after loading the ``selected`` rows of each stream.

    One row per (account_id, stream) that has a stored state or a selected row;
    ``new_bookmark`` is the greatest of the old bookmark and the selected keys.
    """
    state = sync_state.where(F.col("stream").isin(*selected)).select(
        "account_id", "stream", "bookmark").dropDuplicates(["account_id", "stream"])
    keys = reduce(DataFrame.unionByName, [
        df.select(F.col("_account_id").alias("account_id"), F.lit(stream).alias("stream"),
                  F.col(replication_key).alias("_key")) for stream, df in selected.items()])
    per_account = keys.groupBy("account_id", "stream").agg(
        F.count(F.lit(1)).alias("selected_rows"), F.max("_key").alias("_max"))
    marks = per_account.join(state, ["account_id", "stream"], "full_outer")
    return marks.select(
        "account_id", "stream",
        F.coalesce(F.col("selected_rows"), F.lit(0)).cast("long").alias("selected_rows"),
        F.greatest(F.col("bookmark"), F.col("_max")).alias("new_bookmark"))


def advanced_bookmarks(applied: Mapping[str, DataFrame], sync_state: DataFrame, held: DataFrame) -> DataFrame:
    """Bookmarks after rows were applied, held back where the extract may lack some.

    ``applied`` has ``account_id`` and ``key`` (the replication key) of each stream's rows;
    ``held`` the ``account_id`` and ``stream`` whose bookmark stays, as a later extract may still
    bring rows that this one missed. One row per account and stream with a state or a row.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select("account_id", F.lit(stream).alias("stream"), "key") for stream, df in applied.items()])
    found = rows.groupBy("account_id", "stream").agg(F.count("*").alias("applied_rows"), F.max("key").alias("top"))
    state = sync_state.where(F.col("stream").isin(*applied)).select("account_id", "stream", "bookmark")
    both = found.join(state.distinct(), ["account_id", "stream"], "full_outer").join(
        held.withColumn("held", F.lit(True)), ["account_id", "stream"], "left")
    return both.select(
        "account_id", "stream",
        F.when(F.col("held"), F.col("bookmark")).otherwise(F.greatest("bookmark", "top")).alias("new_bookmark"),
        F.coalesce("applied_rows", F.lit(0)).alias("applied_rows"))


def updated_state(sync_state: DataFrame, bookmarks: DataFrame,
                  replication_key: str | Column = "updated_at") -> DataFrame:
    """``sync_state`` with the new bookmarks: what the next incremental run starts from.

    Rows of other streams stay as they are; an account's first bookmark adds a row, with the
    given replication key (a name, or an expression over ``stream``).
    """
    if isinstance(replication_key, str):
        replication_key = F.lit(replication_key)
    new = bookmarks.select("account_id", "stream", "new_bookmark", F.lit(True).alias("_new"))
    old = sync_state.dropDuplicates(["account_id", "stream"])
    moved = F.col("_new") & ~F.col("new_bookmark").eqNullSafe(F.col("bookmark"))
    return old.join(new, ["account_id", "stream"], "full_outer").select(
        "account_id", "stream",
        F.coalesce("replication_key", replication_key).alias("replication_key"),
        F.when(F.col("_new"), F.col("new_bookmark")).otherwise(F.col("bookmark")).alias("bookmark"),
        F.when(moved | F.col("updated_at").isNull(), F.current_timestamp())
         .otherwise(F.col("updated_at")).alias("updated_at"))
