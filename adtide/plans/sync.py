"""Jobs that bring a new extract together with what is stored: the scheduled load and its checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.time import MIDNIGHT, report_bounds, utc_day
from adtide.operators import changes as CH
from adtide.operators import merge as MG
from adtide.operators.backfill import missing_ranges
from adtide.operators.entities import latest_by_key
from adtide.operators.events import clean_events, filter_report_range
from adtide.operators.history import snapshot_versions
from adtide.operators.reports import ad_to_campaign
from adtide.plans.load import StagedExtract, scope_accounts
from adtide.schemas import ENTITY_STREAMS, REPORT_STREAMS, STREAMS
from adtide.session import current_run, publish, read_table, run_dir, use_utc, write_parquet

#: Streams whose listings show which records still exist.
LISTED = ("campaigns", "ad_sets", "ads")


def incremental_sync(spark: SparkSession, folder: str, account_ids=None,
                     out_root: str | None = None) -> DataFrame:
    """Load a new extract into the stored tables, from each account's bookmark on.

    Rows at or after the bookmark of their account and stream replace stored rows of the same
    key or are added; nothing is deleted. Rows without a replication key, or of an account
    without a bookmark, always apply. Returns one row per account and stream with its new
    bookmark, which stays where it was if the extract has a rejected page or lacks one.

    A run writes six tables, ``sync_state`` and the quarantine into a new folder and publishes
    them together. Called again with the same ``out_root``, it starts from the last ones;
    otherwise from the tables in ``folder``. Loading an extract twice changes nothing.
    """
    use_utc(spark)
    job = "incremental_sync"
    last = current_run(spark, job, out_root) if out_root else None
    state = read_table(spark, last or folder, "sync_state")
    root = run_dir(spark, job, out_root)
    stage = StagedExtract(spark, scope_accounts(read_table(spark, folder, "api_pages"), account_ids), f"{root}/_extract")
    write_parquet(stage.quarantine(), f"{root}/quarantine.parquet")
    applied = {}
    for name, stream in STREAMS.items():
        rows = write_parquet(MG.selected_rows(stage.table(name), state, name, replication_key=stream.replication_key,
                                              account=stream.account), f"{root}/_applied/{name}")
        applied[name] = rows.select(F.col(stream.account).alias("account_id"),
                                    F.col(stream.replication_key).alias("key"))
        if last:
            rows = MG.upsert_by_key(read_table(spark, last, name), rows, stream.key)
        elif not stream.is_report:
            rows = MG.upsert_by_key(latest_by_key(read_table(spark, folder, name)), rows, stream.key)
        write_parquet(rows, f"{root}/{name}.parquet")
    marks = write_parquet(MG.advanced_bookmarks(applied, state, CH.open_pages(stage.records)), f"{root}/_bookmarks")
    key = F.when(F.col("stream").isin(*REPORT_STREAMS), "start_time").otherwise("updated_at")
    new_state = write_parquet(MG.updated_state(state, marks, key), f"{root}/sync_state.parquet")
    publish(spark, job, root, out_root)
    return marks.join(new_state, ["account_id", "stream"]).select(
        "account_id", "stream", "replication_key", "bookmark", "applied_rows")


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns, ad sets and ads that a new extract adds, changes or no longer lists.

    ``listing_complete`` tells whether a missing id is proof that the record is gone: every page
    of the account's listing is there and readable, and every record in it has an id.
    """
    use_utc(spark)
    stage = StagedExtract(spark, read_table(spark, folder, "api_pages"), run_dir(spark, "extract_changes"), LISTED)
    return reduce(DataFrame.unionByName, [
        changes_of(stage, latest_by_key(read_table(spark, folder, s)), s) for s in LISTED])


def changes_of(stage: StagedExtract, stored: DataFrame, stream: str) -> DataFrame:
    """The changes of one stream against its ``stored`` records, one per id."""
    found = CH.compare(stored, stage.table(stream), stage.decoded(stream))
    complete = CH.complete_listings(stage.records, stage.decoded(stream), stream).withColumn("c", F.lit(True))
    return found.join(complete, "account_id", "left").select(
        F.lit(stream).alias("stream"), "id", "account_id", "change", "changed_columns",
        F.coalesce("c", F.lit(False)).alias("listing_complete"))


def snapshot_history(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Every version of accounts, campaigns, ad sets and ads, over stored fetches and a new extract.

    A record that a complete listing no longer shows ends with that listing; accounts are never
    taken as removed. Writes a history table per stream with all columns of its records, and
    returns what they have in common.
    """
    use_utc(spark)
    root = run_dir(spark, "snapshot_history", out_root)
    stage = StagedExtract(spark, read_table(spark, folder, "api_pages"), f"{root}/_extract", ENTITY_STREAMS)
    listed_at = stage.records.groupBy("stream", "account_id").agg(F.max("fetched_at").alias("gone_at"))
    written = []
    for name in ENTITY_STREAMS:
        stored = read_table(spark, folder, name)
        gone = spark.createDataFrame([], "id string, gone_at timestamp")
        if name in LISTED:
            gone = changes_of(stage, latest_by_key(stored), name).where("change = 'missing' and listing_complete").join(
                listed_at, ["stream", "account_id"]).select("id", "gone_at")
        history = write_parquet(snapshot_versions(stored, stage.table(name), gone), f"{root}/{name}.parquet")
        written.append(history.select(F.lit(name).alias("stream"), "id", "valid_from", "valid_to", "changed_columns",
                                      "removed"))
    publish(spark, "snapshot_history", root, out_root)
    return reduce(DataFrame.unionByName, written)


def report_backfill(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Date ranges to request again: active days of ads and campaigns without a delivered report.

    A day is active when the event log would give it a report row. Ranges are as few as can be
    without asking for a delivered day again.
    """
    use_utc(spark)
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns, pages = (
        read_table(spark, folder, t) for t in ("ad_events", "ads", "ad_sets", "campaigns", "api_pages"))
    # An event's copies fall on one day, so they need not be removed.
    days = clean_events(filter_report_range(events, start, end)).select("ad_id", utc_day(F.col("ts")).alias("day")).distinct()
    by_campaign = days.join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id")
    active = days.join(ads, days["ad_id"] == ads["id"], "left_semi").select(
        F.lit("AD").alias("entity_type"), F.col("ad_id").alias("entity_id"), "day").union(
        by_campaign.select(F.lit("CAMPAIGN"), "campaign_id", "day"))
    stage = StagedExtract(spark, pages, run_dir(spark, "report_backfill"),
                          ["ads", "campaigns", *REPORT_STREAMS])
    delivered = reduce(DataFrame.unionByName, [stage.kept(s).select(
        F.lit(STREAMS[s].entity_type).alias("entity_type"), "entity_id", utc_day(F.col("start_time")).alias("day"))
        for s in REPORT_STREAMS])
    owners = reduce(DataFrame.unionByName, [
        latest_by_key(df.select("id", "_account_id", "_fetched_at")).select(
            F.lit(kind).alias("entity_type"), F.col("id").alias("entity_id"), F.col("_account_id").alias("account_id"))
        for df, kind in ((ads, "AD"), (campaigns, "CAMPAIGN"))])
    return missing_ranges(active, delivered).join(owners, ["entity_type", "entity_id"]).select(
        "entity_type", "entity_id", "account_id", F.date_format("first_day", MIDNIGHT).alias("report_start"),
        F.date_format("last_day", MIDNIGHT).alias("report_end"), "missing_days")
