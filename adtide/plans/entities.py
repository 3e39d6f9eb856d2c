"""Jobs over landed entity tables: current records, hierarchy, history, maps, merges, sinks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.time import render_bound, report_bounds
from adtide.operators import entities as EN
from adtide.operators import history as HI
from adtide.operators import merge as MG
from adtide.operators import transforms as TR
from adtide.plans import load as LD
from adtide.schemas import STREAMS
from adtide.session import current_run, publish, read_table, run_dir, use_utc, write_parquet
from adtide.sources import sinks as SK
from adtide.vocab import GRANULARITY, METRIC_NAMES


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ads reduced to one row per id, the latest fetch winning."""
    (ads,) = _tables(spark, folder, "ads")
    return EN.latest_by_key(ads)


def order_by_replication_key(spark: SparkSession, folder: str) -> DataFrame:
    """Current campaigns numbered in ascending ``updated_at`` order, ties by id."""
    (campaigns,) = _tables(spark, folder, "campaigns")
    return EN.order_by_replication_key(campaigns)


def join_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed ad resolved to its ad set, campaign and account."""
    ads, ad_sets, campaigns = _tables(spark, folder, "ads", "ad_sets", "campaigns")
    return EN.join_hierarchy(ads, ad_sets, campaigns)


def orphan_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Ad sets and ads whose parent is null or not listed."""
    ads, ad_sets, campaigns = _tables(spark, folder, "ads", "ad_sets", "campaigns")
    return EN.orphan_entities(ads, ad_sets, campaigns)


def account_hierarchy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current campaigns, ad sets, ads and active ads per listed account."""
    accounts, campaigns, ad_sets, ads = _tables(spark, folder, "ad_accounts", "campaigns",
                                                "ad_sets", "ads")
    return EN.account_hierarchy_summary(accounts, campaigns, ad_sets, ads)


def budget_currency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current ad sets whose budget currency is not their account's."""
    ad_sets, accounts = _tables(spark, folder, "ad_sets", "ad_accounts")
    return EN.budget_currency_mismatch(ad_sets, accounts)


def ad_set_targeting_long(spark: SparkSession, folder: str) -> DataFrame:
    """Current ad sets' targeting as (ad set, dimension, value) rows."""
    (ad_sets,) = _tables(spark, folder, "ad_sets")
    return EN.ad_set_targeting_long(ad_sets)


def report_requests(spark: SparkSession, folder: str, start_date=None,
                    end_date=None) -> DataFrame:
    """One daily report request per listed ad and campaign, with all 22 metric names."""
    start, end = report_bounds(start_date, end_date)
    ads, campaigns = _tables(spark, folder, "ads", "campaigns")
    return report_request_rows(ads, campaigns, start, end)


def report_request_rows(ads: DataFrame, campaigns: DataFrame, start: _dt.date,
                        end: _dt.date) -> DataFrame:
    """Request rows for the latest record of every listed ad and campaign."""
    fields = F.array(*[F.lit(m) for m in METRIC_NAMES])

    def rows(df: DataFrame, entity_type: str) -> DataFrame:
        latest = EN.latest_by_key(df.select("id", "_account_id", "_fetched_at"))
        return latest.select(
            F.lit(entity_type).alias("entity_type"), F.col("id").alias("entity_id"),
            F.lit(entity_type).alias("entity_ids_type"), F.col("_account_id").alias("account_id"),
            F.lit(render_bound(start)).alias("report_start"),
            F.lit(render_bound(end)).alias("report_end"),
            F.lit(GRANULARITY).alias("granularity"), fields.alias("fields"))

    return rows(ads, "AD").unionByName(rows(campaigns, "CAMPAIGN"))


def entity_version_history(spark: SparkSession, folder: str,
                           out_root: str | None = None) -> DataFrame:
    """Version intervals of each ad from repeated fetches, written as a history table."""
    (ads,) = _tables(spark, folder, "ads")
    history = HI.version_history(ads)
    return write_parquet(history, f"{run_dir(spark, 'entity_version_history', out_root)}/history")


def duplicate_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Entities fetched more than once, with versions and the columns that changed."""
    campaigns, ad_sets, ads = _tables(spark, folder, "campaigns", "ad_sets", "ads")
    return HI.audit_streams([("campaigns", campaigns), ("ad_sets", ad_sets), ("ads", ads)])


# The field selection checked for the ad stream.
CATALOG_FIELDS = ("name", "status", "call_to_action.clickthrough_url")


def select_catalog(spark: SparkSession, folder: str,
                   fields: Sequence[str] = CATALOG_FIELDS) -> DataFrame:
    """Chosen ad fields (nested members included); the key always stays."""
    (ads,) = _tables(spark, folder, "ads")
    return TR.select_catalog(ads, fields)


def stream_map(spark: SparkSession, folder: str) -> DataFrame:
    """The account stream map: drop closed accounts, rename, drop and mask fields."""
    (accounts,) = _tables(spark, folder, "ad_accounts")
    return TR.stream_map(accounts, where="status IS NULL OR status <> 'CLOSED'",
                         rename={"name": "account_name"}, drop=["billing_address"],
                         mask=["tax_id"], add={"name_length": "char_length(name)"})


def post_process(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped record hook over the ad stream: every record unchanged."""
    (ads,) = _tables(spark, folder, "ads")
    return TR.post_process(ads)


def upsert_by_key(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge the newly decoded campaign extract into the stored campaigns by id."""
    (campaigns,) = _tables(spark, folder, "campaigns")
    new = LD.load_campaigns(spark, folder)
    merged = MG.upsert_by_key(EN.latest_by_key(campaigns), new)
    return write_parquet(merged, f"{run_dir(spark, 'upsert_by_key', out_root)}/campaigns")


def upsert_ads(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge the new extract's ads into the stored ad table; write it to a new folder."""
    (ads,) = _tables(spark, folder, "ads")
    new = LD.load_ads(spark, folder)
    merged = MG.upsert_by_key(EN.latest_by_key(ads), new)
    return write_parquet(merged, f"{run_dir(spark, 'upsert_ads', out_root)}/ads")


def incremental_bookmark(spark: SparkSession, folder: str,
                         lookback: _dt.timedelta = _dt.timedelta(0),
                         out_root: str | None = None) -> DataFrame:
    """Rows changed since each account's bookmark (less a lookback) and the new bookmarks.

    Writes the selected rows of each stream, the bookmarks and a full ``sync_state``. Called
    again with the same ``out_root``, it goes on from the state written there; otherwise it
    starts from the one in ``folder``.
    """
    campaigns, ad_sets, ads, state = _tables(spark, folder, "campaigns", "ad_sets", "ads",
                                             "sync_state")
    last = current_run(spark, "incremental_bookmark", out_root) if out_root else None
    state = read_table(spark, last, "sync_state") if last else state
    root = run_dir(spark, "incremental_bookmark", out_root)
    selected = {stream: write_parquet(MG.selected_rows(df, state, stream, lookback),
                                      f"{root}/selected/{stream}")
                for stream, df in (("campaigns", campaigns), ("ad_sets", ad_sets), ("ads", ads))}
    stored = write_parquet(MG.new_bookmarks(selected, state), f"{root}/bookmarks")
    write_parquet(MG.updated_state(state, stored), f"{root}/sync_state.parquet")
    publish(spark, "incremental_bookmark", root, out_root)
    return stored


def _campaign_fields() -> list[str]:
    return [f.name for f in STREAMS["campaigns"].schema.fields]


def sink_jsonl(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Current campaigns written as JSON lines, read back."""
    (campaigns,) = _tables(spark, folder, "campaigns")
    current = EN.latest_by_key(campaigns)
    run = run_dir(spark, "sink_jsonl", out_root)
    back = SK.sink_jsonl(current, f"{run}/campaigns")
    publish(spark, "sink_jsonl", run, out_root)
    return back


def sink_record_messages(spark: SparkSession, folder: str,
                         out_root: str | None = None) -> DataFrame:
    """Current campaigns exported as record message lines, read back."""
    (campaigns,) = _tables(spark, folder, "campaigns")
    current = EN.latest_by_key(campaigns)
    run = run_dir(spark, "sink_record_messages", out_root)
    back = SK.sink_record_messages(current, "campaigns", _campaign_fields(), f"{run}/campaigns")
    publish(spark, "sink_record_messages", run, out_root)
    return back


def sink_warehouse(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Current ads loaded as a warehouse table of id, JSON record and fetch time."""
    (ads,) = _tables(spark, folder, "ads")
    current = EN.latest_by_key(ads)
    rows = SK.warehouse_rows(current, ["id"], [f.name for f in STREAMS["ads"].schema.fields])
    run = run_dir(spark, "sink_warehouse", out_root)
    back = SK.sink_warehouse(rows, f"{run}/ads")
    publish(spark, "sink_warehouse", run, out_root)
    return back
