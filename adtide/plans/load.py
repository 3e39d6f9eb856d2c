"""Load jobs: decode stored pages, validate, keep the latest record per key, write tables.

Every body is parsed once: its records are stored by stream in the run folder, with what is
to know about their page. Each stream is typed once from there into a staged table (typed
columns, lineage and reason codes), from which the accepted table and the quarantine are
derived. A lost executor only costs a stage's missing files. Report rows are kept only for
entities accepted from the same extract (a left-semi join on the entity id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.stats import metric_value
from adtide.functions.time import utc_day
from adtide.operators.entities import DECODED_ORDER, join_hierarchy, latest_by_key
from adtide.schemas import ENTITY_STREAMS, REPORT_STREAMS, STREAMS
from adtide.session import publish, read_table, run_dir, use_utc, write_parquet
from adtide.sources import pages as P
from adtide.vocab import METRIC_NAMES

QUARANTINE_COLUMNS = ("stream", "account_id", "entity_id", "fetched_at", "page_no", "pos",
                      "reasons", "text")


def scope_accounts(pages: DataFrame, account_ids: Sequence[str] | None) -> DataFrame:
    """Pages of the given accounts only (exact match); ``None`` keeps every account.

    An empty list is an error: an extract must name at least one account.
    """
    if account_ids is None:
        return pages
    ids = sorted(set(account_ids))
    if not ids:
        raise ValueError("account_ids is empty: name at least one ad account")
    return pages.where(F.col("account_id").isin(*ids))


def table_columns(stream: str) -> list[str]:
    """Columns of a stream's loaded table."""
    lineage = ["_fetched_at"] if stream == "ad_accounts" else ["_account_id", "_fetched_at"]
    return P.stored_columns(stream) + lineage


class StagedExtract:
    """An extract's records, stored by stream and typed once in a run folder."""

    def __init__(self, spark: SparkSession, pages: DataFrame, root: str,
                 streams: Sequence[str] | None = None):
        """With ``streams``, only their pages are read."""
        self.spark, self.root = spark, root
        # Few streams, and records too wide to shuffle: each task writes its own files.
        self.records = write_parquet(P.page_records(pages, streams), f"{root}/_records", ["stream"],
                                     rebalance=False)
        self._decoded: dict[str, DataFrame] = {}

    def decoded(self, stream: str) -> DataFrame:
        if stream not in self._decoded:
            self._decoded[stream] = write_parquet(P.typed_records(self.records, stream),
                                                  f"{self.root}/_decoded/{stream}")
        return self._decoded[stream]

    def accepted(self, stream: str) -> DataFrame:
        return self.decoded(stream).where(F.size("_reasons") == 0)

    def accepted_ids(self, stream: str) -> DataFrame:
        return self.accepted(stream).select(F.col("id").alias("_parent_id")).distinct()

    def kept(self, stream: str) -> DataFrame:
        """Accepted rows; those of reports only if their entity was accepted too."""
        rows = self.accepted(stream)
        if STREAMS[stream].is_report:
            parents = self.accepted_ids(STREAMS[stream].parent)
            rows = rows.join(parents, rows["entity_id"] == parents["_parent_id"], "left_semi")
        return rows

    def table(self, stream: str) -> DataFrame:
        """One accepted row per key (latest fetch, then page, then position)."""
        st, rows = STREAMS[stream], self.kept(stream)
        latest = latest_by_key(rows.drop("_reasons", "_record", "_entity_id"), st.key,
                               DECODED_ORDER)
        return latest.select(*table_columns(stream))

    def quarantine(self, *streams: str) -> DataFrame:
        """Rejected pages and records of some streams (default: all), with reasons and their text."""
        records = self.records.where(F.col("stream").isin(*streams)) if streams else self.records
        out = P.rejected_pages(records)
        for stream in streams or STREAMS:
            out = out.unionByName(P.rejected_records(self.decoded(stream), stream))
        return out


def write_stream_table(stage: StagedExtract, stream: str) -> DataFrame:
    """Write a stream's table (reports partitioned by report day) and return it read back."""
    table = stage.table(stream)
    path = f"{stage.root}/{stream}"
    if stream in REPORT_STREAMS:
        stored = write_parquet(table.withColumn("day", utc_day(F.col("start_time"))), path,
                               ["day"])
        return stored.drop("day")
    return write_parquet(table, path)


def load_stream(spark: SparkSession, folder: str, stream: str, account_ids=None,
                out_root: str | None = None) -> DataFrame:
    """Decode one stream from ``api_pages``; write its table and quarantine; return the table."""
    use_utc(spark)
    pages = scope_accounts(read_table(spark, folder, "api_pages"), account_ids)
    needed = [s for s in (stream, STREAMS[stream].parent) if s]
    stage = StagedExtract(spark, pages, run_dir(spark, f"load_{stream}", out_root), needed)
    write_parquet(stage.quarantine(stream), f"{stage.root}/quarantine")
    table = write_stream_table(stage, stream)
    publish(spark, f"load_{stream}", stage.root, out_root)
    return table


def load_ad_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed account table: validated, quarantined, latest record per id."""
    return load_stream(spark, folder, "ad_accounts")


def load_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed campaign table: validated, quarantined, latest record per id."""
    return load_stream(spark, folder, "campaigns")


def load_ad_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ad set table: validated, quarantined, latest record per id."""
    return load_stream(spark, folder, "ad_sets")


def load_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ad table: validated, quarantined, latest record per id."""
    return load_stream(spark, folder, "ads")


def load_ads_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered per-ad daily rows of listed ads, one per key, partitioned by day."""
    return load_stream(spark, folder, "ads_daily_report")


def load_campaign_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered per-campaign daily rows of listed campaigns, one per key."""
    return load_stream(spark, folder, "campaign_daily_report")


def ad_reporting_table(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Every delivered ad day as one flat row: metrics, names up to the account, and currency.

    Links that lead nowhere leave nulls; no report row is lost or repeated. The table and the
    quarantine of the extract are written to a new folder.
    """
    use_utc(spark)
    streams = [*ENTITY_STREAMS, "ads_daily_report"]
    stage = StagedExtract(spark, read_table(spark, folder, "api_pages"), run_dir(spark, "ad_reporting_table", out_root),
                          streams)
    write_parquet(stage.quarantine(*streams), f"{stage.root}/quarantine")
    accounts, campaigns, ad_sets, ads = (stage.table(s) for s in ENTITY_STREAMS)

    def named(rows: DataFrame, level: str, *more: str) -> DataFrame:
        return rows.select(F.col("id").alias(f"{level}_id"), F.col("name").alias(f"{level}_name"), *more)

    about = (join_hierarchy(ads, ad_sets, campaigns).join(named(ads, "ad"), "ad_id")
             .join(named(ad_sets, "ad_set"), "ad_set_id", "left")
             .join(named(campaigns, "campaign", "objective", "purchase_order"), "campaign_id", "left")
             .join(named(accounts, "account", "currency_code"), "account_id", "left"))
    days = stage.table("ads_daily_report").select(
        F.col("entity_id").alias("ad_id"), "start_time", "end_time",
        *[metric_value(F.col("stats"), m).alias(m.lower()) for m in METRIC_NAMES])
    table = days.join(about, "ad_id", "left").select(
        "ad_id", "start_time", "end_time", "ad_name", "ad_set_id", "ad_set_name", "campaign_id", "campaign_name",
        "objective", "purchase_order", "account_id", "account_name", "currency_code",
        *[m.lower() for m in METRIC_NAMES])
    return write_parquet(table, f"{stage.root}/ad_reporting_table")


def full_refresh_sync(spark: SparkSession, folder: str, account_ids=None,
                      out_root: str | None = None) -> DataFrame:
    """Decode all six streams of one extract, write their tables and the quarantine.

    Returns one row per stream with the rows written and the pages and records
    quarantined. Every run writes a complete new set of tables; ``current_run`` names the last.
    """
    use_utc(spark)
    pages = scope_accounts(read_table(spark, folder, "api_pages"), account_ids)
    stage = StagedExtract(spark, pages, run_dir(spark, "full_refresh_sync", out_root))
    stored_q = write_parquet(stage.quarantine(), f"{stage.root}/quarantine")
    written = []
    for stream in ENTITY_STREAMS + REPORT_STREAMS:
        n = write_stream_table(stage, stream).count()
        written.append((stream, n))
    publish(spark, "full_refresh_sync", stage.root, out_root)
    counts = spark.createDataFrame(written, "stream string, rows_written long")
    q_counts = stored_q.groupBy("stream").agg(
        F.count_if(F.col("pos").isNull()).alias("pages_quarantined"),
        F.count_if(F.col("pos").isNotNull()).alias("records_quarantined"))
    out = counts.join(q_counts, "stream", "left")
    return out.select("stream", "rows_written",
                      F.coalesce("pages_quarantined", F.lit(0)).cast("long")
                       .alias("pages_quarantined"),
                      F.coalesce("records_quarantined", F.lit(0)).cast("long")
                       .alias("records_quarantined"))
