"""Jobs over stored API pages: scans, record extraction, checks and report reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.functions import stats as ST
from adtide.functions import variant as V
from adtide.functions.names import column_name
from adtide.functions.time import parse_instant
from adtide.operators.chains import chain_ends, dangling
from adtide.plans import load as LD
from adtide.schemas import DATETIME_MEMBERS, ENTITY_STREAMS, REPORT_STREAMS, STREAMS
from adtide.session import read_table, run_dir, ship_by_value, use_utc, write_parquet
from adtide.sources import pages as P
from adtide.sources import literals


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "api_pages")


def scan_ad_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed account records with lineage, from object or array bodies."""
    return P.scan_stream(_pages(spark, folder), "ad_accounts")


def scan_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed campaign records with lineage; no validation or dedupe."""
    return P.scan_stream(_pages(spark, folder), "campaigns")


def scan_ad_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ad set records (budget, caps, promotion, targeting) with lineage."""
    return P.scan_stream(_pages(spark, folder), "ad_sets")


def scan_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ad records (call to action, assets, trackers) with lineage."""
    return P.scan_stream(_pages(spark, folder), "ads")


def scan_ads_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered per-ad daily rows with exact decimal metric arrays."""
    return P.scan_stream(_pages(spark, folder), "ads_daily_report")


def scan_campaign_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered per-campaign daily rows with exact decimal metric arrays."""
    return P.scan_stream(_pages(spark, folder), "campaign_daily_report")


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every readable page at its record path, as JSON text."""
    return P.extract_records(_pages(spark, folder))


def filter_accounts(spark: SparkSession, folder: str,
                    account_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Pages of the configured accounts, all columns unchanged.

    ``account_ids`` is a list of ids or a one-column DataFrame of ids. A missing or empty
    list is an error.
    """
    pages = _pages(spark, folder)
    if account_ids is None:
        raise ValueError("no ad account ids given")
    if isinstance(account_ids, DataFrame):
        if account_ids.isEmpty():
            raise ValueError("no ad account ids given")
        ids = account_ids.select(F.col(account_ids.columns[0]).alias("_id")).distinct()
        return pages.join(ids, pages["account_id"] == ids["_id"], "left_semi")
    return LD.scope_accounts(pages, list(account_ids))


def pages_of_listed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the accounts in the folder's ``ad_accounts`` table."""
    return filter_accounts(spark, folder, read_table(spark, folder, "ad_accounts").select("id"))


def _both_scans(pages: DataFrame) -> DataFrame:
    return P.scan_stream(pages, "ads_daily_report").unionByName(
        P.scan_stream(pages, "campaign_daily_report"))


def filter_report_entities(spark: SparkSession, folder: str, entity_type: str = "AD",
                           entity_ids: Sequence[str] | None = None) -> DataFrame:
    """Delivered report rows of one entity type and, optionally, given entity ids."""
    if entity_type not in ("AD", "CAMPAIGN"):
        raise ValueError(f"entity_type must be 'AD' or 'CAMPAIGN', not {entity_type!r}")
    rows = _both_scans(_pages(spark, folder)).where(F.col("entity_type") == entity_type)
    if entity_ids is not None:
        ids = sorted(set(entity_ids))
        rows = rows.where(F.col("entity_id").isin(*ids) if ids else F.lit(False))
    return rows


def select_metrics(spark: SparkSession, folder: str,
                   metrics: Sequence[str] | None = None) -> DataFrame:
    """Loaded ad report rows with ``stats`` reduced to the requested metrics."""
    ST.check_metrics(metrics)
    rows = LD.load_ads_daily_report(spark, folder)
    return rows.withColumn("stats", ST.select_metrics(F.col("stats"), metrics))


def join_ad_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered ad report rows of exactly the ads listed in ``ads``."""
    rows = scan_ads_daily_report(spark, folder)
    ads = read_table(spark, folder, "ads").select(F.col("id").alias("_id"))
    return rows.join(ads, rows["entity_id"] == ads["_id"], "left_semi")


def join_campaign_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered campaign report rows of exactly the campaigns listed in ``campaigns``."""
    rows = scan_campaign_daily_report(spark, folder)
    campaigns = read_table(spark, folder, "campaigns").select(F.col("id").alias("_id"))
    return rows.join(campaigns, rows["entity_id"] == campaigns["_id"], "left_semi")


def _loaded_reports(spark: SparkSession, folder: str) -> DataFrame:
    return LD.load_ads_daily_report(spark, folder).unionByName(
        LD.load_campaign_daily_report(spark, folder))


def stats_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded report rows at both grains as one row per stats entry."""
    return ST.stats_long(_loaded_reports(spark, folder))


def stats_to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded report rows at both grains with one column per metric."""
    return ST.stats_wide(_loaded_reports(spark, folder))


def _entity_records(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_records(_pages(spark, folder), ENTITY_STREAMS).where("_pos is not null")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Entity records reshaped to exactly their declared members, values unchanged."""
    recs = _entity_records(spark, folder)
    out = None
    for stream in ENTITY_STREAMS:
        schema = STREAMS[stream].schema
        declared = F.array(*[F.lit(f.name) for f in schema.fields])
        part = recs.where(F.col("stream") == stream).select(
            "account_id", "stream", "fetched_at", "page_no", F.col("_pos").alias("pos"),
            V.json_text(V.conformed(F.col("_rec"), schema)).alias("record"),
            F.array_sort(F.array_distinct(F.array_except(
                F.coalesce(V.object_keys(F.col("_rec")), F.array().cast("array<string>")),
                declared))).alias("dropped"))
        out = part if out is None else out.unionByName(part)
    return out


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level member name seen in entity records, its column name and collisions."""
    recs = _entity_records(spark, folder)
    names = recs.select("stream", F.explode(V.object_keys(F.col("_rec"))).alias("source_name")) \
        .distinct()
    mapped = names.withColumn("column_name", column_name(F.col("source_name")))
    same = Window.partitionBy("stream", "column_name")
    return mapped.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def _quarantine(spark: SparkSession, folder: str, job: str, out_root: str | None) -> DataFrame:
    """The written quarantine of all six streams (pages and records, with their text)."""
    stage = LD.StagedExtract(spark, _pages(spark, folder), run_dir(spark, job, out_root))
    return write_parquet(stage.quarantine(), f"{stage.root}/quarantine")


def validate_records(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rejected pages and records of all six streams with sorted reason codes.

    The quarantine, with each rejected body or record text, is written to a new folder.
    """
    return _quarantine(spark, folder, "validate_records", out_root).drop("text")


def quarantine_summary(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rejected items per stream, level and reason, with the accounts affected."""
    rejected = _quarantine(spark, folder, "quarantine_summary", out_root).drop("text")
    exploded = rejected.select(
        "stream", F.when(F.col("pos").isNull(), F.lit("page")).otherwise(F.lit("record"))
        .alias("level"), F.explode("reasons").alias("reason"), "account_id")
    return exploded.groupBy("stream", "level", "reason").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("account_id").alias("accounts"))


def parse_exact_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric metric value of report pages: literal text, exact value, overflow."""
    return exact_stat_values(_pages(spark, folder))


def exact_stat_values(pages: DataFrame) -> DataFrame:
    """Numeric ``field_value`` literals of readable report pages, as text and exact decimals.

    ``overflow`` marks literals beyond the 20 integer digits a metric value may hold.
    """
    reports = pages.where(F.col("stream").isin(*REPORT_STREAMS))
    readable = reports.where(V.parse_body(F.col("body")).isNotNull()).select(
        "account_id", "stream", "fetched_at", "page_no", "body")
    ship_by_value(literals)
    lits = readable.mapInArrow(literals.literal_batches, literals.LITERAL_SCHEMA)
    value = F.col("value_text").try_cast("decimal(38,18)")
    return lits.select("account_id", "stream", "fetched_at", "page_no", "row_pos", "stat_pos",
                       "field_type", "value_text", value.alias("value"),
                       value.isNull().alias("overflow"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level date-time string member of every record, parsed or flagged."""
    recs = P.page_records(_pages(spark, folder)).where("_pos is not null")
    members = F.array(*[F.struct(F.lit(m).alias("field"), V.member(F.col("_rec"), m).alias("v"))
                        for m in DATETIME_MEMBERS])
    exploded = recs.select("account_id", "stream", "fetched_at", "page_no",
                           F.col("_pos").alias("pos"), F.explode(members).alias("_m"))
    strings = exploded.where(V.kind(F.col("_m.v")) == "string")
    text = V.as_text(F.col("_m.v"))
    instant = parse_instant(text)
    return strings.select("account_id", "stream", "fetched_at", "page_no", "pos",
                          F.col("_m.field").alias("field"), text.alias("text"),
                          instant.alias("instant"), instant.isNotNull().alias("valid"))


def next_tokens(pages: DataFrame) -> DataFrame:
    """Pages with ``body_ok`` and the ``next_token`` that continues their request chain."""
    return P.only_pages(P.page_records(pages)).drop("has_path", "body", "_pos", "_rec")


def next_page_token(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's next token, flagged when no fetched page was requested with it."""
    return dangling(next_tokens(_pages(spark, folder))).select(
        "account_id", "stream", "entity_id", "page_no", "request_token", "fetched_at", "body_ok",
        "next_token", "dangling")


def page_chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every request chain reassembled by following next tokens, with how it ends."""
    return chain_ends(next_tokens(_pages(spark, folder)))
