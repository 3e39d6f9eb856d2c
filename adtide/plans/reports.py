"""Report jobs over an extract folder: metric families, daily reports, event ingest.

Each job takes the Spark session and the folder holding the input tables, resolves
its parameters, and returns a DataFrame. Jobs whose purpose is a stored table write
it to a new folder under the shared folder (or ``out_root``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.time import report_bounds, utc_day
from adtide.operators import events as ev
from adtide.operators import reports as rp
from adtide.operators.metrics import metric_columns, rollup, user_facts
from adtide.session import read_table, run_dir, use_utc, write_parquet


def _daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per (ad_id, day) sums of every clean, distinct event in the log (no range, any ad)."""
    use_utc(spark)
    counted = ev.counted_events(read_table(spark, folder, "ad_events"))
    return rollup(user_facts(counted, "ad_id"), ["ad_id", "day"])


def _metric_view(spark: SparkSession, folder: str, names: list[str],
                 types: dict[str, str]) -> DataFrame:
    sums = _daily_metrics(spark, folder)
    m = metric_columns(sums)
    return sums.select("ad_id", "day", *[m[n].cast(types.get(n, "long")).alias(n) for n in names])


def metrics_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and clicks per ad and UTC day."""
    return _metric_view(spark, folder, ["impressions", "clicks"], {})


def metrics_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Starts, quartiles, completes and video views per ad and UTC day."""
    return _metric_view(spark, folder, ["starts", "first_quartiles", "midpoints",
                                        "third_quartiles", "completes", "video_views"], {})


def metrics_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion counts and products sold per ad and UTC day."""
    return _metric_view(spark, folder, ["leads", "sign_ups", "purchases", "page_views",
                                        "add_to_cart", "start_checkout", "products"], {})


def metrics_money(spark: SparkSession, folder: str) -> DataFrame:
    """Exact spend and revenue per ad and UTC day, in account currency units."""
    dec = "decimal(38,6)"
    return _metric_view(spark, folder, ["spend", "revenue"], {"spend": dec, "revenue": dec})


def metrics_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users reached by impressions per ad and UTC day."""
    return _metric_view(spark, folder, ["reach"], {})


def metrics_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Order value, return on ad spend, acquisition cost and cost per lead per ad and day."""
    names = ["average_order_value", "return_on_ad_spend", "customer_acquisition_cost",
             "cost_per_lead"]
    return _metric_view(spark, folder, names, {n: "decimal(38,6)" for n in names})


def filter_report_range(spark: SparkSession, folder: str, start_date=None,
                        end_date=None) -> DataFrame:
    """Raw events of whole UTC days in the report range, unchanged."""
    start, end = report_bounds(start_date, end_date)
    return ev.filter_report_range(read_table(spark, folder, "ad_events"), start, end)


def dedupe_ad_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id, values unchanged, invalid events included."""
    return ev.dedupe_events(read_table(spark, folder, "ad_events"))


def ingest_ad_events(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Validate and normalise the event log; write clean events by UTC day and a quarantine."""
    use_utc(spark)
    valid, rejected = ev.split_events(read_table(spark, folder, "ad_events"))
    root = run_dir(spark, "ingest_ad_events", out_root)
    write_parquet(rejected, f"{root}/quarantine")
    stored = write_parquet(valid.withColumn("day", utc_day(F.col("ts"))), f"{root}/events",
                           ["day"])
    return stored.drop("day")


def _report_job(spark: SparkSession, job: str, report: DataFrame,
                out_root: str | None) -> DataFrame:
    stored = write_parquet(report, f"{run_dir(spark, job, out_root)}/report", ["day"])
    return stored.select(*rp.REPORT_COLUMNS)


def _inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def ad_daily_report(spark: SparkSession, folder: str, start_date=None, end_date=None,
                    out_root: str | None = None) -> DataFrame:
    """Per-ad daily report with all 22 metrics, written partitioned by day."""
    start, end = report_bounds(start_date, end_date)
    events, ads = _inputs(spark, folder, "ad_events", "ads")
    return _report_job(spark, "ad_daily_report", rp.ad_daily_report(events, ads, start, end),
                       out_root)


def campaign_daily_report(spark: SparkSession, folder: str, start_date=None, end_date=None,
                          out_root: str | None = None) -> DataFrame:
    """Per-campaign daily report with all 22 metrics, written partitioned by day."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns = _inputs(spark, folder, "ad_events", "ads", "ad_sets",
                                              "campaigns")
    report = rp.campaign_daily_report(events, ads, ad_sets, campaigns, start, end)
    return _report_job(spark, "campaign_daily_report", report, out_root)


def ad_set_daily_report(spark: SparkSession, folder: str, start_date=None,
                        end_date=None) -> DataFrame:
    """Per-ad-set daily report with all 22 metrics."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _inputs(spark, folder, "ad_events", "ads", "ad_sets")
    return rp.ad_set_daily_report(events, ads, ad_sets, start, end).drop("day")


def campaign_lifetime_totals(spark: SparkSession, folder: str, start_date=None,
                             end_date=None) -> DataFrame:
    """All 22 metrics per campaign over the whole report range."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns = _inputs(spark, folder, "ad_events", "ads", "ad_sets",
                                              "campaigns")
    return rp.campaign_lifetime_totals(events, ads, ad_sets, campaigns, start, end)


def account_daily_spend(spark: SparkSession, folder: str, start_date=None,
                        end_date=None) -> DataFrame:
    """Daily spend, impressions and clicks per ad account in its own currency."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns, accounts = _inputs(
        spark, folder, "ad_events", "ads", "ad_sets", "campaigns", "ad_accounts")
    return rp.account_daily_spend(events, ads, ad_sets, campaigns, accounts, start, end)


def targeting_performance(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """All 22 metrics for every value that an account's ad sets target."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _inputs(spark, folder, "ad_events", "ads", "ad_sets")
    return rp.targeting_performance(events, ads, ad_sets, start, end)


def ad_set_change_effect(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """All 22 metrics before and after each change to an ad set's settings."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _inputs(spark, folder, "ad_events", "ads", "ad_sets")
    return rp.ad_set_change_effect(events, ads, ad_sets, start, end)


def campaign_audience_overlap(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Users shared by every two campaigns of an account."""
    start, end = report_bounds(start_date, end_date)
    tables = _inputs(spark, folder, "ad_events", "ads", "ad_sets", "campaigns")
    return rp.campaign_audience_overlap(*tables, start, end)
