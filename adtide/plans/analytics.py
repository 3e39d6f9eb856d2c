"""Analytics jobs: approximate reach, frequency, funnel, pacing, reconciliation, restatement."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.stats import stats_wide
from adtide.functions.time import in_range, report_bounds, utc_day
from adtide.operators import analytics as AN
from adtide.operators import reports as RP
from adtide.operators.entities import join_hierarchy
from adtide.operators.events import counted_events
from adtide.plans import load as LD
from adtide.session import read_table, run_dir, use_utc, write_parquet
from adtide.vocab import METRIC_NAMES, RATIO_METRICS


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users reached per ad and UTC day (HLL sketches)."""
    (events,) = _tables(spark, folder, "ad_events")
    return AN.approx_daily_reach(events)


def approx_lifetime_reach(spark: SparkSession, folder: str, start_date=None,
                          end_date=None) -> DataFrame:
    """Estimated distinct users per campaign over the report range (merged sketches)."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns = _tables(spark, folder, "ad_events", "ads", "ad_sets",
                                              "campaigns")
    return AN.approx_lifetime_reach(events, ads, ad_sets, campaigns, start, end)


def approx_user_frequency_quantiles(spark: SparkSession, folder: str, start_date=None,
                                    end_date=None) -> DataFrame:
    """Approximate quantiles of impressions per user for each campaign."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns = _tables(spark, folder, "ad_events", "ads", "ad_sets",
                                              "campaigns")
    return AN.user_frequency_quantiles(events, ads, ad_sets, campaigns, start, end)


def conversion_funnel(spark: SparkSession, folder: str, start_date=None,
                      end_date=None) -> DataFrame:
    """Events and distinct users per campaign at each funnel stage."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets, campaigns = _tables(spark, folder, "ad_events", "ads", "ad_sets",
                                              "campaigns")
    return AN.conversion_funnel(events, ads, ad_sets, campaigns, start, end)


def video_completion_rates(spark: SparkSession, folder: str, start_date=None,
                           end_date=None) -> DataFrame:
    """Per ad, the share of started video impressions reaching each quartile."""
    start, end = report_bounds(start_date, end_date)
    events, ads = _tables(spark, folder, "ad_events", "ads")
    return AN.video_completion_rates(events, ads, start, end)


def late_arrival_profile(spark: SparkSession, folder: str,
                         lateness: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Per event day: events, late arrivals, late share and the longest delay."""
    (events,) = _tables(spark, folder, "ad_events")
    return AN.late_arrival_profile(events, lateness)


def budget_overspend_days(spark: SparkSession, folder: str, start_date=None,
                          end_date=None) -> DataFrame:
    """Days an ad set overspent its daily budget or first passed its lifetime budget."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _tables(spark, folder, "ad_events", "ads", "ad_sets")
    return AN.budget_overspend_days(events, ads, ad_sets, start, end)


def frequency_cap_violations(spark: SparkSession, folder: str, start_date=None,
                             end_date=None) -> DataFrame:
    """Users shown an ad set's ads more often than its frequency caps allow."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _tables(spark, folder, "ad_events", "ads", "ad_sets")
    return AN.frequency_cap_violations(events, ads, ad_sets, start, end)


def attributed_conversions(spark: SparkSession, folder: str, start_date=None,
                           end_date=None) -> DataFrame:
    """Conversions credited to the last impression or click within the ad set's window."""
    start, end = report_bounds(start_date, end_date)
    events, ads, ad_sets = _tables(spark, folder, "ad_events", "ads", "ad_sets")
    return AN.attributed_conversions(events, ads, ad_sets, start, end)


def _long_pairs(joined: DataFrame, left: str, right: str) -> DataFrame:
    """One row per metric with the two sides' values, from two wide column sets."""
    pairs = F.array(*[F.struct(F.lit(m).alias("field_type"),
                               F.col(f"{left}{m.lower()}").alias("a"),
                               F.col(f"{right}{m.lower()}").alias("b")) for m in METRIC_NAMES])
    return joined.select("*", F.inline(pairs))


def reconcile_reported_vs_computed(spark: SparkSession, folder: str, start_date=None,
                                   end_date=None) -> DataFrame:
    """Every metric where the delivered ad report and the event-log report disagree."""
    start, end = report_bounds(start_date, end_date)
    events, ads = _tables(spark, folder, "ad_events", "ads")
    reported = LD.load_ads_daily_report(spark, folder).where(
        in_range(F.col("start_time"), start, end))
    computed = RP.ad_daily_report(events, ads, start, end)
    key = ["entity_id", "start_time"]

    def wide(df: DataFrame, prefix: str) -> DataFrame:
        w = stats_wide(df.select("entity_type", "entity_id", "start_time", "end_time", "stats"))
        return w.select(*key, *[F.col(m.lower()).alias(f"{prefix}{m.lower()}")
                                for m in METRIC_NAMES])

    joined = wide(reported, "r_").join(wide(computed, "c_"), key, "full_outer")
    long = _long_pairs(joined, "r_", "c_")
    return long.where(~F.col("a").eqNullSafe(F.col("b"))).select(
        *key, "field_type", F.col("a").alias("reported"), F.col("b").alias("computed"))


def campaign_rollup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered campaign rows whose additive metrics differ from their ads' sum, or whose
    reach exceeds it."""
    ads, ad_sets, campaigns = _tables(spark, folder, "ads", "ad_sets", "campaigns")
    camp = stats_wide(LD.load_campaign_daily_report(spark, folder))
    ad_rows = stats_wide(LD.load_ads_daily_report(spark, folder))
    hierarchy = join_hierarchy(ads, ad_sets, campaigns).where(F.col("campaign_id").isNotNull())
    checked = [m for m in METRIC_NAMES if m not in RATIO_METRICS]
    ad_sums = (ad_rows.join(hierarchy, ad_rows["entity_id"] == hierarchy["ad_id"])
               .groupBy("campaign_id", "start_time")
               .agg(*[F.sum(F.coalesce(F.col(m.lower()), F.lit(0))).alias(f"s_{m.lower()}")
                      for m in checked]))
    camp = camp.select(F.col("entity_id").alias("campaign_id"), "start_time",
                       *[F.coalesce(F.col(m.lower()), F.lit(0)).alias(f"v_{m.lower()}")
                         for m in checked])
    joined = camp.join(ad_sums, ["campaign_id", "start_time"], "left")
    pairs = F.array(*[F.struct(
        F.lit(m).alias("field_type"),
        F.col(f"v_{m.lower()}").cast("decimal(38,18)").alias("campaign_value"),
        F.coalesce(F.col(f"s_{m.lower()}"), F.lit(0)).cast("decimal(38,18)").alias("ads_sum"))
        for m in checked])
    long = joined.select("campaign_id", "start_time", F.inline(pairs))
    bad = F.when(F.col("field_type") == "REACH", F.col("campaign_value") > F.col("ads_sum")) \
        .otherwise(F.col("campaign_value") != F.col("ads_sum"))
    return long.where(bad)


DEFAULT_CUTOFF = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)


def late_event_restatement(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF,
                           start_date=None, end_date=None,
                           out_root: str | None = None) -> DataFrame:
    """Restate the stored ad report for days that events arriving after ``cutoff`` touch.

    The report of events received before the cutoff is written first. The (ad, day)
    keys touched by later arrivals are recomputed from all events and written beside it;
    stored rows are never rewritten. The result reads the newer row of each key and flags
    the restated ones.
    """
    start, end = report_bounds(start_date, end_date)
    events, ads = _tables(spark, folder, "ad_events", "ads")
    root = run_dir(spark, "late_event_restatement", out_root)
    early = events.where(F.col("received_at") < F.lit(cutoff))
    stored = write_parquet(RP.ad_daily_report(early, ads, start, end), f"{root}/report", ["day"])

    late = counted_events(events.where(F.col("received_at") >= F.lit(cutoff)), start, end)
    touched = late.select(F.col("ad_id").alias("entity_id"), "day").distinct()
    touched = write_parquet(touched, f"{root}/touched")
    relevant = events.withColumn("_d", utc_day(F.col("ts"))).join(
        touched.withColumnRenamed("entity_id", "ad_id").withColumnRenamed("day", "_d"),
        ["ad_id", "_d"], "left_semi").drop("_d")
    recomputed = RP.ad_daily_report(relevant, ads, start, end)
    restated = write_parquet(recomputed, f"{root}/restated", ["day"])
    kept = stored.join(touched, ["entity_id", "day"], "left_anti")
    return (kept.select(*RP.REPORT_COLUMNS, F.lit(False).alias("restated"))
            .unionByName(restated.select(*RP.REPORT_COLUMNS, F.lit(True).alias("restated"))))
