"""Reports over a log in which one ad may hold most events."""

from __future__ import annotations

import datetime as _dt
import re

import pytest
from pyspark.sql import functions as F

from adtide.operators import analytics, reports
from adtide.operators.entities import TARGETING_ARRAYS
from adtide.schemas import AD_EVENT
from adtide.streaming import reports as live

DAY = _dt.date(2025, 3, 1)
NOON = _dt.datetime(2025, 3, 1, 12, tzinfo=_dt.timezone.utc)


def _event(number: int, ad: str, user: str | None = "u", kind: str = "IMPRESSION", cost: int | None = 5) -> dict:
    return {"event_id": number, "ts": NOON, "ad_id": ad, "user_id": user, "event_type": kind, "cost_micros": cost,
            "revenue_micros": None, "quantity": None, "progress_pct": 50, "is_video": True, "received_at": NOON}


@pytest.fixture(scope="module")
def tables(spark):
    """Ads a1 and a2 of ad sets s1 and s2 in one campaign; a3 is not listed. Event 1 came twice."""
    listed = "id string, _fetched_at timestamp, _account_id string"
    events = [_event(1, "a1"), _event(1, "a1"), _event(2, "a1", cost=None), _event(3, "a2"), _event(4, "a3"),
              _event(5, "a2", "v"), _event(6, "a2", None), _event(7, "a1", kind="CLICK")]
    return {
        "events": spark.createDataFrame(events, AD_EVENT),
        "ads": spark.createDataFrame([("a1", NOON, "x", "s1", "x"), ("a2", NOON, "x", "s2", "x")],
                                     f"{listed}, ad_set_id string, ad_account_id string"),
        "ad_sets": spark.createDataFrame([("s1", NOON, "x", "c"), ("s2", NOON, "x", "c")],
                                         f"{listed}, campaign_id string"),
        "campaigns": spark.createDataFrame([("c", NOON, "x", "C", "ACTIVE")], f"{listed}, name string, status string"),
        "ad_accounts": spark.createDataFrame([("x", NOON, "EUR")], "id string, _fetched_at timestamp, currency_code string"),
    }


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_account_spend_joins_sums_and_not_events(tables):
    """Spark moves a semi join below the sums, where one task gets all events of an ad."""
    found = reports.account_daily_spend(*tables.values(), DAY, DAY)
    assert "LeftSemi" not in _plan(found)
    assert [(r.account_id, r.currency_code, int(r.spend * 1_000_000), r.impressions, r.clicks)
            for r in found.collect()] == [("x", "EUR", 25, 5, 1)]


def test_video_rates_join_counts_and_not_events(tables):
    found = analytics.video_completion_rates(tables["events"], tables["ads"], DAY, DAY)
    assert "LeftSemi" not in _plan(found)
    assert {(r.ad_id, r.video_impressions, r.starts, float(r.midpoint_rate), float(r.completion_rate))
            for r in found.collect()} == {("a1", 2, 2, 1, 0), ("a2", 3, 3, 1, 0)}


def _grouped_by_user(df) -> list[str]:
    """Aggregations of the plan that make rows per user."""
    return [line for line in _plan(df).split("\n") if re.search(r"Aggregate \[[^\]]*user_id", line)]


def _stats(row) -> dict:
    return {s.field_type: None if s.field_value is None else float(s.field_value) for s in row.stats}


def test_campaign_report_keeps_no_amounts_per_user(tables):
    """There are almost as many users of an ad and day as events, and amounts are many columns."""
    names = ("events", "ads", "ad_sets", "campaigns")
    found = reports.campaign_daily_report(*(tables[n] for n in names), DAY, DAY)
    assert not [line for line in _grouped_by_user(found) if "sum(" in line]
    (row,) = found.collect()
    stats = _stats(row)
    assert (row.entity_id, stats["IMPRESSIONS"], stats["CLICKS"], stats["REACH"]) == ("c", 5, 1, 2)


def test_targeting_makes_no_row_per_user_and_value(tables):
    """Both ad sets target IOS and share user u, who counts once there."""
    lists = ", ".join(f"{member}: array<string>" for _, member in TARGETING_ARRAYS)
    targets = f"struct<{lists}, language: string, geo_targets: string, age_ranges: array<struct<min: bigint, max: bigint>>>"
    values = tables["ads"].sparkSession.createDataFrame(
        [("s1", {"genders": ["F"], "platforms": ["IOS"]}), ("s2", {"platforms": ["IOS", "WEB"]}),
         ("s3", {"genders": ["X"]})], f"id string, targets {targets}")
    ad_sets = values.selectExpr("*", f"timestamp '{NOON}' as _fetched_at", "'x' as _account_id")
    found = reports.targeting_performance(tables["events"], tables["ads"], ad_sets, DAY, DAY)
    assert not [line for line in _grouped_by_user(found) if "value#" in line.split("]")[0]]
    assert {(r.dimension, r.value, r.ad_sets, _stats(r)["IMPRESSIONS"], _stats(r)["REACH"]) for r in found.collect()} == {
        ("gender", "F", 1, 2, 1), ("platform", "IOS", 2, 5, 2), ("platform", "WEB", 1, 3, 2), ("gender", "X", 1, 0, 0)}


def test_reports_are_joined_before_stats_are_packed(tables):
    """Packed stats are many times as wide as the sums, and a join would shuffle and sort them."""
    events, ads, ad_sets, campaigns, _ = tables.values()
    named = ads.selectExpr("*", "id as name", "'ACTIVE' as status")
    for found in (reports.ad_daily_report(events, named, DAY, DAY),
                  reports.campaign_daily_report(events, ads, ad_sets, campaigns, DAY, DAY)):
        plan = _plan(found)
        assert "field_type" in plan[:plan.index("Join ")]
        assert "field_type" not in plan[plan.index("Join "):]


def test_copies_are_looked_for_after_events_are_dealt_out(tables):
    """Else the task that reads a large file holds all of its events."""
    counted = tables["events"].withColumn("day", F.to_date("ts"))
    found = live.distinct_events(counted)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan[:plan.index("Exchange")]
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(r.event_id for r in found.collect()) == [1, 2, 3, 4, 5, 6, 7]
