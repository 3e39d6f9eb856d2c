"""Approximate reach and frequency quantiles stay within their stated error of exact values."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adtide.functions.time import report_bounds
from adtide.operators.events import counted_events
from adtide.operators.reports import ad_to_campaign
from adtide.plans import analytics as AN
from adtide.plans import reports as RP
from adtide.session import read_table


def _within(pairs) -> None:
    """At least 99% of (estimate, exact) pairs within 8%; exact zeros estimated as 0."""
    assert pairs
    close = sum(1 for est, exact in pairs
                if (exact == 0 and est == 0) or (exact > 0 and abs(est - exact) <= 0.08 * exact))
    assert close >= 0.99 * len(pairs)
    assert all(est == 0 for est, exact in pairs if exact == 0)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_daily_reach(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {(r["ad_id"], r["day"]): r["reach_estimate"]
           for r in AN.approx_daily_reach(spark, folder).collect()}
    exact = {(r["ad_id"], r["day"]): r["reach"] for r in RP.metrics_reach(spark, folder).collect()}
    assert set(est) == set(exact)
    _within([(est[k], exact[k]) for k in exact])


def _campaign_events(spark, folder):
    start, end = report_bounds(None, None)
    events, ads, ad_sets, campaigns = (read_table(spark, folder, t)
                                       for t in ("ad_events", "ads", "ad_sets", "campaigns"))
    return counted_events(events, start, end).join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_lifetime_reach(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["campaign_id"]: (r["days"], r["reach_estimate"])
           for r in AN.approx_lifetime_reach(spark, folder).collect()}
    rows = _campaign_events(spark, folder).groupBy("campaign_id").agg(
        F.count_distinct("day").alias("days"),
        F.count_distinct(F.when(F.col("event_type") == "IMPRESSION", F.col("user_id")))
        .alias("reach")).collect()
    exact = {r["campaign_id"]: (r["days"], r["reach"]) for r in rows}
    assert set(got) == set(exact)
    assert all(got[k][0] == exact[k][0] for k in exact)
    _within([(got[k][1], exact[k][1]) for k in exact])


def _rank_ok(freqs: list[int], q: float, value: int) -> bool:
    """Whether ``value`` covers ranks (below, below + equal] within 0.01 n of q n."""
    n = len(freqs)
    below = sum(1 for f in freqs if f < value)
    equal = sum(1 for f in freqs if f == value)
    return equal > 0 and below - 0.01 * n <= q * n <= below + equal + 0.01 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_frequency_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["campaign_id"]: r for r in AN.approx_user_frequency_quantiles(spark, folder).collect()}
    per_user = (_campaign_events(spark, folder)
                .where((F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
                .groupBy("campaign_id", "user_id").count().collect())
    freqs = defaultdict(list)
    for r in per_user:
        freqs[r["campaign_id"]].append(r["count"])
    assert set(got) == set(freqs)
    for campaign, fs in freqs.items():
        row = got[campaign]
        assert row["users"] == len(fs)
        assert row["max_frequency"] == max(fs)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(fs, q, row[col]), (campaign, col, row[col], Counter(fs))
