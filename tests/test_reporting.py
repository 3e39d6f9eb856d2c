"""Flat report rows and targeting totals against what the plain reports say."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtide.functions.stats import stats_wide
from adtide.operators.entities import join_hierarchy
from adtide.plans import entities, load, reports
from adtide.session import read_table
from helpers import norm


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def test_reporting_table_has_every_delivered_day(spark, odd, out_root):
    rows = load.ad_reporting_table(spark, odd, out_root)
    metrics = rows.columns[13:]
    found = {(r.ad_id, r.start_time, r.end_time): r for r in rows.collect()}
    delivered = {(r.entity_id, r.start_time, r.end_time): r
                 for r in stats_wide(load.load_ads_daily_report(spark, odd)).collect()}
    assert found.keys() == delivered.keys() and rows.count() == len(delivered)
    assert all(norm(found[k][m]) == norm(r[m]) for k, r in delivered.items() for m in metrics)
    tables = {s: load.load_stream(spark, odd, s) for s in ("ad_accounts", "campaigns", "ad_sets", "ads")}
    names = {s: {r.id: r for r in t.collect()} for s, t in tables.items()}
    links = {r.ad_id: r for r in join_hierarchy(tables["ads"], tables["ad_sets"], tables["campaigns"]).collect()}
    of = lambda table, i, column: getattr(names[table].get(i), column, None)
    for (ad, _, _), r in found.items():
        link = links[ad]
        assert (r.ad_set_id, r.campaign_id, r.account_id) == (link.ad_set_id, link.campaign_id, link.account_id)
        assert (r.ad_name, r.ad_set_name, r.campaign_name, r.objective, r.account_name, r.currency_code) == (
            of("ads", ad, "name"), of("ad_sets", r.ad_set_id, "name"), of("campaigns", r.campaign_id, "name"),
            of("campaigns", r.campaign_id, "objective"), of("ad_accounts", r.account_id, "name"),
            of("ad_accounts", r.account_id, "currency_code"))


def test_targeting_totals(spark, odd):
    """Sums over ad sets hold for all metrics but reach and ratios; reach is counted from the log."""
    targets, owner = defaultdict(set), {r.id: r._account_id for r in entities.EN.latest_by_key(
        read_table(spark, odd, "ad_sets").select("id", "_account_id", "_fetched_at")).collect()}
    for r in entities.ad_set_targeting_long(spark, odd).collect():
        targets[owner[r.ad_set_id], r.dimension, r.value].add(r.ad_set_id)
    sums = defaultdict(lambda: defaultdict(int))
    for r in reports.ad_set_daily_report(spark, odd).collect():
        for s in r.stats:
            sums[r.entity_id][s.field_type] += s.field_value or 0
    start, end = reports.report_bounds()
    ads, ad_sets, events = (read_table(spark, odd, t) for t in ("ads", "ad_sets", "ad_events"))
    users = defaultdict(set)
    for r in reports.rp.ad_facts(events, start, end).join(reports.rp.ad_to_ad_set(ads, ad_sets), "ad_id").where(
            "impressions > 0 and user_id is not null").select("ad_set_id", "user_id").collect():
        users[r.ad_set_id].add(r.user_id)
    found = {(r.account_id, r.dimension, r.value): r for r in reports.targeting_performance(spark, odd).collect()}
    assert found.keys() == targets.keys()
    ratios = {"AVERAGE_ORDER_VALUE", "RETURN_ON_AD_SPEND", "CUSTOMER_ACQUISITION_COST", "COST_PER_LEAD"}
    for key, own in targets.items():
        stats = {s.field_type: s.field_value for s in found[key].stats}
        assert found[key].ad_sets == len(own) and len(stats) == 22
        assert stats.pop("REACH") == len(set().union(*(users[s] for s in own)))
        assert all(v == sum(sums[s][m] for s in own) for m, v in stats.items() if m not in ratios)
        spend, value = stats["SPEND"], stats["RETURN_ON_AD_SPEND"]
        assert (value is None) == (spend == 0) and (not spend or abs(value - stats["REVENUE"] / spend) < 1e-6)
