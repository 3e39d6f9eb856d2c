"""The campaign roll-up check equals a plain comparison of delivered campaign and ad rows."""

from __future__ import annotations

import decimal
from collections import defaultdict

import pytest

from adtide.plans import analytics as AN
from adtide.plans import entities as EN
from adtide.plans import load as LD
from adtide.vocab import METRIC_NAMES, RATIO_METRICS

CHECKED = [m for m in METRIC_NAMES if m not in RATIO_METRICS]
ZERO = decimal.Decimal(0)


def _wide(row) -> dict:
    """Metric values of a report row; the last entry of a metric wins, absent or null is 0."""
    values = {}
    for s in row["stats"] or []:
        values[s["field_type"]] = s["field_value"]
    return {m: values.get(m) if values.get(m) is not None else ZERO for m in CHECKED}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rollup_check_matches_plain_comparison(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r["campaign_id"], r["start_time"], r["field_type"]): (r["campaign_value"], r["ads_sum"])
           for r in AN.campaign_rollup_check(spark, folder).collect()}

    campaign_of = {r["ad_id"]: r["campaign_id"]
                   for r in EN.join_hierarchy(spark, folder).collect() if r["campaign_id"]}
    sums = defaultdict(lambda: {m: ZERO for m in CHECKED})
    for r in LD.load_ads_daily_report(spark, folder).collect():
        campaign = campaign_of.get(r["entity_id"])
        if campaign is not None:
            for m, v in _wide(r).items():
                sums[(campaign, r["start_time"])][m] += v
    want = {}
    for r in LD.load_campaign_daily_report(spark, folder).collect():
        ads = sums.get((r["entity_id"], r["start_time"]), {m: ZERO for m in CHECKED})
        for m, v in _wide(r).items():
            bad = v > ads[m] if m == "REACH" else v != ads[m]
            if bad:
                want[(r["entity_id"], r["start_time"], m)] = (v, ads[m])
    assert got == want
    assert want, "the delivered reports should disagree somewhere"
