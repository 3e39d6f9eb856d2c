"""Reconciliation lists exactly the metrics where delivered and computed ad rows differ."""

from __future__ import annotations

import datetime as _dt

import pytest

from adtide.functions.time import report_bounds
from adtide.operators import reports as RP
from adtide.plans import analytics as AN
from adtide.plans import load as LD
from adtide.session import read_table
from adtide.vocab import METRIC_NAMES


def _values(row) -> dict:
    """Metric values of a report row: the last entry of a metric wins, absent is None."""
    out = dict.fromkeys(METRIC_NAMES)
    for s in row["stats"] or []:
        if s["field_type"] in out:
            out[s["field_type"]] = s["field_value"]
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconcile_matches_plain_comparison(spark, request, which):
    folder = request.getfixturevalue(which)
    start, end = report_bounds(None, None)
    got = {(r["entity_id"], r["start_time"], r["field_type"]): (r["reported"], r["computed"])
           for r in AN.reconcile_reported_vs_computed(spark, folder).collect()}

    lo = _dt.datetime.combine(start, _dt.time())
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())
    reported = {(r["entity_id"], r["start_time"]): _values(r)
                for r in LD.load_ads_daily_report(spark, folder).collect()
                if lo <= r["start_time"] < hi}
    events, ads = read_table(spark, folder, "ad_events"), read_table(spark, folder, "ads")
    computed = {(r["entity_id"], r["start_time"]): _values(r)
                for r in RP.ad_daily_report(events, ads, start, end).collect()}
    empty = dict.fromkeys(METRIC_NAMES)
    want = {}
    for key in set(reported) | set(computed):
        a, b = reported.get(key, empty), computed.get(key, empty)
        for m in METRIC_NAMES:
            if a[m] != b[m]:
                want[key + (m,)] = (a[m], b[m])
    assert got == want
    assert want
