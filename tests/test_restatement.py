"""Restating late-touched days gives the report over all events, flagging exactly those rows."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtide.functions.time import report_bounds
from adtide.operators import reports as RP
from adtide.operators.events import counted_events
from adtide.plans.analytics import late_event_restatement
from adtide.session import read_table
from helpers import norm

COLUMNS = ["entity_id", "start_time", "end_time", "entity_name", "entity_status", "stats"]


@pytest.mark.parametrize("which,cutoff", [
    ("sf001", _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)),
    ("sf001", _dt.datetime(2025, 6, 1, tzinfo=_dt.timezone.utc)),
    ("odd", _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)),
])
def test_restated_report_equals_full_report(spark, request, out_root, which, cutoff):
    folder = request.getfixturevalue(which)
    start, end = report_bounds(None, None)
    got = late_event_restatement(spark, folder, cutoff=cutoff, out_root=out_root).collect()
    events, ads = read_table(spark, folder, "ad_events"), read_table(spark, folder, "ads")
    full = RP.ad_daily_report(events, ads, start, end).collect()
    assert Counter(tuple(norm(r[c]) for c in COLUMNS) for r in got) == \
        Counter(tuple(norm(r[c]) for c in COLUMNS) for r in full)

    listed = {r["id"] for r in ads.select("id").collect()}
    late = counted_events(events.where(F.col("received_at") >= F.lit(cutoff)), start, end)
    touched = {(r["ad_id"], r["day"]) for r in late.select("ad_id", "day").distinct().collect()
               if r["ad_id"] in listed}
    flagged = {(r["entity_id"], r["start_time"].date()) for r in got if r["restated"]}
    assert flagged == touched
    assert touched, "the cutoff should leave some late events"
