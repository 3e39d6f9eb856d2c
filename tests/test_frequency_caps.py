"""Frequency cap violations equal a plain count of impressions per calendar window."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtide.functions.time import report_bounds
from adtide.operators.analytics import frequency_cap_violations
from adtide.operators.events import counted_events
from adtide.operators.reports import ad_to_ad_set
from adtide.session import read_table

EPOCH = _dt.date(1970, 1, 1)


def window_start(day: _dt.date, unit: str, period: int) -> _dt.date:
    p = max(period, 1)
    d = (day - EPOCH).days
    if unit == "DAY":
        return EPOCH + _dt.timedelta(days=d // p * p)
    if unit == "WEEK":  # weeks start on Monday; 1970-01-05 was one
        return EPOCH + _dt.timedelta(days=(d - 4) // (7 * p) * 7 * p + 4)
    months = (day.year - 1970) * 12 + day.month - 1
    start = months // p * p
    return _dt.date(1970 + start // 12, start % 12 + 1, 1)


def test_window_starts_are_calendar_aligned():
    assert window_start(_dt.date(2025, 3, 5), "WEEK", 1) == _dt.date(2025, 3, 3)
    assert window_start(_dt.date(2025, 3, 2), "WEEK", 1) == _dt.date(2025, 2, 24)
    assert window_start(_dt.date(2025, 3, 31), "MONTH", 1) == _dt.date(2025, 3, 1)
    assert window_start(_dt.date(2025, 3, 31), "MONTH", 3) == _dt.date(2025, 1, 1)
    assert window_start(_dt.date(2025, 3, 31), "DAY", 1) == _dt.date(2025, 3, 31)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_violations_match_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    start, end = report_bounds(None, None)
    events, ads, ad_sets = (read_table(spark, folder, t) for t in ("ad_events", "ads", "ad_sets"))
    got = Counter(tuple(r) for r in frequency_cap_violations(events, ads, ad_sets, start, end)
                  .select("ad_set_id", "user_id", "frequency_unit", "frequency_period",
                          "max_impressions", "window_start", "impressions").collect())

    imps = (counted_events(events, start, end)
            .where((F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
            .join(ad_to_ad_set(ads, ad_sets), "ad_id")
            .select("ad_set_id", "user_id", "day").collect())
    caps = {}
    for r in (ad_sets.groupBy("id").agg(F.max_by("frequency_caps", "_fetched_at").alias("caps"))
              .collect()):
        caps[r["id"]] = {(c["frequency_unit"], c["frequency_period"], c["max_impressions"])
                         for c in (r["caps"] or [])
                         if c["frequency_unit"] in ("DAY", "WEEK", "MONTH")
                         and c["max_impressions"] is not None}
    counts = Counter()
    for r in imps:
        for unit, period, cap in caps.get(r["ad_set_id"], ()):
            w = window_start(r["day"], unit, period if period is not None else 1)
            counts[(r["ad_set_id"], r["user_id"], unit, period, cap, w)] += 1
    want = Counter(k + (n,) for k, n in counts.items() if n > k[4])
    assert got == want
    if which == "sf01":
        assert {k[2] for k in want} >= {"WEEK", "MONTH"}


def test_caps_that_cannot_be_checked_are_listed(spark, odd):
    """A made-up ad set with an hourly cap, one without a unit, and one without a limit."""
    start, end = report_bounds(None, None)
    events, ads, ad_sets = (read_table(spark, odd, t) for t in ("ad_events", "ads", "ad_sets"))
    made_up = ad_sets.limit(1).withColumns({"id": F.lit("hourly"), "frequency_caps": F.expr(
        "array(struct('HOUR', 1L, 3L), struct(null, 2L, 5L), struct('HOUR', 1L, null))").cast(
        ad_sets.schema["frequency_caps"].dataType)})
    found = frequency_cap_violations(events, ads, ad_sets.union(made_up), start, end)
    assert {tuple(r) for r in found.where("ad_set_id = 'hourly'").collect()} == {
        ("hourly", None, "HOUR", 1, 3, None, None), ("hourly", None, None, 2, 5, None, None)}
