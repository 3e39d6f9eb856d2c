"""Decoding made-up pages: typing, date-times, exact metric values and every reason code."""

from __future__ import annotations

import datetime as _dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from adtide.schemas import API_PAGE
from adtide.sources.pages import decode_records, page_records, rejected_pages

T0 = _dt.datetime(2026, 1, 2, tzinfo=_dt.timezone.utc)
UTC = _dt.timezone.utc

# Made-up campaign records, one per rule, in page order.
CAMPAIGNS = [
    {"id": "c-ok", "name": "Spring", "created_at": "2025-01-02T03:04:05Z", "status": "ACTIVE",
     "undeclared": {"x": 1}},
    {"id": "c-offset", "created_at": "2025-01-02T05:04:05.250+02:00"},
    {"id": "c-wrong", "name": 5},
    {"id": "c-date", "created_at": "yesterday"},
    {"name": "no id"},
    {"id": None},
    42,
    {"id": "c-both", "name": ["x"], "updated_at": "2025-13-01T00:00:00Z"},
]
CAMPAIGN_REASONS = [[], [], ["wrong_type"], ["invalid_datetime"], ["missing_required"],
                    ["null_key"], ["missing_required", "wrong_type"],
                    ["invalid_datetime", "wrong_type"]]


# Made-up report rows, written as text so metric values keep their literal spelling.
_DAY = '"start_time": "2025-01-01T00:00:00Z", "end_time": "2025-01-02T00:00:00Z"'
REPORT_BODY = "{\"rows\": [" + ", ".join([
    '{"entity_type": "AD", "entity_id": "a-ok", %s, "stats": ['
    '{"field_type": "IMPRESSIONS", "field_value": 10}, '
    '{"field_type": "SPEND", "field_value": 1.250000000000000001}]}' % _DAY,
    '{"entity_id": "a-big", %s, "stats": [{"field_type": "SPEND", "field_value": 1e25}]}' % _DAY,
    '{"entity_id": "a-unknown", %s, "stats": [{"field_type": "impressions", "field_value": 1}]}'
    % _DAY,
    '{"entity_id": "a-null", %s, "stats": null}' % _DAY,
    '{"entity_id": "a-text", %s, "stats": [{"field_type": "CLICKS", "field_value": "10"}]}' % _DAY,
    '{"entity_id": "a-missing", %s}' % _DAY,
    '{"entity_id": "a-half", %s, "stats": [{"field_type": "CLICKS"}]}' % _DAY,
    '{"entity_id": "a-20-digits", %s, "stats": '
    '[{"field_type": "CLICKS", "field_value": 99999999999999999999}]}' % _DAY,
]) + "]}"
REPORT_REASONS = [[], ["overflow"], ["unknown_field_type"], ["null_stats"], ["wrong_type"],
                  ["missing_required"], ["missing_required"], []]


def _pages(spark):
    rows = [
        ("acc-1", "campaigns", None, 0, None, json.dumps({"campaigns": CAMPAIGNS}), T0),
        ("acc-1", "ads_daily_report", "a-ok", 0, None, REPORT_BODY, T0),
        ("acc-1", "campaigns", None, 1, "t1", "{truncated", T0),
        ("acc-1", "ads", None, 0, None, json.dumps({"items": []}), T0),
    ]
    return spark.createDataFrame(rows, API_PAGE)


def _micros(when: _dt.datetime) -> int:
    return int((when - _dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)


def test_campaign_reasons_and_types(spark):
    decoded = decode_records(_pages(spark), "campaigns")
    got = sorted(decoded.withColumn("_at", F.unix_micros("created_at")).collect(),
                 key=lambda r: r["_pos"])
    assert [r["_reasons"] for r in got] == CAMPAIGN_REASONS
    assert got[0]["_at"] == _micros(_dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC))
    assert got[1]["_at"] == _micros(_dt.datetime(2025, 1, 2, 3, 4, 5, 250000, tzinfo=UTC))
    assert got[0]["name"] == "Spring"
    assert got[2]["name"] is None
    assert "undeclared" not in decoded.columns


def test_report_reasons_and_exact_values(spark):
    got = sorted(decode_records(_pages(spark), "ads_daily_report").collect(),
                 key=lambda r: r["_pos"])
    assert [r["_reasons"] for r in got] == REPORT_REASONS
    stats = {s["field_type"]: s["field_value"] for s in got[0]["stats"]}
    assert stats == {"IMPRESSIONS": decimal.Decimal(10),
                     "SPEND": decimal.Decimal("1.250000000000000001")}
    assert got[7]["stats"][0]["field_value"] == decimal.Decimal("99999999999999999999")


def test_rejected_pages(spark):
    got = {(r["stream"], r["page_no"]): list(r["reasons"])
           for r in rejected_pages(page_records(_pages(spark))).collect()}
    assert got == {("campaigns", 1): ["unreadable_body"], ("ads", 0): ["missing_path"]}


@pytest.mark.parametrize("stream", ["campaigns", "ads_daily_report"])
def test_positions_are_page_order(spark, stream):
    got = [r["_pos"] for r in decode_records(_pages(spark), stream).collect()]
    assert sorted(got) == list(range(len(got)))
