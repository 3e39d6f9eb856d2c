"""Metric value literals are read with their exact spelling and value."""

from __future__ import annotations

import datetime as _dt
import decimal

import pyarrow as pa

from adtide.plans.pages import exact_stat_values
from adtide.schemas import API_PAGE
from adtide.sources.literals import BATCH_LITERALS, literal_batches, stat_literals

T0 = _dt.datetime(2026, 1, 2, tzinfo=_dt.timezone.utc)

# A made-up report body; the values are written as JSON number literals.
BODY = ('{"rows": [{"entity_id": "a-1", "stats": ['
        '{"field_type": "IMPRESSIONS", "field_value": 10}, '
        '{"field_type": "SPEND", "field_value": -0.5}, '
        '{"field_type": "REVENUE", "field_value": 1.250000000000000001}, '
        '{"field_type": "CLICKS", "field_value": 1e25}, '
        '{"field_type": "LEADS", "field_value": 1E-7}, '
        '{"field_type": "STARTS", "field_value": 99999999999999999999}, '
        '{"field_type": "COMPLETES", "field_value": 100000000000000000000}, '
        '{"field_type": "REACH", "field_value": "12"}, '
        '{"field_value": 3}, 7]}, '
        '{"entity_id": "a-2", "stats": null}, '
        '{"entity_id": "a-3", "stats": [{"field_type": "PRODUCTS", "field_value": 0}]}]}')


def test_literal_text_is_kept():
    got = stat_literals(BODY)
    assert [(r, s, t) for r, s, _, t in got] == [
        (0, 0, "10"), (0, 1, "-0.5"), (0, 2, "1.250000000000000001"), (0, 3, "1e25"),
        (0, 4, "1E-7"), (0, 5, "99999999999999999999"), (0, 6, "100000000000000000000"),
        (0, 8, "3"), (2, 0, "0")]
    assert got[7][2] is None


def test_exact_values_and_overflow(spark):
    pages = spark.createDataFrame([
        ("acc-1", "ads_daily_report", "a-1", 0, None, BODY, T0),
        ("acc-1", "campaign_daily_report", "c-1", 0, None, "{broken", T0),
        ("acc-1", "campaigns", None, 0, None, BODY, T0),
    ], API_PAGE)
    got = {(r["row_pos"], r["stat_pos"]): (r["value_text"], r["value"], r["overflow"])
           for r in exact_stat_values(pages).collect()}
    d = decimal.Decimal
    assert got == {
        (0, 0): ("10", d(10), False),
        (0, 1): ("-0.5", d("-0.5"), False),
        (0, 2): ("1.250000000000000001", d("1.250000000000000001"), False),
        (0, 3): ("1e25", None, True),
        (0, 4): ("1E-7", d("1E-7"), False),
        (0, 5): ("99999999999999999999", d("99999999999999999999"), False),
        (0, 6): ("100000000000000000000", None, True),
        (0, 8): ("3", d(3), False),
        (2, 0): ("0", d(0), False),
    }


def test_results_are_handed_on_in_small_batches():
    """Pages come thousands at a time; their literals must not all be held at once."""
    pages = 3 * BATCH_LITERALS // 9
    batch = pa.RecordBatch.from_pydict({
        "account_id": ["acc-1"] * pages, "stream": ["ads_daily_report"] * pages,
        "fetched_at": pa.array([T0] * pages, pa.timestamp("us", tz="UTC")),
        "page_no": pa.array(range(pages), pa.int32()), "body": [BODY] * pages})
    found = list(literal_batches(iter([batch])))
    assert max(b.num_rows for b in found) < BATCH_LITERALS + 9
    assert [n for b in found for n in b["page_no"].to_pylist()] == [n for n in range(pages) for _ in range(9)]
