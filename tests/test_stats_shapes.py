"""Report metric arrays reshaped to long rows and wide columns."""

from __future__ import annotations

import datetime as _dt
import decimal

from adtide.functions.stats import stats_long, stats_wide
from adtide.vocab import METRIC_NAMES

D = decimal.Decimal
T0 = _dt.datetime(2025, 1, 1)
T1 = _dt.datetime(2025, 1, 2)
SCHEMA = ("entity_type string, entity_id string, start_time timestamp, end_time timestamp, "
          "stats array<struct<field_type:string,field_value:decimal(38,18)>>")

# Made-up report rows: a repeated metric, a later null, an unknown spelling, empty and null.
ROWS = [
    ("AD", "a-1", T0, T1, [("CLICKS", D(1)), ("SPEND", D("2.5")), ("CLICKS", D(3)),
                           ("REACH", D(4)), ("REACH", None), ("clicks", D(9))]),
    ("AD", "a-2", T0, T1, []),
    ("CAMPAIGN", "c-1", T0, T1, None),
]


def test_long_keeps_every_entry(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r["entity_id"], r["ordinal"], r["field_type"], r["field_value"])
                 for r in stats_long(df).collect())
    assert got == [("a-1", 0, "CLICKS", D(1)), ("a-1", 1, "SPEND", D("2.5")),
                   ("a-1", 2, "CLICKS", D(3)), ("a-1", 3, "REACH", D(4)),
                   ("a-1", 4, "REACH", None), ("a-1", 5, "clicks", D(9))]


def test_wide_takes_the_last_entry(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["entity_id"]: r for r in stats_wide(df).collect()}
    assert set(got) == {"a-1", "a-2", "c-1"}
    a1 = got["a-1"]
    assert a1["clicks"] == D(3) and a1["spend"] == D("2.5") and a1["reach"] is None
    assert all(a1[m.lower()] is None for m in METRIC_NAMES
               if m not in ("CLICKS", "SPEND", "REACH"))
    assert all(got[e][m.lower()] is None for e in ("a-2", "c-1") for m in METRIC_NAMES)
