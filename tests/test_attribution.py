"""The as-of scan behind attribution equals a brute-force search, hot keys included."""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.operators.analytics import TOUCH_TYPES, attributed_conversions, last_touch_before
from adtide.operators.events import counted_events
from adtide.operators.reports import ad_to_ad_set
from adtide.plans.reports import report_bounds
from adtide.session import read_table

STREAM = T.StructType([
    T.StructField("ad_set_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("_t", T.LongType()), T.StructField("_conv", T.IntegerType()),
    T.StructField("_id", T.LongType()),
    T.StructField("_touch", T.StructType([
        T.StructField("t", T.LongType()), T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()), T.StructField("ad", T.StringType())])),
])


def _made_up_stream(seed: int = 7):
    """Made-up touches and conversions: one very hot user, many small ones, time ties."""
    rng = random.Random(seed)
    rows, next_id = [], 1
    keys = [("set-hot", "user-hot")] * 4000 + [
        (f"set-{rng.randrange(5)}", f"user-{rng.randrange(60)}") for _ in range(1500)]
    for ad_set, user in keys:
        t = rng.randrange(0, 50_000)
        conv = int(rng.random() < 0.3)
        touch = None if conv else (t, next_id, rng.choice(TOUCH_TYPES), f"ad-{rng.randrange(9)}")
        rows.append((ad_set, user, t, conv, next_id, touch))
        next_id += 1
    # A touch and a conversion at the same instant; two touches tied in time.
    rows += [("set-tie", "user-tie", 100, 0, 900_001, (100, 900_001, "CLICK", "ad-1")),
             ("set-tie", "user-tie", 100, 0, 900_002, (100, 900_002, "IMPRESSION", "ad-2")),
             ("set-tie", "user-tie", 100, 1, 900_003, None),
             # a conversion with no earlier touch
             ("set-tie", "user-tie", 50, 1, 900_004, None)]
    return rows


def brute_force(rows) -> dict:
    best = {}
    for ad_set, user, t, conv, eid, touch in rows:
        if conv:
            cands = [r[5] for r in rows
                     if r[3] == 0 and (r[0], r[1]) == (ad_set, user) and r[2] <= t]
            best[eid] = max(cands, key=lambda x: (x[0], x[1]), default=None)
    return best


@pytest.fixture()
def uncoalesced(spark):
    """Keep every shuffle partition, as when data is large, so hot keys span several."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def test_scan_matches_brute_force(uncoalesced):
    spark = uncoalesced
    rows = _made_up_stream()
    stream = spark.createDataFrame(rows, STREAM)
    ranged = stream.repartitionByRange("ad_set_id", "user_id", "_t", "_conv", "_id")
    spans = (ranged.withColumn("_pid", F.spark_partition_id())
             .where(F.col("user_id") == "user-hot").select("_pid").distinct().count())
    assert spans > 1, "the hot user should be split over several partitions"
    got = {r["_id"]: (tuple(r["_found"]) if r["_found"] is not None else None)
           for r in last_touch_before(stream, ["ad_set_id", "user_id"]).collect()}
    want = brute_force(rows)
    assert got == want
    assert got[900_003] == (100, 900_002, "IMPRESSION", "ad-2")
    assert got[900_004] is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_attribution_matches_brute_force(uncoalesced, request, which):
    spark = uncoalesced
    folder = request.getfixturevalue(which)
    events, ads, ad_sets = (read_table(spark, folder, t) for t in ("ad_events", "ads", "ad_sets"))
    got = {r["conversion_event_id"]: (r["touch_event_id"], r["lag_ms"])
           for r in attributed_conversions(events, ads, ad_sets, *_range()).collect()}

    mapped = (counted_events(events, *_range()).where(F.col("user_id").isNotNull())
              .join(ad_to_ad_set(ads, ad_sets), "ad_id")
              .select("ad_set_id", "user_id", "event_id", "event_type",
                      F.unix_micros("ts").alias("t")).collect())
    latest = (ad_sets.groupBy("id").agg(F.max_by("promotion", "_fetched_at").alias("p"))
              .select("id", F.explode("p.conversion_events").alias("ce")).collect())
    windows = {}
    for r in latest:
        typ, ms = r["ce"]["tracking_event_type"], r["ce"]["window_duration_ms"]
        if typ is not None and ms is not None and ms > 0:
            windows[(r["id"], typ)] = max(ms, windows.get((r["id"], typ), 0))
    touches = {}
    for r in mapped:
        if r["event_type"] in TOUCH_TYPES:
            touches.setdefault((r["ad_set_id"], r["user_id"]), []).append((r["t"], r["event_id"]))
    want = {}
    for r in mapped:
        window = windows.get((r["ad_set_id"], r["event_type"]))
        if window is None:
            continue
        before = [x for x in touches.get((r["ad_set_id"], r["user_id"]), []) if x[0] <= r["t"]]
        if before:
            t, eid = max(before)
            if r["t"] - t <= window * 1000:
                want[r["event_id"]] = (eid, (r["t"] - t) // 1000)
    assert got == want


def _range() -> tuple[_dt.date, _dt.date]:
    return report_bounds(None, None)
