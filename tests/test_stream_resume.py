"""Streaming jobs go on where they stopped, and work before anything has arrived."""

from __future__ import annotations

import datetime as dt

import pytest

from adtide.plans import analytics, streaming
from adtide.schemas import AD_EVENT
from adtide.streaming import reports as live

JOBS = [streaming.stream_ingest_events, streaming.stream_ingest_pages,
        streaming.stream_campaign_daily_report]


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_second_call_adds_nothing(spark, small, out_root, job):
    first = sorted(map(str, job(spark, small, out_root=out_root).collect()))
    assert first and sorted(map(str, job(spark, small, out_root=out_root).collect())) == first


def test_no_events_give_no_rows(spark, small, tmp_path):
    for table in ("ads", "ad_sets", "campaigns"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{small}/ad_events.parquet").limit(0).write.parquet(f"{tmp_path}/ad_events.parquet")
    for job in (streaming.stream_ingest_events, streaming.stream_ad_daily_report,
                streaming.stream_campaign_daily_report, analytics.late_event_restatement):
        assert job(spark, str(tmp_path)).isEmpty()


def test_a_repeated_batch_gives_the_same_report(spark, out_root):
    """A run that stopped before it was finished leaves events and rows, and the next one does not count them."""
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    event = lambda n, user: {"event_id": n, "ts": noon, "ad_id": "a", "user_id": user, "event_type": "IMPRESSION",
                             "cost_micros": 5, "received_at": noon}
    ads = spark.createDataFrame([("a", "A", "ACTIVE", noon)], "id string, name string, status string, _fetched_at timestamp")
    update = lambda number, events, store: live.update_report(
        spark, spark.createDataFrame(events, AD_EVENT), number, "AD", ads, None, None, store, f"{out_root}/sums",
        noon.date(), noon.date())
    first, second = [event(1, "u"), event(1, "u"), event(2, "v")], [event(2, "v"), event(3, "v"), event(4, "w")]
    update(0, first, f"{out_root}/lost")  # its store is not the one that the next runs see
    for number, events in ((0, first), (0, first), (1, second), (1, second)):
        update(number, events, f"{out_root}/store")
    row, = live.current_report(spark, f"{out_root}/sums").collect()
    stats = {s.field_type: s.field_value for s in row.stats}
    assert (row.entity_name, stats["IMPRESSIONS"], stats["REACH"]) == ("A", 4, 3)
