"""Streaming over files that land in several steps, with a restart, equals the batch jobs."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from adtide.functions.time import report_bounds
from adtide.operators import reports as RP
from adtide.operators.events import EVENT_COLUMNS, split_events
from adtide.session import read_table, use_utc
from adtide.streaming import events as SE
from adtide.streaming import reports as SR
from helpers import norm


def _land(folder: str, landing: str, first: bool) -> None:
    """Write the event log into ``landing`` as files in arrival order.

    The first step lands the earlier half in two files; the second lands the rest in
    two files plus a file redelivering 500 events of the first step.
    """
    table = pq.read_table(f"{folder}/ad_events.parquet").sort_by("received_at")
    half = table.num_rows // 2
    early, late = table.slice(0, half), table.slice(half)
    if first:
        pq.write_table(early.slice(0, half // 2), f"{landing}/part-0.parquet")
        pq.write_table(early.slice(half // 2), f"{landing}/part-1.parquet")
    else:
        pq.write_table(late.slice(0, late.num_rows // 2), f"{landing}/part-2.parquet")
        pq.write_table(late.slice(late.num_rows // 2), f"{landing}/part-3.parquet")
        pq.write_table(early.slice(100, 500), f"{landing}/part-4.parquet")


def _rows(df, cols) -> Counter:
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_event_ingest_and_live_report_equal_batch(spark, sf001):
    use_utc(spark)
    work = tempfile.mkdtemp(prefix="adtide-stream-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    start, end = report_bounds(None, None)
    ads = read_table(spark, sf001, "ads")

    def run_once():
        SE.start_event_ingest(spark, landing, f"{work}/events", f"{work}/quarantine",
                              f"{work}/ck-ingest", max_files_per_trigger=1).awaitTermination()
        SR.start_live_report(spark, landing, "AD", ads, None, None, f"{work}/store",
                             f"{work}/versions", f"{work}/ck-report", start, end,
                             max_files_per_trigger=1).awaitTermination()

    _land(sf001, landing, first=True)
    run_once()
    _land(sf001, landing, first=False)
    run_once()

    events = read_table(spark, sf001, "ad_events")
    valid, _ = split_events(events)
    assert _rows(SE.clean_table(spark, f"{work}/events"), EVENT_COLUMNS) == \
        _rows(valid.select(*EVENT_COLUMNS), EVENT_COLUMNS)

    cols = ["entity_id", "start_time", "entity_name", "stats"]
    live = SR.current_report(spark, f"{work}/versions")
    batch = RP.ad_daily_report(events, ads, start, end)
    assert _rows(live, cols) == _rows(batch, cols)
    assert live.count() > 0
