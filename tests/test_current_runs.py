"""Stored tables have one current run, and incremental runs go on from the last one."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtide.plans import entities as EN
from adtide.session import current_run, read_table


def test_the_last_run_is_current(spark, sf001, out_root):
    assert current_run(spark, "sink_jsonl", out_root) is None
    EN.sink_jsonl(spark, sf001, out_root=out_root)
    first = current_run(spark, "sink_jsonl", out_root)
    written = EN.sink_jsonl(spark, sf001, out_root=out_root)
    second = current_run(spark, "sink_jsonl", out_root)
    assert first != second
    current = spark.read.schema(written.schema).json(f"{second}/campaigns")
    assert current.count() == written.count() == spark.read.json(f"{first}/campaigns").count()


def test_bookmarks_feed_the_next_run(spark, sf001, out_root):
    key = lambda df: {(r.account_id, r.stream): r for r in df.collect()}
    old = read_table(spark, sf001, "sync_state")
    first = key(EN.incremental_bookmark(spark, sf001, out_root=out_root))
    state = read_table(spark, current_run(spark, "incremental_bookmark", out_root), "sync_state")
    assert state.columns == old.columns
    stored = key(state)
    assert set(stored) == set(key(old)) | set(first)
    assert all(stored[k].bookmark == r.new_bookmark for k, r in first.items())
    others = ~F.col("stream").isin("campaigns", "ad_sets", "ads")
    assert key(state.filter(others)) == key(old.filter(others))

    second = key(EN.incremental_bookmark(spark, sf001, out_root=out_root))
    assert {k: r.new_bookmark for k, r in second.items()} == {k: r.new_bookmark for k, r in first.items()}
    assert sum(r.selected_rows for r in second.values()) < sum(r.selected_rows for r in first.values())
