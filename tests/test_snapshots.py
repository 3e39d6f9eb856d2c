"""Histories across extracts and the effect of changes, against plain Python versions."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from adtide.operators.entities import latest_by_key
from adtide.plans import load, reports, sync
from adtide.schemas import ENTITY_STREAMS
from adtide.session import current_run, read_table
from helpers import norm


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _plain(row) -> dict:
    """A record's values, free-form targeting parsed."""
    out = row.asDict(recursive=True)
    if out.get("targets") and out["targets"]["geo_targets"] is not None:
        out["targets"]["geo_targets"] = json.loads(out["targets"]["geo_targets"])
    return out


def _walk(fetches: dict, parse=_plain) -> list[tuple]:
    """(start, end, changed columns) of the versions in one id's rows by fetch time."""
    found, before = [], None
    for at in sorted(fetches):
        now = parse(fetches[at])
        changed = sorted(c for c in now if c != "_fetched_at" and before and now[c] != before[c])
        if before is None or changed:
            found.append((at, changed))
        before = now
    ends = [at for at, _ in found[1:]] + [None]
    return [(at, end, changed) for (at, changed), end in zip(found, ends, strict=True)]


def test_snapshot_history(spark, folder, out_root):
    history = sync.snapshot_history(spark, folder, out_root)
    found = {(r.stream, r.id, r.valid_from): (r.valid_to, r.changed_columns, r.removed) for r in history.collect()}
    gone = {(r.stream, r.id): r.account_id for r in sync.extract_changes(spark, folder).collect()
            if r.change == "missing" and r.listing_complete}
    listed = defaultdict(list)
    for p in read_table(spark, folder, "api_pages").select("stream", "account_id", "fetched_at").collect():
        listed[p.stream, p.account_id].append(p.fetched_at)
    wanted, root = {}, current_run(spark, "snapshot_history", out_root)
    for stream in ENTITY_STREAMS:
        series, stored = defaultdict(dict), read_table(spark, folder, stream)
        new = load.load_stream(spark, folder, stream)
        for r in stored.select(*new.columns).collect() + new.collect():
            series[r.id][r._fetched_at] = r
        for i, fetches in series.items():
            for start, end, changed in _walk(fetches):
                removed = False
                if end is None and (stream, i) in gone:
                    last = max(listed[stream, gone[stream, i]])
                    removed = max(fetches) < last
                    end = last if removed else None
                wanted[stream, i, start] = end, changed, removed
        table = read_table(spark, root, stream)
        assert set(new.columns) - {"_fetched_at"} < set(table.columns)
        for r in table.collect():  # the values are those of the version's first fetch
            assert all(norm(r[c]) == norm(series[r.id][r.valid_from][c]) for c in new.columns if c != "_fetched_at")
    assert found == wanted and history.count() == len(wanted)
    assert all(end is None or start < end for (_, _, start), (end, _, _) in found.items())


def test_removed_records_end_with_their_listing(spark):
    """Made-up fetches at days 1 to 3: one id left before day 3, one was fetched on it."""
    from adtide.operators.history import snapshot_versions

    day = "timestamp'2025-01-0{}'".format
    rows = lambda *r: spark.sql(" union all ".join(f"select '{i}' id, '{n}' name, {day(d)} _fetched_at" for i, n, d in r))
    gone = spark.sql(f"select explode(array('left', 'back')) id, {day(3)} gone_at")
    found = snapshot_versions(rows(("left", "a", 1), ("left", "b", 2), ("left", "b", 2), ("back", "a", 3), ("both", "old", 2)),
                              rows(("both", "new", 2)), gone).collect()
    assert sorted((r.id, r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_columns, r.removed)
                  for r in found) == [("back", "a", 3, None, [], False), ("both", "new", 2, None, [], False),
                                      ("left", "a", 1, 2, [], False), ("left", "b", 2, 3, ["name"], True)]


def test_change_effect(spark, folder):
    found = {(r.ad_set_id, r.valid_from): r for r in reports.ad_set_change_effect(spark, folder).collect()}
    fetches = defaultdict(dict)
    for r in read_table(spark, folder, "ad_sets").collect():
        fetches[r.id][r._fetched_at] = r
    parse = lambda r: r.asDict(recursive=True)
    versions = {i: _walk(rows, parse) for i, rows in fetches.items()}
    assert {k: (r.valid_to, r.changed_columns) for k, r in found.items()} == {
        (i, start): (end, changed) for i, vs in versions.items() for start, end, changed in vs}
    owner = {r.id: r.ad_set_id for r in latest_by_key(read_table(spark, folder, "ads")).collect()}
    start, end = reports.report_bounds()
    spend, users = defaultdict(int), defaultdict(set)
    for e in reports.ev.counted_events(read_table(spark, folder, "ad_events"), start, end).collect():
        if owner.get(e.ad_id) in versions:
            vs = versions[owner[e.ad_id]]
            version = owner[e.ad_id], max([v[0] for v in vs if v[0] <= e.ts], default=vs[0][0])
            spend[version] += e.cost_micros or 0
            if e.event_type == "IMPRESSION" and e.user_id is not None:
                users[version].add(e.user_id)
    for key, r in found.items():
        stats = {s.field_type: s.field_value for s in r.stats}
        assert len(stats) == 22 and stats["REACH"] == len(users[key]) and stats["SPEND"] * 1_000_000 == spend[key]
        assert (stats["RETURN_ON_AD_SPEND"] is None) == (spend[key] == 0)
    days, sums = defaultdict(int), defaultdict(int)
    for rows, total, name in ((reports.ad_set_daily_report(spark, folder).collect(), days, "entity_id"),
                              (found.values(), sums, "ad_set_id")):
        for r in rows:
            for s in r.stats:
                if s.field_type in ("IMPRESSIONS", "PURCHASES", "REVENUE", "PRODUCTS"):
                    total[r[name], s.field_type] += s.field_value
    assert {k: v for k, v in sums.items() if v} == {k: v for k, v in days.items() if v}
