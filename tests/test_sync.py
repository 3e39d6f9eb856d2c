"""The scheduled load, its preview and the backfill against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adtide.operators.entities import latest_by_key
from adtide.plans import load, reports, sync
from adtide.schemas import API_PAGE, STREAMS, table_schema
from adtide.session import current_run, read_table
from helpers import norm


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _rows(df, key):
    found = {tuple(norm(r[k]) for k in key): {c: norm(r[c]) for c in df.columns} for r in df.collect()}
    return found


def _tokens(folder: str, spark):
    """Per account and stream: whether some page is unreadable or its next one is not there."""
    pages = [r.asDict() for r in read_table(spark, folder, "api_pages").drop("fetched_at").collect()]
    asked = {(p["account_id"], p["stream"], p["entity_id"], p["request_token"]) for p in pages}
    out = {}
    for p in pages:
        member = STREAMS[p["stream"]].records_at
        try:
            body = json.loads(p["body"])
            records = body[member] if member else body
            bad = not isinstance(records, (list, dict))
            token = body.get("next_page") if isinstance(body, dict) else None
            if token is None and STREAMS[p["stream"]].is_report:
                token = body.get("continuation_token")
        except (ValueError, KeyError, TypeError):
            bad, token, records = True, None, []
        lost = bool(token) and (p["account_id"], p["stream"], p["entity_id"], str(token)) not in asked
        nameless = any(not isinstance(r, dict) or r.get("id") is None for r in records) if isinstance(records, list) else False
        held, partial = out.get((p["account_id"], p["stream"]), (False, False))
        out[p["account_id"], p["stream"]] = held or bad or lost, partial or bad or lost or nameless
    return out, {(p["stream"], r["id"]) for p in pages for r in _listed(p) if isinstance(r.get("id"), str)}


def _listed(page) -> list[dict]:
    try:
        found = json.loads(page["body"])[STREAMS[page["stream"]].records_at]
        return [r for r in found if isinstance(r, dict)]
    except (ValueError, KeyError, TypeError):
        return []


def test_incremental_sync(spark, folder, out_root):
    marks = _rows(sync.incremental_sync(spark, folder, out_root=out_root), ("account_id", "stream"))
    state = _rows(read_table(spark, folder, "sync_state"), ("account_id", "stream"))
    gaps, _ = _tokens(folder, spark)
    root = current_run(spark, "incremental_sync", out_root)
    extract = load.StagedExtract(spark, read_table(spark, folder, "api_pages"), f"{out_root}/extract")
    wanted = {k: [0, s["bookmark"]] for k, s in state.items()}
    for name, stream in STREAMS.items():
        stored = {} if stream.is_report else _rows(latest_by_key(read_table(spark, folder, name)), stream.key)
        for key, row in _rows(extract.table(name), stream.key).items():
            at, account = row[stream.replication_key], row[stream.account]
            old = state.get((account, name), {"bookmark": None})["bookmark"]
            if at is None or old is None or at >= old:
                stored[key] = row
                mark = wanted.setdefault((account, name), [0, None])
                mark[0] += 1
                if at and not gaps.get((account, name), (False,))[0]:
                    mark[1] = max(mark[1] or at, at)
        assert _rows(read_table(spark, root, name), stream.key) == stored
    assert {k: [m["applied_rows"], m["bookmark"]] for k, m in marks.items()} == wanted

    again = _rows(sync.incremental_sync(spark, folder, out_root=out_root), ("account_id", "stream"))
    assert {k: m["bookmark"] for k, m in again.items()} == {k: m["bookmark"] for k, m in marks.items()}
    after = current_run(spark, "incremental_sync", out_root)
    assert after != root
    for name in (*STREAMS, "sync_state"):
        one, two = (read_table(spark, r, name) for r in (root, after))
        assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))


def test_extract_changes(spark, folder, out_root):
    found = _rows(sync.extract_changes(spark, folder), ("stream", "id"))
    gaps, listed = _tokens(folder, spark)
    wanted = {}
    for stream in sync.LISTED:
        stored, new = (_rows(df, ("id",)) for df in (latest_by_key(read_table(spark, folder, stream)),
                                                     load.load_stream(spark, folder, stream)))
        for (i,) in stored.keys() | new.keys():
            old, now = stored.get((i,)), new.get((i,))
            changed = sorted(c for c in now if c != "_fetched_at" and _plain(c, old[c]) != _plain(c, now[c])) if old and now else []
            change = "added" if not old else "missing" if not now else "changed" if changed else None
            if change and not (change == "missing" and (stream, i) in listed):
                account = (now or old)["_account_id"]
                wanted[stream, i] = (account, change, tuple(changed), not gaps.get((account, stream), (0, True))[1])
    assert {k: (r["account_id"], r["change"], r["changed_columns"], r["listing_complete"])
            for k, r in found.items()} == wanted
    assert {w[1] for w in wanted.values()} >= {"added", "changed"}


def _plain(column, value):
    """Targets with their free-form JSON parsed."""
    if column == "targets" and value:
        at = table_schema("ad_sets")["targets"].dataType.fieldNames().index("geo_targets")
        return [json.loads(v) if i == at and v else v for i, v in enumerate(value)]
    return value


def test_missing_records_and_broken_listings(spark, out_root):
    """Made-up listings: whole, without its last page, and with a record that has no id."""
    at = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    bodies = {"whole": ['{"ads": [{"id": "w1"}, {"id": "w2", "name": 7}]}'],
              "cut": ['{"ads": [], "next_page": "lost"}'],
              "nameless": ['{"ads": [{"name": "x"}]}'],
              "chained": ['{"ads": [], "next_page": "t"}', '{"ads": [], "next_page": 0}']}
    pages = [{"account_id": a, "stream": "ads", "page_no": n, "request_token": "t" if n else None, "body": b,
              "fetched_at": at} for a, found in bodies.items() for n, b in enumerate(found)]
    spark.createDataFrame([tuple(p.get(f.name) for f in API_PAGE.fields) for p in pages], API_PAGE) \
        .write.parquet(f"{out_root}/api_pages.parquet")
    ids = [("w1", "whole"), ("w2", "whole"), ("w3", "whole"), ("c1", "cut"), ("n1", "nameless"), ("k1", "chained"),
           ("u1", "unlisted")]
    for stream in sync.LISTED:
        fields = table_schema(stream).fieldNames()
        rows = spark.createDataFrame(ids if stream == "ads" else [], "id string, _account_id string")
        rows.select("id", *[F.lit(None).cast(table_schema(stream)[f].dataType).alias(f) for f in fields[1:]],
                    "_account_id", F.lit(at).alias("_fetched_at")).write.parquet(f"{out_root}/{stream}.parquet")
    found = {r.id: (r.change, r.listing_complete) for r in sync.extract_changes(spark, out_root).collect()}
    assert found == {"w3": ("missing", True), "c1": ("missing", False), "n1": ("missing", False),
                     "k1": ("missing", True), "u1": ("missing", False)}


def test_report_backfill(spark, folder):
    day = lambda t: t.date().isoformat()
    found = defaultdict(list)
    for r in sync.report_backfill(spark, folder).collect():
        found[r.entity_type, r.entity_id].append((r.report_start[:10], r.report_end[:10], r.missing_days))
        assert r.report_start.endswith("T00:00:00Z") and r.account_id
    active, delivered = defaultdict(set), defaultdict(set)
    for days, jobs in ((active, (reports.ad_daily_report, reports.campaign_daily_report)),
                       (delivered, (load.load_ads_daily_report, load.load_campaign_daily_report))):
        for kind, job in zip(("AD", "CAMPAIGN"), jobs):
            for r in job(spark, folder).select("entity_id", "start_time").collect():
                days[kind, r.entity_id].add(day(r.start_time))
    wanted = {}
    for entity, days in active.items():
        runs, last = [], None
        for d in sorted(days | delivered[entity]):
            if d in delivered[entity]:
                last = None
            elif last is None:
                runs.append(last := [d, d, 1])
            else:
                last[1:] = d, last[2] + 1
        if runs:
            wanted[entity] = [tuple(r) for r in runs]
    assert {k: sorted(v) for k, v in found.items()} == wanted
    assert any(len(v) > 1 for v in wanted.values())
