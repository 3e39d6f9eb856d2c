"""Chain reassembly equals a page-by-page walk, on made-up chains and on the test tables."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from pyspark.sql import functions as F

from adtide.operators.chains import chain_ends
from adtide.plans.pages import next_tokens
from adtide.schemas import API_PAGE
from adtide.session import read_table

T0 = _dt.datetime(2026, 1, 2, tzinfo=_dt.timezone.utc)


def _page(account, stream, token, nxt, page_no, minutes=0, entity=None, body=None):
    if body is None:
        doc = {stream: [{"id": f"{token}-rec"}]}
        if nxt is not None:
            doc["next_page"] = nxt
        body = json.dumps(doc)
    return (account, stream, entity, page_no, token, body, T0 + _dt.timedelta(minutes=minutes))


def _made_up_pages():
    """Made-up request chains covering every way a chain can end."""
    rows = [
        # complete: start -> a -> b -> end
        _page("acc-1", "campaigns", None, "a", 0),
        _page("acc-1", "campaigns", "a", "b", 1),
        _page("acc-1", "campaigns", "b", None, 2),
        # truncated: the token "zz" was never fetched
        _page("acc-2", "campaigns", None, "p", 0),
        _page("acc-2", "campaigns", "p", "zz", 1),
        # loop: start -> x -> y -> z -> y
        _page("acc-3", "ads", None, "x", 0),
        _page("acc-3", "ads", "x", "y", 1),
        _page("acc-3", "ads", "y", "z", 2),
        _page("acc-3", "ads", "z", "y", 3),
        # a page pointing at itself
        _page("acc-4", "ads", None, "s", 0),
        _page("acc-4", "ads", "s", "s", 1),
        # unreadable page in the middle
        _page("acc-5", "ad_sets", None, "u1", 0),
        _page("acc-5", "ad_sets", "u1", None, 1, body="{not json"),
        # unreadable first page
        _page("acc-6", "ad_sets", None, None, 0, body="<html>"),
        # a refetched page: the later fetch ends the chain
        _page("acc-7", "campaigns", None, "r", 0),
        _page("acc-7", "campaigns", "r", "gone", 1, minutes=1),
        _page("acc-7", "campaigns", "r", None, 1, minutes=5),
        # the same token in two entities' report chains stays apart
        _page("acc-8", "ads_daily_report", None, "k", 0, entity="ad-1"),
        _page("acc-8", "ads_daily_report", "k", None, 1, entity="ad-1"),
        _page("acc-8", "ads_daily_report", None, "k", 0, entity="ad-2"),
        # a numeric token and an empty token
        _page("acc-9", "campaigns", None, None, 0, body='{"campaigns": [], "next_page": 7}'),
        _page("acc-9", "campaigns", "7", None, 1, body='{"campaigns": [], "next_page": ""}'),
        # a report chain continued through continuation_token
        _page("acc-10", "campaign_daily_report", None, None, 0, entity="c-1",
              body='{"rows": [], "continuation_token": "ct"}'),
        _page("acc-10", "campaign_daily_report", "ct", None, 1, entity="c-1",
              body='{"rows": [], "next_page": null}'),
    ]
    return rows


def walk(rows) -> dict:
    """Reference walker: follow tokens page by page with plain Python."""
    latest = {}
    for r in rows:
        if r["request_token"] is None:
            continue
        key = (r["account_id"], r["stream"], r["entity_id"], r["request_token"])
        if key not in latest or r["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = r
    out = {}
    for r in rows:
        if r["page_no"] != 0 or r["request_token"] is not None:
            continue
        group = (r["account_id"], r["stream"], r["entity_id"])
        seen, page, count = set(), r, 1
        while True:
            if not page["body_ok"]:
                state = "unreadable"
                break
            if page["next_token"] is None:
                state = "complete"
                break
            key = group + (page["next_token"],)
            if key not in latest:
                state = "truncated"
                break
            if key in seen:
                state = "loop"
                break
            seen.add(key)
            page = latest[key]
            count += 1
        out[group + (r["fetched_at"],)] = (count, state)
    return out


def _compare(pages):
    toks = next_tokens(pages)
    got = {(r["account_id"], r["stream"], r["entity_id"], r["fetched_at"]): (r["pages"], r["end_state"])
           for r in chain_ends(toks).collect()}
    want = walk(toks.select("account_id", "stream", "entity_id", "page_no", "request_token",
                            "fetched_at", "body_ok", "next_token").collect())
    assert got == want
    return got


def test_made_up_chains(spark):
    got = _compare(spark.createDataFrame(_made_up_pages(), API_PAGE))
    states = {k[0] + "/" + (k[2] or ""): v for k, v in got.items()}
    assert states["acc-1/"] == (3, "complete")
    assert states["acc-2/"] == (2, "truncated")
    assert states["acc-3/"] == (4, "loop")
    assert states["acc-4/"] == (2, "loop")
    assert states["acc-5/"] == (2, "unreadable")
    assert states["acc-6/"] == (1, "unreadable")
    assert states["acc-7/"] == (2, "complete")
    assert states["acc-8/ad-1"] == (2, "complete")
    assert states["acc-8/ad-2"] == (1, "truncated")
    assert states["acc-9/"] == (2, "complete")
    assert states["acc-10/c-1"] == (2, "complete")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_test_tables_match_walker(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _compare(read_table(spark, folder, "api_pages"))
    assert got


def test_numeric_token_text(spark):
    pages = spark.createDataFrame(_made_up_pages(), API_PAGE)
    toks = next_tokens(pages).where(F.col("account_id") == "acc-9").orderBy("page_no").collect()
    assert [r["next_token"] for r in toks] == ["7", None]
