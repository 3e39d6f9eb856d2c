"""The fetcher follows tokens, resends parameters, retries and stops repeated tokens."""

from __future__ import annotations

import json
import sys

from pyspark.sql import functions as F

from adtide.session import ship_by_value
from adtide.sources import fetch as FE

BASE = "https://api.example.test/v1/ad_accounts/{account_id}"


class MadeUpApi:
    """A made-up advertising API held in memory.

    acc-1 lists three campaign pages (the second answers 429 once), acc-2 lists
    campaigns whose second page points back at itself, and report requests are
    answered only when every report parameter is present.
    """

    def __init__(self):
        self.throttled = set()
        self.calls = []

    def __call__(self, url, params):
        self.calls.append((url, tuple(params)))
        args = dict(params)
        if url.endswith("/acc-1/campaigns"):
            offset = args.get("offset")
            if offset == "p2" and offset not in self.throttled:
                self.throttled.add(offset)
                return 429, '{"error": "slow down"}'
            nxt = {None: "p2", "p2": 3, "3": None}[offset]
            return 200, json.dumps({"campaigns": [{"id": f"c-{offset}"}], "next_page": nxt})
        if url.endswith("/acc-2/campaigns"):
            return 200, json.dumps({"campaigns": [], "next_page": "again"})
        if url.endswith("/aggregate_reports"):
            names = [n for n, _ in params]
            needed = {"entity_type", "entity_ids_type", "entity_ids", "report_start",
                      "report_end", "granularity", "fields"}
            if not needed <= set(names):
                return 400, '{"error": "missing parameter"}'
            token = args.get("continuation_token")
            body = {"rows": [], "continuation_token": None if token else "more"}
            return 200, json.dumps(body)
        return 404, "{}"


def _requests(spark):
    return spark.createDataFrame(
        [("acc-1", "campaigns", None, BASE.format(account_id="acc-1") + "/campaigns", []),
         ("acc-2", "campaigns", None, BASE.format(account_id="acc-2") + "/campaigns", [])],
        FE.REQUEST_SCHEMA)


def test_entity_chains(spark):
    ship_by_value(sys.modules[__name__])
    pages = FE.fetch_pages(_requests(spark), MadeUpApi, partitions=2, backoff=0.0)
    got = sorted((r["account_id"], r["page_no"], r["request_token"], r["status"], r["chain_error"])
                 for r in pages.collect())
    assert got == [("acc-1", 0, None, 200, None), ("acc-1", 1, "p2", 200, None),
                   ("acc-1", 2, "3", 200, None),
                   ("acc-2", 0, None, 200, None), ("acc-2", 1, "again", 200, "repeated_token")]


def test_report_chains_resend_parameters(spark):
    ship_by_value(sys.modules[__name__])
    rows = spark.createDataFrame(
        [("acc-1", "AD", "ad-1", "AD_ID", "2025-01-01", "2025-12-31", "DAY",
          ["IMPRESSIONS", "CLICKS"])],
        "account_id string, entity_type string, entity_id string, entity_ids_type string, "
        "report_start string, report_end string, granularity string, fields array<string>")
    requests = FE.report_requests_for(rows, BASE)
    pages = FE.fetch_pages(requests, MadeUpApi, partitions=1, backoff=0.0)
    got = sorted((r["stream"], r["page_no"], r["request_token"], r["status"])
                 for r in pages.collect())
    assert got == [("ads_daily_report", 0, None, 200), ("ads_daily_report", 1, "more", 200)]


def test_entity_requests_cover_every_stream(spark):
    accounts = spark.createDataFrame([("acc-1",), ("acc-1",), ("acc-2",)], "id string")
    reqs = FE.entity_requests(accounts, BASE)
    got = sorted((r["account_id"], r["stream"], r["url"]) for r in reqs.collect())
    assert len(got) == 8
    assert ("acc-1", "ads", "https://api.example.test/v1/ad_accounts/acc-1/ads") in got
    assert ("acc-2", "ad_accounts", "https://api.example.test/v1/ad_accounts/acc-2") in got
    assert reqs.where(F.size("params") != 0).count() == 0
