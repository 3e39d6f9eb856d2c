"""Jobs over stored pages on made-up responses, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from adtide.plans import pages
from adtide.schemas import API_PAGE

AT = dt.datetime(2026, 1, 2)
DAY = {"start_time": "2025-03-01T00:00:00Z", "end_time": "2025-03-02T01:00:00+01:00"}


def _row(entity: str, kind: str, *stats) -> dict:
    return {"entity_type": kind, "entity_id": entity, "entity_name": "n", "entity_status": "ACTIVE", **DAY,
            "stats": [{"field_type": t, "field_value": v} for t, v in stats]}


BODIES = {
    "ad_accounts": [{"id": "acct", "Currency Code": "x", "currency_code": "EUR", "billing_address": {"city": "Bern", "zip": 1}}],
    "ad_sets": {"ad_sets": [{
        "id": "s1", "bid_micro_amount": 5, "budget": {"micro_amount": 7, "type": "DAILY", "currency": "EUR"},
        "frequency_caps": [{"frequency_unit": "DAY", "frequency_period": 1, "max_impressions": 3}, None],
        "targets": {"genders": ["MALE", None], "geo_targets": {"countries": "SE"}, "age_ranges": [{"min": 18}]}}]},
    "ads": {"ads": [{
        "id": "a1", "name": " ü ", "created_at": "2025-01-01T02:00:00+02:00", "ad_set_id": "s1",
        "call_to_action": {"text": "Go", "other": 1}, "third_party_tracking": [{"url": "u"}, None],
        "assets": None}, {"id": "a2", "callToAction": 1, "call_to_action": {"text": "Stop"}}]},
    "ads_daily_report": {"rows": [_row("a1", "AD", ("CLICKS", 2), ("SPEND", 0.1), ("CLICKS", None)),
                                  _row("a9", "AD", ("CLICKS", 1))]},
    "campaign_daily_report": {"rows": [_row("c1", "CAMPAIGN", ("REACH", 4)), _row("C1", "CAMPAIGN")]},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("pages"))
    made = [{"account_id": "acct", "stream": s, "page_no": 3, "body": json.dumps(b), "fetched_at": AT}
            for s, b in BODIES.items()]
    spark.createDataFrame([tuple(p.get(f.name) for f in API_PAGE.fields) for p in made], API_PAGE) \
        .write.parquet(f"{root}/api_pages.parquet")
    for table, ids in {"ads": ["a1", "a1"], "campaigns": ["c1"]}.items():
        spark.createDataFrame([(i,) for i in ids], "id string").write.parquet(f"{root}/{table}.parquet")
    return root


def _only(row) -> dict:
    """A row's members that are not null."""
    return {k: v for k, v in row.asDict(recursive=True).items() if v is not None}


LINEAGE = {"_account_id": "acct", "_fetched_at": AT, "_page_no": 3, "_pos": 0}


def test_scans_of_entities(spark, folder):
    (account,) = pages.scan_ad_accounts(spark, folder).collect()
    address = dict.fromkeys(["name", "street", "city", "region", "postal_code", "tax_region"]) | {"city": "Bern"}
    assert _only(account) == {"id": "acct", "currency_code": "EUR", "billing_address": address, **LINEAGE}

    (ad_set,) = pages.scan_ad_sets(spark, folder).collect()
    found = _only(ad_set)
    targets = {k: v for k, v in found.pop("targets").items() if v is not None}
    assert targets == {"genders": ["MALE", None], "geo_targets": '{"countries":"SE"}',
                       "age_ranges": [{"min": 18, "max": None}]}
    assert found == {"id": "s1", "bid_micro_amount": 5, **LINEAGE,
                     "budget": {"micro_amount": 7, "type": "DAILY", "currency": "EUR"},
                     "frequency_caps": [{"frequency_unit": "DAY", "frequency_period": 1, "max_impressions": 3}, None]}

    one, two = pages.scan_ads(spark, folder).orderBy("_pos").collect()
    assert _only(one) == {
        "id": "a1", "name": " ü ", "created_at": dt.datetime(2025, 1, 1), "ad_set_id": "s1", **LINEAGE,
        "call_to_action": {"text": "Go", "language": None, "clickthrough_url": None},
        "third_party_tracking": [{"measurement_partner": None, "url": "u"}, None]}
    assert two.id == "a2" and two["_pos"] == 1


def test_report_rows_of_listed_and_chosen_entities(spark, folder):
    ids = lambda df: sorted(r.entity_id for r in df.collect())
    (row,) = pages.join_ad_reports(spark, folder).collect()
    assert (row.entity_id, row.start_time, row.end_time) == ("a1", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2))
    assert [tuple(s) for s in row.stats] == [("CLICKS", 2), ("SPEND", Decimal("0.1")), ("CLICKS", None)]
    assert ids(pages.join_campaign_reports(spark, folder)) == ["c1"]
    assert ids(pages.filter_report_entities(spark, folder)) == ["a1", "a9"]
    assert ids(pages.filter_report_entities(spark, folder, "CAMPAIGN", ["C1", "a1"])) == ["C1"]
    assert ids(pages.filter_report_entities(spark, folder, "AD", [])) == []
    with pytest.raises(ValueError):
        pages.filter_report_entities(spark, folder, "ad")


def test_chosen_metrics_keep_order_and_repeats(spark, folder):
    (row,) = pages.select_metrics(spark, folder, ["CLICKS"]).collect()
    assert [tuple(s) for s in row.stats] == [("CLICKS", 2), ("CLICKS", None)]
    with pytest.raises(ValueError):
        pages.select_metrics(spark, folder, ["clicks"])


def test_column_names_and_collisions(spark, folder):
    found = {(r.stream, r.source_name): (r.column_name, r.collision)
             for r in pages.normalize_column_names(spark, folder).collect()}
    assert found["ad_accounts", "Currency Code"] == found["ad_accounts", "currency_code"] == ("currency_code", True)
    assert found["ads", "id"] == ("id", False)
    assert found["ads", "callToAction"] == found["ads", "call_to_action"] == ("call_to_action", True)
