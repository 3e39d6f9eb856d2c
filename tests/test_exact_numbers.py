"""Long numbers keep every digit, and bad bodies and missing settings are refused."""

from __future__ import annotations

import datetime as _dt
import decimal

import pytest
from pyspark.sql import functions as F

from adtide.functions import variant as V
from adtide.plans import pages as plans
from adtide.schemas import API_PAGE
from adtide.session import write_parquet
from adtide.sources import literals, pages

DAY = '"start_time": "2025-01-01T00:00:00Z", "end_time": "2025-01-02T00:00:00Z"'
LITERALS = ["1.2345678901234567891e3", "12345678901234567.891234567890123456789012", "-2E-3", "1e25",
            "7"]


def _page(spark, stream: str, body: str):
    """One made-up page."""
    values = {"account_id": "acct", "stream": stream, "page_no": 0, "body": body,
              "fetched_at": _dt.datetime(2026, 1, 2, tzinfo=_dt.timezone.utc)}
    return spark.createDataFrame([tuple(values.get(f.name) for f in API_PAGE.fields)], API_PAGE)


def _records(spark, stream: str, body: str):
    return pages.page_records(_page(spark, stream, body))


def test_long_metric_values_are_exact(spark):
    stats = ", ".join(f'{{"field_type": "SPEND", "field_value": {x}}}' for x in LITERALS)
    page = _page(spark, "ads_daily_report", f'{{"rows": [{{"entity_id": "a", {DAY}, "stats": [{stats}]}}]}}')
    row = pages.decode_records(page, "ads_daily_report").first()
    places = decimal.Decimal(1).scaleb(-18)
    with decimal.localcontext(prec=60):
        wanted = [decimal.Decimal(x).quantize(places, decimal.ROUND_HALF_UP) for x in LITERALS]
    assert [s["field_value"] for s in row["stats"]] == [*wanted[:3], None, wanted[4]]
    assert row["_reasons"] == ["overflow"]
    record = pages.extract_records(page).first()["record"]
    assert all(f'"field_value":{x}' in record for x in LITERALS)


def test_conformed_records_keep_long_numbers(spark, tmp_path):
    body = '{"ad_sets": [{"id": "s", "bid_micro_amount": 1.2345678901234567891e3, "other": 1}]}'
    _page(spark, "ad_sets", body).write.parquet(f"{tmp_path}/api_pages.parquet")
    row = plans.conform_schema(spark, str(tmp_path)).first()
    assert '"bid_micro_amount":1.2345678901234567891e3' in row["record"] and row["dropped"] == ["other"]


def test_text_after_the_body_makes_it_unreadable(spark):
    for body in ('{"campaigns": []} <html>oops', '{"campaigns": []}, 1', '{"campaigns": []}] <html>',
                 '{"campaigns": []}}', '{"campaigns": [01e5]}', "{}{}", ""):
        found = pages.rejected_pages(_records(spark, "campaigns", body)).first()
        assert found["reasons"] == ["unreadable_body"]
    assert pages.rejected_pages(_records(spark, "campaigns", '{"campaigns": []} \n')).isEmpty()


def test_repeated_names_are_read_and_the_last_counts(spark):
    body = '{"campaigns": [{"id": "a", "name": "x", "name": "y"}], "next_page": 1, "next_page": null}'
    row = pages.decode_records(_page(spark, "campaigns", body), "campaigns").first()
    assert (row["id"], row["name"], row["_reasons"]) == ("a", "y", [])


def test_numbers_anywhere_keep_their_digits(spark):
    record = ('{"a-b":1.2345678901234567891e3,"id":"1e5, \\" 2e7 ","list":[1E2,{"c":[-3e-4]}],'
              '"x":{"__number__":"12"}}')
    found = _records(spark, "campaigns", f'{{"campaigns": [{record}, 5e3]}}').where("_pos is not null")
    text = found.select(F.to_json("_rec"), V.json_text(F.col("_rec"))).collect()
    assert text[0][1] == record and text[1][1] == "5e3"


def test_tokens_follow_the_rule_for_bodies(spark):
    long = "1" * 41
    for body, ok, token in ((f'{{"ads": [], "next_page": {long}}}', True, long), ('{"ads": [], "next_page": 0.0}', True, None),
                            ('{"ads": [], "next_page": "t"} x', False, None), ('{"ads": [], "next_page": 7}', True, "7")):
        row = plans.next_tokens(_page(spark, "ads", body)).first()
        assert (row["body_ok"], row["next_token"]) == (ok, token)


def test_a_stat_without_a_name_has_one_reason(spark):
    stats = '[{"field_value": 1}], "other": 1'
    page = _page(spark, "ads_daily_report", f'{{"rows": [{{"entity_id": "a", {DAY}, "stats": {stats}}}]}}')
    assert pages.decode_records(page, "ads_daily_report").first()["_reasons"] == ["missing_required"]


@pytest.mark.parametrize("entry", ["5", "1e30", "null", "[]", '"x"'])
def test_entries_that_are_no_objects(spark, entry):
    """Told apart from objects whether or not the other entries can be read at once."""
    stats = f'[{{"field_type": "CLICKS", "field_value": 1}}, {entry}]'
    page = _page(spark, "ads_daily_report", f'{{"rows": [{{"entity_id": "a", {DAY}, "stats": {stats}}}, {entry}]}}')
    one, two = pages.decode_records(page, "ads_daily_report").orderBy("_pos").collect()
    assert one["_reasons"] == ["wrong_type"] and two["_reasons"] == ["missing_required", "wrong_type"]


def test_half_of_an_escaped_pair_is_replaced():
    body = r'{"rows": [{"stats": [{"field_type": "\ud83d", "field_value": 1}]}]}'
    assert literals.stat_literals(body) == [(0, 0, "?", "1")]


def test_accounts_must_be_given(spark, sf001):
    for missing in (None, []):
        with pytest.raises(ValueError):
            plans.filter_accounts(spark, sf001, missing)


def test_partitioned_table_without_rows_reads_back(spark, out_root):
    rows = spark.range(0).select("id", F.current_date().alias("day"))
    assert write_parquet(rows, f"{out_root}/none", ["day"]).dtypes == [("id", "bigint"), ("day", "date")]
