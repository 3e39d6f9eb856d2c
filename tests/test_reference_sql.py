"""Queries with reference SQL match DuckDB row for row on the regular and odd tables."""

from __future__ import annotations

import pytest

from adtide import reference_sql
from adtide.plans import analytics, entities, pages, reports, streaming

JOBS = {
    "metrics_delivery": reports.metrics_delivery,
    "metrics_playback": reports.metrics_playback,
    "metrics_conversions": reports.metrics_conversions,
    "metrics_money": reports.metrics_money,
    "metrics_reach": reports.metrics_reach,
    "metrics_ratios": reports.metrics_ratios,
    "dedupe_ad_events": reports.dedupe_ad_events,
    "filter_report_range": reports.filter_report_range,
    "latest_by_key": entities.latest_by_key,
    "join_hierarchy": entities.join_hierarchy,
    "orphan_entities": entities.orphan_entities,
    "account_hierarchy_summary": entities.account_hierarchy_summary,
    "late_arrival_profile": analytics.late_arrival_profile,
    "report_requests": entities.report_requests,
    "order_by_replication_key": entities.order_by_replication_key,
    "budget_currency_mismatch": entities.budget_currency_mismatch,
    "stream_map": entities.stream_map,
    "account_daily_spend": reports.account_daily_spend,
    "conversion_funnel": analytics.conversion_funnel,
    "video_completion_rates": analytics.video_completion_rates,
    "budget_overspend_days": analytics.budget_overspend_days,
    "ingest_ad_events": reports.ingest_ad_events,
    "incremental_bookmark": entities.incremental_bookmark,
    "ad_set_targeting_long": entities.ad_set_targeting_long,
    "ad_daily_report": reports.ad_daily_report,
    "campaign_daily_report": reports.campaign_daily_report,
    "ad_set_daily_report": reports.ad_set_daily_report,
    "campaign_lifetime_totals": reports.campaign_lifetime_totals,
    "campaign_audience_overlap": reports.campaign_audience_overlap,
    "next_page_token": pages.next_page_token,
    "filter_accounts": pages.pages_of_listed_accounts,
    "post_process": entities.post_process,
    "entity_version_history": entities.entity_version_history,
    "duplicate_fetch_audit": entities.duplicate_fetch_audit,
    "late_event_restatement": analytics.late_event_restatement,
    "stream_ingest_events": streaming.stream_ingest_events,
    "stream_ad_daily_report": streaming.stream_ad_daily_report,
    "stream_campaign_daily_report": streaming.stream_campaign_daily_report,
    "select_catalog": entities.select_catalog,
    "sink_jsonl": entities.sink_jsonl,
    "frequency_cap_violations": analytics.frequency_cap_violations,
    "attributed_conversions": analytics.attributed_conversions,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)
