"""Declared record schemas of the six extract streams, plus the event log.

Every column is nullable in Spark; the declared constraints (required members,
metric names, date-time format) are enforced by :mod:`adtide.sources.pages`.
Money stays in integer micro-units, durations in milliseconds, metric values are
exact decimals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()
I = T.IntegerType()
STAT_VALUE = T.DecimalType(38, 18)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


# A free-form JSON object member (geo targets). Declared as a variant, stored as JSON text.
FREE_FORM = T.VariantType()

AD_ACCOUNT = _struct(
    ("id", S), ("business_id", S), ("created_at", TS), ("updated_at", TS),
    ("country_code", S), ("industry", S), ("website", S),
    ("billing_address", _struct(("name", S), ("street", S), ("city", S), ("region", S),
                                ("postal_code", S), ("tax_region", S))),
    ("legal_entity_name", S), ("status", S), ("status_reason", S), ("name", S),
    ("ad_account_role", S), ("tax_id", S), ("currency_code", S),
)

CAMPAIGN = _struct(
    ("id", S), ("name", S), ("created_at", TS), ("updated_at", TS),
    ("purchase_order", S), ("status", S), ("objective", S), ("delivery_goal_group", S),
)

AD_SET = _struct(
    ("id", S), ("name", S), ("campaign_id", S),
    ("start_time", TS), ("end_time", TS), ("created_at", TS), ("updated_at", TS),
    ("delivery", S), ("status", S), ("category", S), ("cost_model", S), ("asset_format", S),
    ("bid_strategy", S), ("bid_micro_amount", L), ("pacing", S),
    ("frequency_caps", _arr(_struct(("frequency_unit", S), ("frequency_period", L),
                                    ("max_impressions", L)))),
    ("budget", _struct(("micro_amount", L), ("type", S), ("currency", S))),
    ("promotion", _struct(("promotion_goal", S), ("promotion_target_id", S),
                          ("conversion_events", _arr(_struct(("tracking_event_type", S),
                                                             ("window_duration_ms", L)))))),
    ("targets", _struct(
        ("age_ranges", _arr(_struct(("min", L), ("max", L)))),
        ("genders", _arr(S)), ("platforms", _arr(S)), ("geo_targets", FREE_FORM),
        ("genre_ids", _arr(S)), ("interest_ids", _arr(S)), ("artist_ids", _arr(S)),
        ("podcast_episode_topic_ids", _arr(S)), ("language", S), ("playlist_ids", _arr(S)),
        ("placements", _arr(S)),
    )),
)

AD = _struct(
    ("id", S), ("name", S), ("created_at", TS), ("updated_at", TS),
    ("start_time", TS), ("end_time", TS), ("delivery", S), ("ad_set_id", S), ("status", S),
    ("reject_reason", S), ("ad_preview_url", S), ("advertiser_name", S),
    ("call_to_action", _struct(("text", S), ("language", S), ("clickthrough_url", S))),
    ("assets", _struct(("asset_id", S), ("companion_asset_id", S), ("logo_asset_id", S))),
    ("tagline", S),
    ("third_party_tracking", _arr(_struct(("measurement_partner", S), ("url", S)))),
    ("ad_account_id", S),
)

STAT = _struct(("field_type", S), ("field_value", STAT_VALUE))
STATS = _arr(STAT)

REPORT_ROW = _struct(
    ("entity_type", S), ("entity_id", S), ("entity_name", S), ("entity_status", S),
    ("start_time", TS), ("end_time", TS), ("stats", STATS),
)

AD_EVENT = _struct(
    ("event_id", L), ("ts", TS), ("ad_id", S), ("user_id", S), ("event_type", S),
    ("cost_micros", L), ("revenue_micros", L), ("quantity", L), ("progress_pct", I),
    ("is_video", T.BooleanType()), ("received_at", TS),
)

API_PAGE = _struct(
    ("account_id", S), ("stream", S), ("entity_id", S), ("page_no", I),
    ("request_token", S), ("body", S), ("fetched_at", TS),
)


@dataclass(frozen=True)
class Stream:
    """One extract stream: where its records sit in a response and how they are keyed."""

    name: str
    schema: T.StructType
    # Member of the response root holding the record array; None means the root itself.
    records_at: str | None
    key: tuple[str, ...]
    is_report: bool = False
    # Report entity type and the entity stream whose ids a report row must name.
    entity_type: str | None = None
    parent: str | None = None

    @property
    def replication_key(self) -> str:
        """The column by which a stream is loaded incrementally."""
        return "start_time" if self.is_report else "updated_at"

    @property
    def account(self) -> str:
        """The column of the stored table that names a record's account."""
        return "id" if self.name == "ad_accounts" else "_account_id"


STREAMS: dict[str, Stream] = {
    "ad_accounts": Stream("ad_accounts", AD_ACCOUNT, None, ("id",)),
    "campaigns": Stream("campaigns", CAMPAIGN, "campaigns", ("id",)),
    "ad_sets": Stream("ad_sets", AD_SET, "ad_sets", ("id",)),
    "ads": Stream("ads", AD, "ads", ("id",)),
    "ads_daily_report": Stream("ads_daily_report", REPORT_ROW, "rows",
                               ("entity_id", "start_time", "end_time"), True, "AD", "ads"),
    "campaign_daily_report": Stream("campaign_daily_report", REPORT_ROW, "rows",
                                    ("entity_id", "start_time", "end_time"), True, "CAMPAIGN",
                                    "campaigns"),
}

ENTITY_STREAMS = ("ad_accounts", "campaigns", "ad_sets", "ads")
REPORT_STREAMS = ("ads_daily_report", "campaign_daily_report")

# Date-time members that sit at the top level of entity and report records.
DATETIME_MEMBERS = ("created_at", "updated_at", "start_time", "end_time")


def plain(t: T.DataType) -> T.DataType:
    """The Spark type a declared type is stored as (free-form members become text)."""
    if isinstance(t, T.VariantType):
        return S
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, plain(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(plain(t.elementType), True)
    return t


def table_schema(stream: str) -> T.StructType:
    """Stored column types of a stream's typed table, without lineage columns."""
    return plain(STREAMS[stream].schema)
