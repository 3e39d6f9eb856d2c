"""Event log operators: type normalisation, validation, redelivery removal, date range.

Redelivered events are exact copies sharing an ``event_id``. Removing them is a hash
aggregation on all columns: copies inside one input split collapse before the shuffle,
and rows spread evenly over reducers even when one ad or user holds a large share of
the log.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.time import in_range, utc_day
from adtide.vocab import EVENT_TYPES

EVENT_COLUMNS = ("event_id", "ts", "ad_id", "user_id", "event_type", "cost_micros",
                 "revenue_micros", "quantity", "progress_pct", "is_video", "received_at")


def normalized_type(col: Column) -> Column:
    """Event type trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def rejection_reason(events: DataFrame) -> Column:
    """Why an event is unusable, or null: an unknown or null type wins over a null ad."""
    typ = normalized_type(events["event_type"])
    return (F.when(typ.isNull() | ~typ.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
            .when(events["ad_id"].isNull(), F.lit("missing_ad_id")))


def classify_events(events: DataFrame) -> DataFrame:
    """Events with the normalised type and a ``_reason`` column (null for usable events)."""
    return events.select(
        *[normalized_type(events[c]).alias(c) if c == "event_type" else events[c]
          for c in EVENT_COLUMNS],
        rejection_reason(events).alias("_reason"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Usable events with the normalised type; copies are not yet removed."""
    typed = events.select(*[normalized_type(events[c]).alias(c) if c == "event_type"
                            else events[c] for c in EVENT_COLUMNS])
    return typed.where(F.col("event_type").isin(*EVENT_TYPES) & F.col("ad_id").isNotNull())


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``. Copies are equal in every column, so whole rows are compared:
    that hashes, where keeping any one row of each id would sort the log twice."""
    return events.distinct()


def filter_report_range(events: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Events whose ``ts`` lies in whole UTC days ``start`` through ``end``."""
    return events.where(in_range(events["ts"], start, end))


def counted_events(events: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Clean, distinct events (optionally in a report range) with their UTC ``day``.

    The range filter is applied to the raw scan first so it is pushed into Parquet. With
    ``columns``, only those are kept beside id and day: removing copies holds whole rows in
    memory, and Spark can't drop unused columns there by itself.
    """
    if start is not None and end is not None:
        events = filter_report_range(events, start, end)
    clean = clean_events(events)
    if columns is not None:
        return dedupe_events(clean.select("event_id", utc_day(clean["ts"]).alias("day"), *columns))
    clean = dedupe_events(clean)
    return clean.withColumn("day", utc_day(clean["ts"]))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct events, quarantined events with ``reason``) of a raw event log."""
    classified = classify_events(events)
    valid = dedupe_events(classified.where(F.col("_reason").isNull()).drop("_reason"))
    rejected = (classified.where(F.col("_reason").isNotNull())
                .withColumnRenamed("_reason", "reason"))
    return valid, rejected
