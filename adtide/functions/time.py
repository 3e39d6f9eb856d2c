"""Date and instant expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtide.vocab import DEFAULT_END_DATE, DEFAULT_START_DATE

MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 date-time with seconds, optional fraction and a zone (Z or +hh:mm / -hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def parse_instant(text: Column) -> Column:
    """UTC instant of an ISO-8601 date-time string with a zone; null when not one.

    The pattern check rejects bare dates, digits and zone-less text; the cast then
    rejects names of no real instant (month 13, February 30).
    """
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def _as_date(value: object, default: str) -> _dt.date:
    if value is None:
        return _dt.date.fromisoformat(default)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc)
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) > 10:
        moment = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if moment.tzinfo is not None:
            moment = moment.astimezone(_dt.timezone.utc)
        return moment.date()
    return _dt.date.fromisoformat(text)


def report_bounds(start_date: object = None, end_date: object = None) -> tuple[_dt.date, _dt.date]:
    """Resolve a report date range.

    Each bound may be a date, a ``YYYY-MM-DD`` string or a date-time (taken as its UTC
    day); a missing bound takes the default (2025-01-01 to 2025-12-31). A start after
    the end is an error.
    """
    start = _as_date(start_date, DEFAULT_START_DATE)
    end = _as_date(end_date, DEFAULT_END_DATE)
    if start > end:
        raise ValueError(f"report range starts after it ends: {start} > {end}")
    return start, end


def range_window(start: _dt.date, end: _dt.date) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open instant range [start 00:00 UTC, end + 1 day 00:00 UTC)."""
    lo = _dt.datetime.combine(start, _dt.time(), tzinfo=_dt.timezone.utc)
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)
    return lo, hi


def in_range(ts: Column, start: _dt.date, end: _dt.date) -> Column:
    """Instant filter for whole UTC days from ``start`` through ``end``.

    Written as plain comparisons with literals so the filter reaches the Parquet scan.
    """
    lo, hi = range_window(start, end)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


#: Pattern that renders a date as a request's bound, like :func:`render_bound`.
MIDNIGHT = "yyyy-MM-dd'T'00:00:00'Z'"


def render_bound(day: _dt.date) -> str:
    """A bound as the request renders it: ``YYYY-MM-DDT00:00:00Z``."""
    return f"{day.isoformat()}T00:00:00Z"
