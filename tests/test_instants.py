"""Date-time strings become UTC instants only when they name a real zoned instant."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from adtide.functions.time import parse_instant

UTC = _dt.timezone.utc

CASES = [
    ("2025-03-01T23:30:00-05:00", _dt.datetime(2025, 3, 2, 4, 30, tzinfo=UTC)),
    ("2025-01-02T03:04:05Z", _dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)),
    ("2025-01-02T03:04:05.123456Z", _dt.datetime(2025, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
    ("2025-01-02T03:04:05.5+01:00", _dt.datetime(2025, 1, 2, 2, 4, 5, 500000, tzinfo=UTC)),
    ("2024-02-29T00:00:00Z", _dt.datetime(2024, 2, 29, tzinfo=UTC)),
    ("2025-02-29T00:00:00Z", None),
    ("2025-13-01T00:00:00Z", None),
    ("2025-01-02T24:30:00Z", None),
    ("2025-01-02", None),
    ("2025-01-02T03:04:05", None),
    ("20250102", None),
    ("", None),
    ("yesterday", None),
]


def _micros(when):
    return None if when is None else int((when - _dt.datetime(1970, 1, 1, tzinfo=UTC))
                                         .total_seconds() * 1_000_000)


@pytest.mark.parametrize("text,want", CASES)
def test_parse_instant(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_micros(parse_instant(F.col("t"))).alias("us")).first()["us"]
    assert got == _micros(want)
