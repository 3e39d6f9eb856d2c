"""Views of the report ``stats`` array: filtered, long (one row per entry), wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.vocab import METRIC_NAMES

KEY = ("entity_type", "entity_id", "start_time", "end_time")


def check_metrics(metrics: Sequence[str] | None) -> list[str]:
    """The requested metric names (default all 22); an unknown name is an error."""
    if metrics is None:
        return list(METRIC_NAMES)
    unknown = [m for m in metrics if m not in METRIC_NAMES]
    if unknown:
        raise ValueError(f"unknown metric names: {unknown}")
    return list(metrics)


def select_metrics(stats: Column, metrics: Sequence[str] | None = None) -> Column:
    """Entries of ``stats`` whose field_type is requested, in order, repeats kept."""
    wanted = F.array(*[F.lit(m) for m in check_metrics(metrics)])
    return F.filter(stats, lambda s: F.coalesce(F.array_contains(wanted, s["field_type"]),
                                                F.lit(False)))


def stats_long(reports: DataFrame) -> DataFrame:
    """One row per stats entry with its 0-based ``ordinal``; empty or null stats give none."""
    return reports.select(*KEY, F.posexplode("stats").alias("ordinal", "_s")).select(
        *KEY, "ordinal", F.col("_s.field_type").alias("field_type"),
        F.col("_s.field_value").alias("field_value"))


def metric_value(stats: Column, name: str) -> Column:
    """Value of the last entry named ``name``; null when absent (or its value is null)."""
    matches = F.filter(stats, lambda s: s["field_type"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["field_value"]


def stats_wide(reports: DataFrame) -> DataFrame:
    """One row per report row with one column per metric (lower-case names)."""
    return reports.select(*KEY, *[metric_value(F.col("stats"), m).alias(m.lower())
                                  for m in METRIC_NAMES])
