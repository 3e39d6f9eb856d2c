"""The 22 daily report metrics, computed from counted events.

Plan shape, chosen for skewed logs (one ad or user may hold a large share of rows):

1. Amounts are summed per ad and day, then to any coarser grain. Reach needs users, so it is
   counted apart from narrow rows; a row of all amounts per user would be several times as
   wide as an event, and there are almost as many.
2. Where both are needed per user, ``user_facts`` aggregates distinct events to one row per
   (entity, day, user) with every additive amount, and ``rollup`` sums those rows. Because the
   rows are unique per user, reach is a plain conditional count there.
3. Ratios come from the grain's own sums, never from summed ratios.

Every step is a built-in expression; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.vocab import METRIC_NAMES

MICROS = 1_000_000

# Additive amounts kept per (entity, day, user); all are BIGINT sums.
COUNT_COLUMNS = ("impressions", "clicks", "starts", "first_quartiles", "midpoints",
                 "third_quartiles", "completes", "video_views", "leads", "sign_ups",
                 "purchases", "page_views", "add_to_cart", "start_checkout")
AMOUNT_COLUMNS = ("products", "cost_micros", "revenue_micros")
ADDITIVE_COLUMNS = COUNT_COLUMNS + AMOUNT_COLUMNS + ("events",)


# Event columns that the amounts are computed from.
AMOUNT_INPUTS = ("event_type", "cost_micros", "revenue_micros", "quantity", "progress_pct", "is_video")


def _is(t: str) -> Column:
    return F.col("event_type") == F.lit(t)


def event_amounts() -> list[Column]:
    """Per-group aggregate expressions over counted events (normalised types)."""
    imp = _is("IMPRESSION")
    pct = F.col("progress_pct")
    started = imp & pct.isNotNull()
    return [
        F.count_if(imp).alias("impressions"),
        F.count_if(_is("CLICK")).alias("clicks"),
        F.count_if(started).alias("starts"),
        F.count_if(imp & (pct >= 25)).alias("first_quartiles"),
        F.count_if(imp & (pct >= 50)).alias("midpoints"),
        F.count_if(imp & (pct >= 75)).alias("third_quartiles"),
        F.count_if(imp & (pct >= 100)).alias("completes"),
        F.count_if(started & F.coalesce(F.col("is_video"), F.lit(False))).alias("video_views"),
        F.count_if(_is("LEAD")).alias("leads"),
        F.count_if(_is("SIGN_UP")).alias("sign_ups"),
        F.count_if(_is("PURCHASE")).alias("purchases"),
        F.count_if(_is("PAGE_VIEW")).alias("page_views"),
        F.count_if(_is("ADD_TO_CART")).alias("add_to_cart"),
        F.count_if(_is("START_CHECKOUT")).alias("start_checkout"),
        F.coalesce(F.sum(F.when(_is("PURCHASE"), F.col("quantity"))), F.lit(0)).alias("products"),
        F.coalesce(F.sum("cost_micros"), F.lit(0)).alias("cost_micros"),
        F.coalesce(F.sum("revenue_micros"), F.lit(0)).alias("revenue_micros"),
        F.count(F.lit(1)).alias("events"),
    ]


def user_facts(counted: DataFrame, entity: str = "ad_id") -> DataFrame:
    """One row per (entity, day, user_id) with every additive amount (null user kept)."""
    return counted.groupBy(entity, "day", "user_id").agg(*event_amounts())


def add_up(amounts: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Sum additive amounts to one row per ``keys``. ``more`` aggregates go along."""
    return amounts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ADDITIVE_COLUMNS], *more)


def rollup(facts: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Sum per-user facts (unique per keys and user) to one row per ``keys``, with reach.

    ``more`` aggregates go along.
    """
    return facts.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ADDITIVE_COLUMNS],
        F.count_if((F.col("impressions") > 0) & F.col("user_id").isNotNull()).alias("reach"),
        *more,
    )


def money(micros: Column) -> Column:
    """Exact currency units of a micro-unit amount, DECIMAL(38,6)."""
    return (micros.cast("decimal(38,0)") / F.lit(MICROS)).cast("decimal(38,6)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact quotient rounded half-up to 6 places; null on a zero denominator.

    Both sides are integers (micro-units or counts scaled to micro-units); dividing
    two DECIMAL(38,0) values yields DECIMAL(38,6) rounded half-up.
    """
    return F.try_divide(numerator.cast("decimal(38,0)"),
                        denominator.cast("decimal(38,0)")).cast("decimal(38,6)")


def metric_columns(agg: DataFrame) -> dict[str, Column]:
    """All 22 metrics, keyed by lower-case metric name, from rolled-up sums."""
    c = agg
    units = F.lit(MICROS)
    return {
        "clicks": c["clicks"], "first_quartiles": c["first_quartiles"],
        "impressions": c["impressions"], "midpoints": c["midpoints"],
        "spend": money(c["cost_micros"]), "reach": c["reach"],
        "video_views": c["video_views"], "third_quartiles": c["third_quartiles"],
        "leads": c["leads"], "starts": c["starts"], "purchases": c["purchases"],
        "revenue": money(c["revenue_micros"]), "page_views": c["page_views"],
        "add_to_cart": c["add_to_cart"], "completes": c["completes"],
        "average_order_value": ratio(c["revenue_micros"], c["purchases"] * units),
        "return_on_ad_spend": ratio(c["revenue_micros"], c["cost_micros"]),
        "customer_acquisition_cost": ratio(c["cost_micros"], c["purchases"] * units),
        "cost_per_lead": ratio(c["cost_micros"], c["leads"] * units),
        "start_checkout": c["start_checkout"], "sign_ups": c["sign_ups"],
        "products": c["products"],
    }


def pack_stats(metrics: dict[str, Column]) -> Column:
    """The report ``stats`` array: one (field_type, DECIMAL(38,18) value) per metric."""
    return F.array(*[
        F.struct(F.lit(name).alias("field_type"),
                 metrics[name.lower()].cast("decimal(38,18)").alias("field_value"))
        for name in METRIC_NAMES
    ])
