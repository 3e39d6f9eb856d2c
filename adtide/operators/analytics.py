"""Delivery analytics from the event log: approximate reach, frequency, funnel, pacing.

Approximate distinct counts use mergeable HLL sketches (``hll_sketch_agg`` and
``hll_union_agg``): sketches are built per (ad, day) where events already sit, and
only the sketches travel through the ad → campaign mapping. Quantiles use
``percentile_approx``, whose summaries also merge map-side, so a hot ad or campaign
never gathers its rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.time import utc_day
from adtide.operators.entities import latest_by_key
from adtide.operators.events import clean_events, counted_events, dedupe_events, filter_report_range
from adtide.operators.metrics import ratio, user_facts
from adtide.operators.reports import ad_to_ad_set, ad_to_campaign
from adtide.session import shared_dir
from adtide.vocab import FUNNEL_STAGES

# Sketch size: 2^14 registers, about 0.8% standard error, far inside an 8% allowance.
HLL_LG_K = 14
# Rank accuracy of frequency quantiles: errors of at most n / 10000 ranks.
QUANTILE_ACCURACY = 10_000


def _impression_user() -> Column:
    return F.when(F.col("event_type") == "IMPRESSION", F.col("user_id"))


def approx_daily_reach(events: DataFrame) -> DataFrame:
    """Estimated distinct impression users per ad and UTC day, over all clean events.

    Copies of an event change neither the groups nor the distinct users, so no
    redelivery pass is needed.
    """
    clean = clean_events(events).withColumn("day", utc_day(F.col("ts")))
    sketches = clean.groupBy("ad_id", "day").agg(
        F.hll_sketch_agg(_impression_user(), HLL_LG_K).alias("_hll"),
        F.count_if(_impression_user().isNotNull()).alias("_n"))
    estimate = F.when(F.col("_n") == 0, F.lit(0)).otherwise(F.hll_sketch_estimate("_hll"))
    return sketches.select("ad_id", "day", estimate.cast("long").alias("reach_estimate"))


def approx_lifetime_reach(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                          campaigns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Estimated distinct impression users per campaign over the range, and its active days."""
    clean = clean_events(filter_report_range(events, start, end)) \
        .withColumn("day", utc_day(F.col("ts")))
    per_ad_day = clean.groupBy("ad_id", "day").agg(
        F.hll_sketch_agg(_impression_user(), HLL_LG_K).alias("_hll"),
        F.count_if(_impression_user().isNotNull()).alias("_n"))
    mapped = per_ad_day.join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id")
    merged = mapped.groupBy("campaign_id").agg(
        F.count_distinct("day").alias("days"),
        F.hll_union_agg("_hll", True).alias("_hll"), F.sum("_n").alias("_n"))
    estimate = F.when(F.col("_n") == 0, F.lit(0)).otherwise(F.hll_sketch_estimate("_hll"))
    return merged.select("campaign_id", F.col("days").cast("long"),
                         estimate.cast("long").alias("reach_estimate"))


def user_frequency_quantiles(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                             campaigns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Impressions per user for each campaign: users, max and approximate p50/p90/p99."""
    counted = counted_events(events, start, end).where(
        (F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
    per_ad_user = counted.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("_f"))
    per_user = (per_ad_user.join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id")
                .groupBy("campaign_id", "user_id").agg(F.sum("_f").alias("freq")))
    q = F.percentile_approx("freq", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = per_user.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users"), F.max("freq").alias("max_frequency"), q.alias("_q"))
    return out.select("campaign_id", F.col("users").cast("long"),
                      F.col("max_frequency").cast("long"),
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in
                        enumerate(("p50", "p90", "p99"))])


# Funnel stages and the per-user fact column counting each.
STAGE_COLUMNS = {"IMPRESSION": "impressions", "CLICK": "clicks", "PAGE_VIEW": "page_views",
                 "ADD_TO_CART": "add_to_cart", "START_CHECKOUT": "start_checkout",
                 "PURCHASE": "purchases"}


def conversion_funnel(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                      campaigns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Events and distinct users per campaign at each stage, impression to purchase."""
    facts = user_facts(counted_events(events, start, end), "ad_id")
    mapped = facts.join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id")
    cols = [STAGE_COLUMNS[s] for s in FUNNEL_STAGES]
    per_user = mapped.groupBy("campaign_id", "user_id").agg(*[F.sum(c).alias(c) for c in cols])
    per_campaign = per_user.groupBy("campaign_id").agg(
        *[F.sum(c).alias(f"e_{c}") for c in cols],
        *[F.count_if((F.col(c) > 0) & F.col("user_id").isNotNull()).alias(f"u_{c}")
          for c in cols])
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"),
                                F.col(f"e_{STAGE_COLUMNS[s]}").alias("events"),
                                F.col(f"u_{STAGE_COLUMNS[s]}").alias("users"))
                       for i, s in enumerate(FUNNEL_STAGES)])
    return per_campaign.select("campaign_id", F.inline(stages)).select(
        "campaign_id", F.col("stage_no").cast("int"), "stage",
        F.col("events").cast("long"), F.col("users").cast("long"))


def video_completion_rates(events: DataFrame, ads: DataFrame, start: _dt.date,
                           end: _dt.date) -> DataFrame:
    """Per listed ad: video impressions, starts and the share of starts reaching each quartile."""
    video = counted_events(events, start, end, ["ad_id", "event_type", "is_video", "progress_pct"]).where(
        (F.col("event_type") == "IMPRESSION") & F.coalesce(F.col("is_video"), F.lit(False)))
    pct = F.col("progress_pct")
    per_ad = video.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("video_impressions"),
        F.count_if(pct.isNotNull()).alias("starts"),
        *[F.count_if(pct >= t).alias(f"_q{t}") for t in (25, 50, 75, 100)])
    # Not a semi join: Spark would move that below the counts, where it gathers all events of an
    # ad in one task.
    per_ad = per_ad.join(ads.select(F.col("id").alias("ad_id")).distinct(), "ad_id")

    def rate(t: int) -> Column:
        return ratio(F.col(f"_q{t}"), F.col("starts")).cast("decimal(10,6)")

    return per_ad.select("ad_id", F.col("video_impressions").cast("long"),
                         F.col("starts").cast("long"),
                         rate(25).alias("first_quartile_rate"), rate(50).alias("midpoint_rate"),
                         rate(75).alias("third_quartile_rate"), rate(100).alias("completion_rate"))


def late_arrival_profile(events: DataFrame,
                         lateness: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Per UTC day of ``ts``: events, late events, late share and the longest delay."""
    distinct = dedupe_events(events)
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    limit = int(lateness.total_seconds() * 1_000_000)
    per_day = distinct.select(utc_day(F.col("ts")).alias("day"), delay.alias("_d")).groupBy("day") \
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_d") > limit).alias("late_events"),
             F.max("_d").alias("_max"))
    return per_day.select(
        "day", F.col("events").cast("long"), F.col("late_events").cast("long"),
        ratio(F.col("late_events"), F.col("events")).cast("decimal(10,6)").alias("late_share"),
        F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


def ad_set_daily_spend(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                       start: _dt.date, end: _dt.date) -> DataFrame:
    """Spend in micro-units per ad set and UTC day of counted events."""
    per_ad = counted_events(events, start, end).groupBy("ad_id", "day").agg(
        F.coalesce(F.sum("cost_micros"), F.lit(0)).alias("spend_micros"))
    return (per_ad.join(ad_to_ad_set(ads, ad_sets), "ad_id")
            .groupBy("ad_set_id", "day").agg(F.sum("spend_micros").alias("spend_micros")))


def budget_overspend_days(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                          start: _dt.date, end: _dt.date) -> DataFrame:
    """Days an ad set's spend passed its daily budget, or first passed its lifetime budget."""
    spend = ad_set_daily_spend(events, ads, ad_sets, start, end)
    budget = latest_by_key(ad_sets.select("id", "budget", "_fetched_at")).select(
        F.col("id").alias("ad_set_id"), F.col("budget.type").alias("budget_type"),
        F.col("budget.micro_amount").alias("budget_micros"),
        F.col("budget.currency").alias("currency"))
    budget = budget.where(F.col("budget_micros").isNotNull()
                          & F.col("budget_type").isin("DAILY", "LIFETIME"))
    joined = spend.join(budget, "ad_set_id")
    daily = joined.where((F.col("budget_type") == "DAILY")
                         & (F.col("spend_micros") > F.col("budget_micros")))
    # One row per ad set and day: the running sum per ad set spans at most the range's days.
    running = Window.partitionBy("ad_set_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lifetime = (joined.where(F.col("budget_type") == "LIFETIME")
                .withColumn("spend_micros", F.sum("spend_micros").over(running))
                .where(F.col("spend_micros") > F.col("budget_micros"))
                .groupBy("ad_set_id").agg(F.min_by(F.struct("*"), F.col("day")).alias("_r"))
                .select("_r.*"))
    cols = ["ad_set_id", "day", "budget_type", "budget_micros", "spend_micros", "currency"]
    return daily.select(*cols).unionByName(lifetime.select(*cols)).select(
        "ad_set_id", "day", "budget_type", F.col("budget_micros").cast("long"),
        F.col("spend_micros").cast("long"), "currency")


def _window_start(day: Column, unit: Column, period: Column) -> Column:
    """First day of the calendar-aligned window of ``period`` units holding ``day``.

    Days count from 1970-01-01, weeks from Monday 1970-01-05, months from 1970-01.
    """
    d = F.unix_date(day)
    p = F.greatest(period, F.lit(1)).cast("int")
    months = (F.year(day) - 1970) * 12 + F.month(day) - 1
    month_start = F.floor(months / p) * p
    return (F.when(unit == "DAY", F.date_from_unix_date((F.floor(d / p) * p).cast("int")))
            .when(unit == "WEEK", F.date_from_unix_date(
                (F.floor((d - 4) / (p * 7)) * p * 7 + 4).cast("int")))
            .when(unit == "MONTH", F.make_date((F.floor(month_start / 12) + 1970).cast("int"),
                                               (month_start % 12 + 1).cast("int"), F.lit(1))))


def frequency_cap_violations(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                             start: _dt.date, end: _dt.date) -> DataFrame:
    """Users shown an ad set's ads more often than one of its frequency caps allows.

    A cap of ``max_impressions`` per ``frequency_period`` units (DAY, WEEK, MONTH) is
    checked on calendar-aligned windows. Impressions are first counted per (ad set,
    user, day); only those daily counts meet the caps. A cap of any other unit cannot be
    checked and gives one row without user, window and impressions.
    """
    imps = counted_events(events, start, end).where(
        (F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
    daily = (imps.groupBy("ad_id", "user_id", "day").agg(F.count(F.lit(1)).alias("n"))
             .join(ad_to_ad_set(ads, ad_sets), "ad_id")
             .groupBy("ad_set_id", "user_id", "day").agg(F.sum("n").alias("n")))
    caps = latest_by_key(ad_sets.select("id", "frequency_caps", "_fetched_at")).select(
        F.col("id").alias("ad_set_id"), F.explode("frequency_caps").alias("cap")).select(
        "ad_set_id", F.col("cap.frequency_unit").alias("frequency_unit"),
        F.col("cap.frequency_period").alias("frequency_period"),
        F.col("cap.max_impressions").alias("max_impressions")).where(
        F.col("max_impressions").isNotNull()).distinct()
    known = F.coalesce(F.col("frequency_unit").isin("DAY", "WEEK", "MONTH"), F.lit(False))
    windows = daily.join(caps.where(known), "ad_set_id").withColumn(
        "window_start", _window_start(F.col("day"), F.col("frequency_unit"),
                                      F.coalesce(F.col("frequency_period"), F.lit(1))))
    counted = windows.groupBy("ad_set_id", "user_id", "frequency_unit", "frequency_period",
                              "max_impressions", "window_start").agg(
        F.sum("n").alias("impressions"))
    exceeded = counted.where(F.col("impressions") > F.col("max_impressions"))
    return exceeded.unionByName(caps.where(~known), allowMissingColumns=True).select(
        "ad_set_id", "user_id", "frequency_unit", F.col("frequency_period").cast("long"),
        F.col("max_impressions").cast("long"), "window_start",
        F.col("impressions").cast("long"))


TOUCH_TYPES = ("IMPRESSION", "CLICK")
_TOUCH_TYPE = "struct<t:bigint,id:bigint,type:string,ad:string>"


def last_touch_before(stream: DataFrame, key: list[str]) -> DataFrame:
    """Conversion rows of ``stream`` with ``_found``: the key's latest touch at or before them.

    ``stream`` holds touches (``_conv`` 0, ``_touch`` set) and conversions (``_conv`` 1)
    with a time ``_t`` and an id ``_id``. The rows are range-partitioned on (key, time,
    kind, id), so a key with a great many rows spreads over several partitions rather
    than landing in one task. Inside a partition a running window per key finds the
    latest touch; a key that starts a partition may continue one from earlier
    partitions, which a table with one row per partition carries across.

    The partitioned stream is checkpointed once, so every branch below sees the same
    partition of each row (a re-run range exchange may draw other bounds) and a lost
    executor does not re-run the upstream joins.
    """
    order = ["_t", "_conv", "_id"]
    shared_dir(stream.sparkSession)
    ranged = (stream.repartitionByRange(*key, *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    upto = Window.partitionBy("_pid", *key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = ranged.withColumn("_same", F.last("_touch", ignorenulls=True).over(upto))
    this_key = F.struct(*key)
    # One row per partition: its first and last key, and the last key's latest touch.
    bounds = ranged.groupBy("_pid").agg(F.min(this_key).alias("_first"),
                                        F.max(this_key).alias("_last"))
    tails = (ranged.where(F.col("_touch").isNotNull())
             .join(F.broadcast(bounds.select("_pid", "_last")), "_pid")
             .where(this_key == F.col("_last"))
             .groupBy("_pid").agg(F.max("_touch").alias("_tail")))
    summary = bounds.join(tails, "_pid", "left")
    # Partitions ending on the same key are adjacent; the running latest touch over them
    # is what that key carries into the next partition.
    same_last = Window.partitionBy("_last").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_pid = Window.partitionBy(F.lit(0)).orderBy("_pid")
    carry = (summary.withColumn("_out", F.last("_tail", ignorenulls=True).over(same_last))
             .withColumn("_prev_last", F.lag("_last").over(by_pid))
             .withColumn("_prev_out", F.lag("_out").over(by_pid))
             .select("_pid", "_first",
                     F.when(F.col("_prev_last") == F.col("_first"), F.col("_prev_out"))
                     .alias("_carry")))
    convs = scanned.where(F.col("_conv") == 1).join(F.broadcast(carry), "_pid", "left")
    found = F.coalesce(F.col("_same"), F.when(this_key == F.col("_first"), F.col("_carry")))
    return convs.withColumn("_found", found).drop("_same", "_first", "_carry", "_pid")


def attributed_conversions(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                           start: _dt.date, end: _dt.date) -> DataFrame:
    """Last-touch attribution of conversions to earlier impressions or clicks.

    A conversion (an event type named in its ad set's conversion events) is credited
    to the latest impression or click of the same user on any ad of the same ad set
    at or before it, when that touch lies within the type's window. Ties in time go
    to the touch with the larger event id. The as-of lookup is a sorted scan (see
    ``last_touch_before``), so no group pairs touches with conversions and a hot user
    is split over many tasks.
    """
    counted = counted_events(events, start, end).where(F.col("user_id").isNotNull())
    mapped = counted.join(ad_to_ad_set(ads, ad_sets), "ad_id")
    windows = latest_by_key(ad_sets.select("id", "promotion", "_fetched_at")).select(
        F.col("id").alias("ad_set_id"),
        F.explode("promotion.conversion_events").alias("ce")).select(
        "ad_set_id", F.col("ce.tracking_event_type").alias("event_type"),
        F.col("ce.window_duration_ms").alias("window_ms")).where(
        F.col("event_type").isNotNull() & (F.col("window_ms") > 0))
    windows = windows.groupBy("ad_set_id", "event_type").agg(F.max("window_ms").alias("window_ms"))
    ts_us = F.unix_micros(F.col("ts"))
    key = ["ad_set_id", "user_id"]
    touches = mapped.where(F.col("event_type").isin(*TOUCH_TYPES)).select(
        *key, ts_us.alias("_t"), F.lit(0).alias("_conv"), F.col("event_id").alias("_id"),
        F.struct(ts_us.alias("t"), F.col("event_id").alias("id"), F.col("event_type").alias("type"),
                 F.col("ad_id").alias("ad")).alias("_touch"),
        F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("string").alias("ad_id"),
        F.lit(None).cast("long").alias("window_ms"), F.lit(None).cast("timestamp").alias("ts"))
    convs = mapped.join(windows, ["ad_set_id", "event_type"]).select(
        *key, ts_us.alias("_t"), F.lit(1).alias("_conv"), F.col("event_id").alias("_id"),
        F.lit(None).cast(_TOUCH_TYPE).alias("_touch"), "event_type", "ad_id", "window_ms", "ts")
    found = last_touch_before(touches.unionByName(convs), key)
    resolved = found.where(F.col("_found").isNotNull()
                           & (F.col("_t") - F.col("_found.t") <= F.col("window_ms") * 1000))
    return resolved.select(
        F.col("_id").alias("conversion_event_id"), F.col("event_type").alias("conversion_type"),
        F.col("ts").alias("conversion_ts"), F.col("user_id").alias("user_id"),
        F.col("ad_set_id").alias("ad_set_id"),
        F.col("ad_id").alias("conversion_ad_id"), F.col("_found.id").alias("touch_event_id"),
        F.col("_found.type").alias("touch_type"), F.col("_found.ad").alias("touch_ad_id"),
        F.timestamp_micros(F.col("_found.t")).alias("touch_ts"),
        ((F.col("_t") - F.col("_found.t")) / 1000).cast("long").alias("lag_ms"),
        F.col("window_ms").cast("long"))
