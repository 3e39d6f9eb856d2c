"""Daily report builders at ad, ad set, campaign and account grain.

All grains start from amounts per ad and day, and from the users that each ad reached. The
dimension joins happen on those; the planner (with adaptive execution) picks a broadcast or
a shuffle join from their measured size, and splits a skewed ad on the join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.time import day_start, utc_day
from adtide.operators.entities import ad_set_targeting_long, join_hierarchy, latest_by_key
from adtide.operators.events import clean_events, counted_events, filter_report_range
from adtide.operators.history import versions
from adtide.operators.metrics import (ADDITIVE_COLUMNS, AMOUNT_INPUTS, add_up, event_amounts, metric_columns,
                                      money, pack_stats, ratio, rollup, user_facts)

REPORT_COLUMNS = ("entity_type", "entity_id", "entity_name", "entity_status", "start_time",
                  "end_time", "stats")


def ad_facts(events: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Per-(ad, day, user) facts of counted events in the range (all events when None)."""
    return user_facts(counted_events(events, start, end, ["ad_id", "user_id", *AMOUNT_INPUTS]), "ad_id")


def ad_amounts(events: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Additive amounts of counted events in the range per (ad, day)."""
    return counted_events(events, start, end, ["ad_id", *AMOUNT_INPUTS]).groupBy("ad_id", "day").agg(*event_amounts())


def reached(events: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """(ad_id, day, user_id) of impressions in the range. Rows repeat: copies of an event add no user."""
    seen = clean_events(filter_report_range(events, start, end)).where(
        (F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
    return seen.select("ad_id", utc_day(F.col("ts")).alias("day"), "user_id")


def ad_to_ad_set(ads: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """(ad_id, ad_set_id) for ads whose latest record names a listed ad set."""
    ad = latest_by_key(ads.select("id", "ad_set_id", "_fetched_at"))
    listed = ad_sets.select(F.col("id").alias("_set_id")).distinct()
    return (ad.join(listed, ad["ad_set_id"] == listed["_set_id"])
            .select(F.col("id").alias("ad_id"), "ad_set_id"))


def ad_to_campaign(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(ad_id, campaign_id) for ads whose whole chain to a listed campaign holds.

    The same links as ``join_hierarchy``, reading only the id and parent columns, so
    the scans and the latest-record aggregations carry nothing else.
    """
    ad = latest_by_key(ads.select("id", "ad_set_id", "_fetched_at"))
    ad_set = latest_by_key(ad_sets.select("id", "campaign_id", "_fetched_at")).select(
        F.col("id").alias("ad_set_id"), "campaign_id")
    listed = campaigns.select(F.col("id").alias("campaign_id"))
    return (ad.join(ad_set, "ad_set_id").join(listed, "campaign_id", "left_semi")
            .select(F.col("id").alias("ad_id"), "campaign_id"))


def grain_sums(events: DataFrame, start: _dt.date, end: _dt.date, mapping: DataFrame | None,
               keys: Sequence[str], *more: Column) -> DataFrame:
    """Amounts and reach per ``keys``, through an ad → entity mapping if there is one.

    ``more`` aggregates over the days go along.
    """
    return _grain_sums(ad_amounts(events, start, end), reached(events, start, end), mapping, keys, *more)


def distinct_event_sums(counted: DataFrame, mapping: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Like :func:`grain_sums`, of counted events with their ``day`` that hold no copies."""
    seen = counted.where((F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull())
    return _grain_sums(counted.groupBy("ad_id", "day").agg(*event_amounts()),
                       seen.select("ad_id", "day", "user_id"), mapping, keys)


def _grain_sums(amounts: DataFrame, seen: DataFrame, mapping: DataFrame | None, keys: Sequence[str],
                *more: Column) -> DataFrame:
    if mapping is not None:
        amounts = add_up(amounts.join(mapping, "ad_id"), keys, *more)
        seen = seen.join(mapping, "ad_id")
    reach = seen.select(*keys, "user_id").distinct().groupBy(*keys).agg(F.count("*").alias("reach"))
    return amounts.join(reach, list(keys), "left").fillna(0, ["reach"])


def named(sums: DataFrame, entity: str, entity_type: str, entities: DataFrame) -> DataFrame:
    """Sums per entity and day with the entity's type, and its name and status from the latest record."""
    return (sums.withColumnRenamed(entity, "entity_id").join(_names(entities), "entity_id")
            .withColumn("entity_type", F.lit(entity_type)))


def report_rows(sums: DataFrame) -> DataFrame:
    """Report rows of named sums. Packed stats are many times as wide, so rows are joined before."""
    start = day_start(sums["day"])
    return sums.select("entity_type", "entity_id", "entity_name", "entity_status", start.alias("start_time"),
                       (start + F.expr("INTERVAL 1 DAY")).alias("end_time"),
                       pack_stats(metric_columns(sums)).alias("stats"), "day")


def _names(df: DataFrame) -> DataFrame:
    latest = latest_by_key(df.select("id", "name", "status", "_fetched_at"))
    return latest.select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"),
                         F.col("status").alias("entity_status"))


def ad_daily_report(events: DataFrame, ads: DataFrame, start: _dt.date,
                    end: _dt.date) -> DataFrame:
    """All 22 metrics per listed ad and UTC day, with a ``day`` column for partitioning."""
    sums = grain_sums(events, start, end, None, ["ad_id", "day"])
    return report_rows(named(sums, "ad_id", "AD", ads))


def ad_set_daily_report(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                        start: _dt.date, end: _dt.date) -> DataFrame:
    """All 22 metrics per ad set and UTC day; reach counts users across its ads."""
    sums = grain_sums(events, start, end, ad_to_ad_set(ads, ad_sets), ["ad_set_id", "day"])
    return report_rows(named(sums, "ad_set_id", "AD_SET", ad_sets))


def campaign_daily_report(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                          campaigns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """All 22 metrics per campaign and UTC day; reach counts users across its ads."""
    mapping = ad_to_campaign(ads, ad_sets, campaigns)
    sums = grain_sums(events, start, end, mapping, ["campaign_id", "day"])
    return report_rows(named(sums, "campaign_id", "CAMPAIGN", campaigns))


def campaign_lifetime_totals(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                             campaigns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """All 22 metrics per campaign over the whole range at once, with its first and last day."""
    mapping = ad_to_campaign(ads, ad_sets, campaigns)
    sums = grain_sums(events, start, end, mapping, ["campaign_id"], F.min("day").alias("first_day"),
                      F.max("day").alias("last_day"))
    return sums.select("campaign_id", "first_day", "last_day",
                       pack_stats(metric_columns(sums)).alias("stats"))


def account_daily_spend(events: DataFrame, ads: DataFrame, ad_sets: DataFrame,
                        campaigns: DataFrame, ad_accounts: DataFrame, start: _dt.date,
                        end: _dt.date) -> DataFrame:
    """Spend, impressions and clicks per account and UTC day, in the account's currency."""
    counted = counted_events(events, start, end, ["ad_id", "event_type", "cost_micros"])
    per_ad = counted.groupBy("ad_id", "day").agg(
        F.coalesce(F.sum("cost_micros"), F.lit(0)).alias("cost_micros"),
        F.count_if(F.col("event_type") == "IMPRESSION").alias("impressions"),
        F.count_if(F.col("event_type") == "CLICK").alias("clicks"))
    # The hierarchy holds exactly the listed ads. A semi join with them would be moved below the
    # sums, where it gathers all events of an ad in one task.
    accounts = join_hierarchy(ads, ad_sets, campaigns).where(F.col("account_id").isNotNull()) \
        .select("ad_id", "account_id")
    per_account = (per_ad.join(accounts, "ad_id")
                   .groupBy("account_id", "day")
                   .agg(F.sum("cost_micros").alias("cost_micros"),
                        F.sum("impressions").alias("impressions"),
                        F.sum("clicks").alias("clicks")))
    currency = latest_by_key(ad_accounts.select("id", "currency_code", "_fetched_at")) \
        .select(F.col("id").alias("account_id"), "currency_code")
    return (per_account.join(currency, "account_id", "left")
            .select("account_id", "day", "currency_code",
                    money(F.col("cost_micros")).alias("spend"),
                    F.col("impressions").cast("long").alias("impressions"),
                    F.col("clicks").cast("long").alias("clicks")))


def targeting_performance(events: DataFrame, ads: DataFrame, ad_sets: DataFrame, start: _dt.date,
                          end: _dt.date) -> DataFrame:
    """All 22 metrics for every value that an account's ad sets target, over the whole range.

    Amounts are summed per ad set before they are multiplied by its values. A user counts once
    for a value, whatever ad set reached them: each user's ad sets come together with the numbers
    of their values, and every different number counts the user.
    """
    key = ["account_id", "dimension", "value"]
    owner = latest_by_key(ad_sets.select("id", "_account_id", "_fetched_at")).select(
        F.col("id").alias("ad_set_id"), F.col("_account_id").alias("account_id"))
    targeted = ad_set_targeting_long(ad_sets).join(owner, "ad_set_id")
    order = Window.partitionBy("account_id").orderBy("dimension", "value")
    values = targeted.groupBy(*key).agg(F.count("*").alias("ad_sets")).withColumn("number", F.row_number().over(order))
    numbers = targeted.join(values, key).groupBy("account_id", "ad_set_id").agg(
        F.array_sort(F.collect_list("number")).alias("numbers"))
    by_ad = ad_to_ad_set(ads, ad_sets)
    by_set = add_up(ad_amounts(events, start, end).join(by_ad, "ad_id"), ["ad_set_id"])
    sums = add_up(by_set.join(targeted, "ad_set_id"), key)
    reach = (reached(events, start, end).join(by_ad.join(numbers, "ad_set_id").select("ad_id", "account_id", "numbers"), "ad_id")
             .groupBy("account_id", "user_id").agg(F.collect_set("numbers").alias("numbers"))
             .select("account_id", F.explode(F.array_distinct(F.flatten("numbers"))).alias("number"))
             .groupBy("account_id", "number").agg(F.count("*").alias("reach")))
    rows = values.join(sums, key, "left").join(reach, ["account_id", "number"], "left")
    rows = rows.fillna(0, [*ADDITIVE_COLUMNS, "reach"])
    return rows.select(*key, "ad_sets", pack_stats(metric_columns(rows)).alias("stats"))


def ad_set_change_effect(events: DataFrame, ads: DataFrame, ad_sets: DataFrame, start: _dt.date,
                         end: _dt.date) -> DataFrame:
    """All 22 metrics of each version of an ad set's settings, for the time it was in force.

    Events before the first version belong to it. Each ad carries the start times of its ad
    set's versions, of which there are few, so an event finds its version without a range join.
    """
    key = ["ad_set_id", "number"]
    history = versions(ad_sets).select(F.col("id").alias("ad_set_id"), "valid_from", "valid_to", "changed_columns")
    starts = history.groupBy("ad_set_id").agg(F.array_sort(F.collect_list("valid_from")).alias("starts"))
    by_ad = ad_to_ad_set(ads, ad_sets).join(starts, "ad_set_id")
    number = F.greatest(F.lit(1), F.size(F.filter("starts", lambda s: s <= F.col("ts"))))
    sums = rollup(counted_events(events, start, end).join(by_ad, "ad_id").withColumn("number", number)
                  .groupBy(*key, "user_id").agg(*event_amounts()), key)
    numbered = starts.select("ad_set_id", F.posexplode("starts").alias("at", "valid_from")).select(
        "ad_set_id", "valid_from", (F.col("at") + 1).alias("number"))
    rows = history.join(numbered, ["ad_set_id", "valid_from"]).join(sums, key, "left")
    rows = rows.fillna(0, [c for c in sums.columns if c not in key])
    return rows.select("ad_set_id", "valid_from", "valid_to", "changed_columns",
                       pack_stats(metric_columns(rows)).alias("stats"))


def campaign_audience_overlap(events: DataFrame, ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame,
                              start: _dt.date, end: _dt.date) -> DataFrame:
    """Users that every two campaigns of an account both reached, and their share of each audience.

    Users who saw the same campaigns are counted together before pairs are made, so pairs grow
    with the combinations that occur and not with the users.
    """
    seen = clean_events(filter_report_range(events, start, end)).where(
        (F.col("event_type") == "IMPRESSION") & F.col("user_id").isNotNull()).select("ad_id", "user_id").distinct()
    owner = latest_by_key(campaigns.select("id", "_account_id", "_fetched_at")).select(
        F.col("id").alias("campaign_id"), F.col("_account_id").alias("account_id"))
    audience = (seen.join(ad_to_campaign(ads, ad_sets, campaigns), "ad_id").join(owner, "campaign_id")
                .select("account_id", "campaign_id", "user_id").distinct())
    together = (audience.groupBy("account_id", "user_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("all"))
                .where(F.size("all") > 1).groupBy("account_id", "all").agg(F.count("*").alias("users")))
    pairs = (together.select("account_id", "users", "all", F.posexplode("all").alias("at", "campaign_a"))
             .withColumn("campaign_b", F.explode(F.expr("slice(all, at + 2, size(all))")))
             .groupBy("account_id", "campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users")))
    sizes = audience.groupBy("campaign_id").agg(F.count("*").alias("users"))
    for side in "ab":
        pairs = pairs.join(sizes.toDF(f"campaign_{side}", f"users_{side}"), f"campaign_{side}")
    return pairs.select("account_id", "campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
                        *[ratio(F.col("shared_users"), F.col(f"users_{s}")).alias(f"share_{s}") for s in "ab"])
