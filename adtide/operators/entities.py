"""Entity operators: latest record per key, the ad hierarchy and its health checks.

"Latest" is an aggregation, ``max_by(record, ordering)`` grouped by the key, rather
than a ranking window: it has a map-side partial step, so refetched or hot keys never
gather all their versions into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.session import shared_dir

LANDED_ORDER = ("_fetched_at",)
DECODED_ORDER = ("_fetched_at", "_page_no", "_pos")


def latest_by_key(df: DataFrame, key: Sequence[str] = ("id",),
                  order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later fetch, page, position).

    Rows that are equal in that too are told apart by a hash, so reruns agree.
    """
    cols = df.columns
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]),
                 F.struct(*[F.col(c) for c in order], F.xxhash64(*cols))).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def order_by_replication_key(campaigns: DataFrame, replication_key: str = "updated_at",
                             key: str = "id") -> DataFrame:
    """Current campaigns numbered in ascending replication-key order (nulls first), ties by id.

    The global order is a range-partitioned sort; ``position`` is a 1-based row number
    over that order computed per partition plus the partition's offset, which needs
    only partition counts on the driver, never the rows.
    """
    current = latest_by_key(campaigns)
    ordered = current.orderBy(F.col(replication_key).asc_nulls_first(), F.col(key).asc())
    numbered = _number_rows(ordered)
    return numbered.select(F.col("position"), *current.columns)


def _number_rows(ordered: DataFrame) -> DataFrame:
    """Attach a gap-free 1-based ``position`` following the frame's sort order.

    The sorted rows are checkpointed first so that the counting pass and the numbering
    pass see the same range partitions.
    """
    shared_dir(ordered.sparkSession)
    marked = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_partition = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = marked.join(F.broadcast(offsets), "_pid").withColumn(
        "position", (F.col("_offset") + in_partition + 1).cast("long"))
    return numbered.drop("_pid", "_mono", "_offset")


def join_hierarchy(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each ad resolved to its ad set, campaign and account; broken links give nulls.

    ``ad_set_id`` only when that ad set is listed; ``campaign_id`` only when the ad
    set's campaign is listed; ``account_id`` is the campaign's account when there is
    one, else the ad's own ``ad_account_id``.
    """
    ad = latest_by_key(ads.select("id", "ad_set_id", "ad_account_id", "_fetched_at"))
    ad_set = latest_by_key(ad_sets.select("id", "campaign_id", "_fetched_at")) \
        .select(F.col("id").alias("_set_id"), F.col("campaign_id").alias("_set_campaign"))
    campaign = latest_by_key(campaigns.select("id", "_account_id", "_fetched_at")) \
        .select(F.col("id").alias("_campaign_id"), F.col("_account_id").alias("_campaign_account"))
    joined = (ad.join(ad_set, ad["ad_set_id"] == ad_set["_set_id"], "left")
              .join(campaign, F.col("_set_campaign") == campaign["_campaign_id"], "left"))
    return joined.select(
        F.col("id").alias("ad_id"),
        F.col("_set_id").alias("ad_set_id"),
        F.col("_campaign_id").alias("campaign_id"),
        F.when(F.col("_campaign_id").isNotNull(), F.col("_campaign_account"))
         .otherwise(F.col("ad_account_id")).alias("account_id"),
    )


def orphan_entities(ads: DataFrame, ad_sets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Current ad sets and ads whose parent reference is null or names no listed parent."""
    ad_set = latest_by_key(ad_sets.select("id", "campaign_id", "_account_id", "_fetched_at"))
    ad = latest_by_key(ads.select("id", "ad_set_id", "_account_id", "_fetched_at"))
    campaign_ids = campaigns.select(F.col("id").alias("_pid")).distinct()
    ad_set_ids = ad_sets.select(F.col("id").alias("_pid")).distinct()

    def orphans(child: DataFrame, parent_col: str, parents: DataFrame, kind: str) -> DataFrame:
        matched = child.join(parents, child[parent_col] == parents["_pid"], "left")
        return matched.where(F.col("_pid").isNull()).select(
            F.lit(kind).alias("entity_type"), F.col("id"),
            F.col(parent_col).alias("parent_id"),
            F.when(F.col(parent_col).isNull(), F.lit("null_parent"))
             .otherwise(F.lit("missing_parent")).alias("problem"),
            F.col("_account_id"))

    return orphans(ad_set, "campaign_id", campaign_ids, "ad_set").unionByName(
        orphans(ad, "ad_set_id", ad_set_ids, "ad"))


def account_hierarchy_summary(ad_accounts: DataFrame, campaigns: DataFrame,
                              ad_sets: DataFrame, ads: DataFrame) -> DataFrame:
    """Per listed account: current campaigns, ad sets, ads and active ads."""
    accounts = ad_accounts.select(F.col("id").alias("account_id")).distinct()
    campaign = latest_by_key(campaigns.select("id", "_account_id", "_fetched_at"))
    n_campaigns = campaign.groupBy(F.col("_account_id").alias("account_id")) \
        .agg(F.count(F.lit(1)).alias("campaigns"))
    ad_set = latest_by_key(ad_sets.select("id", "campaign_id", "_fetched_at"))
    n_sets = (ad_set.join(campaign, ad_set["campaign_id"] == campaign["id"])
              .groupBy(F.col("_account_id").alias("account_id"))
              .agg(F.count(F.lit(1)).alias("ad_sets")))
    status = latest_by_key(ads.select("id", "status", "_fetched_at")) \
        .select(F.col("id").alias("ad_id"), "status")
    hierarchy = join_hierarchy(ads, ad_sets, campaigns).join(status, "ad_id")
    n_ads = hierarchy.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(F.col("status") == F.lit("ACTIVE")).alias("active_ads"))
    out = (accounts.join(n_campaigns, "account_id", "left")
           .join(n_sets, "account_id", "left")
           .join(n_ads, "account_id", "left"))
    return out.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("campaigns", "ad_sets", "ads", "active_ads")])


def budget_currency_mismatch(ad_sets: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Current ad sets whose budget currency differs from (or cannot be compared with)
    their account's currency."""
    ad_set = latest_by_key(ad_sets.select("id", "budget", "_account_id", "_fetched_at"))
    account = latest_by_key(ad_accounts.select("id", "currency_code", "_fetched_at")) \
        .select(F.col("id").alias("_acct"), F.col("currency_code").alias("account_currency"))
    with_budget = ad_set.where(F.col("budget").isNotNull()
                               & F.col("budget.currency").isNotNull())
    joined = with_budget.join(account, with_budget["_account_id"] == account["_acct"], "left")

    def norm(c: str):
        return F.upper(F.trim(F.col(c)))

    problem = (F.when(F.col("account_currency").isNull(), F.lit("unknown_account_currency"))
               .when(norm("budget_currency") != norm("account_currency"), F.lit("different")))
    return (joined.select(F.col("id").alias("ad_set_id"), F.col("_account_id").alias("account_id"),
                          F.col("budget.currency").alias("budget_currency"), "account_currency")
            .withColumn("problem", problem)
            .where(F.col("problem").isNotNull()))


# Targeting dimensions carried as string arrays, with the member each comes from.
TARGETING_ARRAYS = (
    ("gender", "genders"), ("platform", "platforms"), ("genre", "genre_ids"),
    ("interest", "interest_ids"), ("artist", "artist_ids"),
    ("podcast_topic", "podcast_episode_topic_ids"), ("playlist", "playlist_ids"),
    ("placement", "placements"),
)


def ad_set_targeting_long(ad_sets: DataFrame) -> DataFrame:
    """Current ad sets' targeting as one row per (ad set, dimension, distinct value)."""
    current = latest_by_key(ad_sets.select("id", "targets", "_fetched_at"))
    t = F.col("targets")

    def tagged(dim: str, values) -> object:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")),
                           lambda v: F.struct(F.lit(dim).alias("dimension"), v.alias("value")))

    age = F.transform(
        F.coalesce(t["age_ranges"], F.array().cast("array<struct<min:bigint,max:bigint>>")),
        lambda r: F.when(r.isNotNull(), F.concat(
            F.coalesce(r["min"].cast("string"), F.lit("")), F.lit("-"),
            F.coalesce(r["max"].cast("string"), F.lit("")))))
    geo = t["geo_targets"]
    countries_list = F.try_variant_get(F.try_parse_json(geo), "$.countries", "array<string>")
    country_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(geo), "$.countries",
                                                         "variant"))
    country_one = F.when(country_kind == F.lit("STRING"),
                         F.try_variant_get(F.try_parse_json(geo), "$.countries", "string"))
    countries = F.when(country_kind.startswith("ARRAY"), countries_list) \
        .otherwise(F.array(country_one))
    pieces = [tagged(dim, t[member]) for dim, member in TARGETING_ARRAYS]
    pieces += [tagged("language", F.array(t["language"])), tagged("age_range", age),
               tagged("country", countries)]
    exploded = current.select(F.col("id").alias("ad_set_id"),
                              F.explode(F.concat(*pieces)).alias("_t"))
    return (exploded.select("ad_set_id", "_t.dimension", "_t.value")
            .where(F.col("value").isNotNull()).distinct())
