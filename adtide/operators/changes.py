"""What a new extract says about stored records: changes, removals and gaps in its listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import variant as V
from adtide.operators.chains import dangling
from adtide.sources import pages as P


def comparable(rows: DataFrame) -> DataFrame:
    """The rows with free-form JSON text in one spelling, so that equal values are equal text."""
    if "targets" not in rows.columns:
        return rows
    geo = F.col("targets.geo_targets")
    same = F.coalesce(V.json_text(V.parse_body(geo)), geo)
    return rows.withColumn("targets", F.col("targets").withField("geo_targets", same))


def differing(one: Column, two: Column, columns: Sequence[str]) -> Column:
    """Sorted names of the members in which two structs differ; nulls are equal."""
    return F.array_compact(F.array(*[
        F.when(~one[c].eqNullSafe(two[c]), F.lit(c)) for c in sorted(columns)]))


def open_pages(records: DataFrame) -> DataFrame:
    """``account_id`` and ``stream`` whose pages may not hold everything there is.

    One of them was rejected whole, or its next token leads to no page.
    """
    pages = P.only_pages(records).select("account_id", "stream", "entity_id", "request_token", "next_token",
                                         "has_path")
    return dangling(pages).where(F.col("dangling") | ~F.col("has_path")).select("account_id", "stream").distinct()


def complete_listings(records: DataFrame, typed: DataFrame, stream: str) -> DataFrame:
    """``account_id`` of the listings of one stream that show every id the account has.

    ``records`` are the parsed pages and ``typed`` the stream's typed records. Besides open
    pages, a record without an id leaves a listing incomplete.
    """
    records = records.where(F.col("stream") == stream)
    nameless = typed.where(F.arrays_overlap("_reasons", F.array(F.lit("missing_required"), F.lit("null_key"))))
    open_ones = open_pages(records).select("account_id").union(nameless.select("_account_id"))
    return records.select("account_id").distinct().join(open_ones, "account_id", "left_anti")


def compare(stored: DataFrame, new: DataFrame, seen: DataFrame) -> DataFrame:
    """Ids that are 'added', 'changed' or 'missing' in ``new``, with the columns that changed.

    Both sides hold one row per ``id``. A stored id is missing only if ``seen``, all ids of the
    extract's readable records, lacks it too: a rejected record shows that it still exists.
    """
    columns = [c for c in new.columns if c not in ("id", "_fetched_at")]
    old, now = (comparable(df).select("id", F.struct(*columns).alias(name)) for df, name in ((stored, "old"), (new, "now")))
    both = old.join(now, "id", "full_outer")
    changed = F.when(F.col("old").isNotNull() & F.col("now").isNotNull(),
                     differing(F.col("old"), F.col("now"), columns)).otherwise(F.array().cast("array<string>"))
    found = both.select(
        "id", F.coalesce("now._account_id", "old._account_id").alias("account_id"), changed.alias("changed_columns"),
        F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "missing")
         .when(F.size(changed) > 0, "changed").alias("change")).where("change is not null")
    known = seen.select("id", F.lit(True).alias("known")).where("id is not null").distinct()
    return found.join(known, "id", "left").where("change <> 'missing' or known is null").drop("known")
