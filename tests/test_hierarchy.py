"""The ad → campaign and ad → ad set mappings agree with the full hierarchy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtide.operators.entities import join_hierarchy
from adtide.operators.reports import ad_to_ad_set, ad_to_campaign
from adtide.session import read_table


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_mappings_follow_the_hierarchy(spark, request, which):
    folder = request.getfixturevalue(which)
    ads, ad_sets, campaigns = (read_table(spark, folder, t) for t in ("ads", "ad_sets", "campaigns"))
    full = join_hierarchy(ads, ad_sets, campaigns).collect()
    to_campaign = sorted(tuple(r) for r in ad_to_campaign(ads, ad_sets, campaigns).collect())
    assert to_campaign == sorted((r["ad_id"], r["campaign_id"]) for r in full if r["campaign_id"])
    to_set = sorted(tuple(r) for r in ad_to_ad_set(ads, ad_sets).select("ad_id", "ad_set_id")
                    .collect())
    assert to_set == sorted((r["ad_id"], r["ad_set_id"]) for r in full if r["ad_set_id"])
    assert ad_to_campaign(ads, ad_sets, campaigns).where(F.col("campaign_id").isNull()).count() == 0
