"""Record hooks, catalog selection and stream maps on made-up rows."""

from __future__ import annotations

import hashlib
import sys

import pytest

from adtide.operators.transforms import post_process, select_catalog, stream_map
from adtide.session import ship_by_value

SCHEMA = ("id string, name string, status string, "
          "call_to_action struct<text:string,language:string,clickthrough_url:string>")
# Made-up ads.
ROWS = [("ad-1", "Spring", "ACTIVE", ("Buy", "en", "https://example.test/a")),
        ("ad-2", "Autumn", "PAUSED", None),
        ("ad-3", None, "ARCHIVED", ("Go", None, None))]


def drop_archived_and_shout(record: dict) -> dict | None:
    """A record hook: drops archived ads and upper-cases names."""
    if record["status"] == "ARCHIVED":
        return None
    return {**record, "name": record["name"].upper() if record["name"] else None}


def test_identity_without_hooks(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert post_process(df) is df


def test_record_hook_changes_and_drops(spark):
    ship_by_value(sys.modules[__name__])
    out = post_process(spark.createDataFrame(ROWS, SCHEMA), record_hook=drop_archived_and_shout)
    got = sorted((r["id"], r["name"], r["call_to_action"]) for r in out.collect())
    assert got == [("ad-1", "SPRING", ("Buy", "en", "https://example.test/a")),
                   ("ad-2", "AUTUMN", None)]


def test_catalog_keeps_key_and_nested_members(spark):
    out = select_catalog(spark.createDataFrame(ROWS, SCHEMA),
                         ["status", "call_to_action.clickthrough_url"])
    assert out.columns == ["id", "status", "call_to_action"]
    got = {r["id"]: r["call_to_action"] for r in out.collect()}
    assert got["ad-1"].asDict() == {"clickthrough_url": "https://example.test/a"}
    assert got["ad-2"] is None
    with pytest.raises(ValueError):
        select_catalog(spark.createDataFrame(ROWS, SCHEMA), ["call_to_action.colour"])


def test_stream_map(spark):
    out = stream_map(spark.createDataFrame(ROWS, SCHEMA), where="status <> 'ARCHIVED'",
                     rename={"name": "ad_name"}, drop=["call_to_action"], mask=["id"],
                     add={"is_live": "status = 'ACTIVE'"})
    assert out.columns == ["id", "ad_name", "status", "is_live"]
    got = sorted(tuple(r) for r in out.collect())
    digest = {k: hashlib.sha256(k.encode()).hexdigest() for k in ("ad-1", "ad-2")}
    assert got == sorted([(digest["ad-1"], "Spring", "ACTIVE", True),
                          (digest["ad-2"], "Autumn", "PAUSED", False)])
