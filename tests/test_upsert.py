"""Merging a new extract keeps one row per key, the new extract's version winning."""

from __future__ import annotations

import pytest

from adtide.operators.entities import latest_by_key
from adtide.plans import entities as EN
from adtide.plans import load as LD
from adtide.session import read_table
from helpers import norm


def _by_id(df, cols):
    rows = df.select(*cols).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)), "one row per id"
    return {r["id"]: tuple(norm(r[c]) for c in cols) for r in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,stream,load", [
    (EN.upsert_by_key, "campaigns", LD.load_campaigns),
    (EN.upsert_ads, "ads", LD.load_ads),
])
def test_new_extract_wins(spark, request, out_root, which, job, stream, load):
    folder = request.getfixturevalue(which)
    merged = job(spark, folder, out_root=out_root)
    cols = merged.columns
    got = _by_id(merged, cols)
    new = _by_id(load(spark, folder), cols)
    stored = _by_id(latest_by_key(read_table(spark, folder, stream)).select(*cols), cols)
    assert set(got) == set(stored) | set(new)
    for key, row in got.items():
        assert row == (new[key] if key in new else stored[key])
