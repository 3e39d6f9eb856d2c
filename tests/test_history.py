"""Version history and refetch audits equal a walk over each entity's fetches."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtide.plans import entities as EN
from adtide.session import read_table
from helpers import norm


def _fetches(rows, key="id", at="_fetched_at"):
    """Per key, one row per fetch time (copies collapse), in fetch order."""
    by_key = defaultdict(dict)
    for r in rows:
        by_key[r[key]][r[at]] = r
    return {k: [v[t] for t in sorted(v)] for k, v in by_key.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_version_history_matches_walk(spark, request, out_root, which):
    folder = request.getfixturevalue(which)
    ads = read_table(spark, folder, "ads")
    values = [c for c in ads.columns if c != "_fetched_at"]
    want = {}
    for key, fetches in _fetches(ads.collect()).items():
        starts = [r for i, r in enumerate(fetches)
                  if i == 0 or [r[c] for c in values] != [fetches[i - 1][c] for c in values]]
        for i, r in enumerate(starts):
            nxt = starts[i + 1]["_fetched_at"] if i + 1 < len(starts) else None
            want[(key, norm(r["_fetched_at"]))] = (
                tuple(norm(r[c]) for c in values), norm(nxt), nxt is None)
    got = {(r["id"], norm(r["valid_from"])): (tuple(norm(r[c]) for c in values),
                                              norm(r["valid_to"]), r["is_current"])
           for r in EN.entity_version_history(spark, folder, out_root=out_root).collect()}
    assert got == want
    assert any(len(v) > 1 for v in _fetches(ads.collect()).values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fetch_audit_matches_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for stream in ("campaigns", "ad_sets", "ads"):
        rows = read_table(spark, folder, stream).collect()
        by_key = defaultdict(list)
        for r in rows:
            by_key[r["id"]].append(r)
        values = [c for c in rows[0].asDict() if c not in ("id", "_fetched_at")]
        for key, rs in by_key.items():
            times = {r["_fetched_at"] for r in rs}
            if len(times) < 2:
                continue
            versions = {tuple(norm(r[c]) for c in values) for r in rs}
            changed = sorted(c for c in values if len({norm(r[c]) for r in rs}) > 1)
            want[(stream, key)] = (len(times), len(versions), norm(min(times)), norm(max(times)),
                                   changed)
    got = {(r["stream"], r["id"]): (r["fetches"], r["versions"], norm(r["first_fetched_at"]),
                                    norm(r["last_fetched_at"]), list(r["changed_columns"]))
           for r in EN.duplicate_fetch_audit(spark, folder).collect()}
    assert got == want
    assert want
