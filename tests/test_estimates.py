"""Approximate, iterative and model-based queries checked against exact answers computed here.

Exact answers come from DuckDB over the same tables or from plain Python over collected edges.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quarry.operators.graph import pagerank
from quarry.plans import travel

from comparing import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_root(request):
    return request.getfixturevalue("sf001" if request.param == "sf0.01" else "odd")


@pytest.fixture(scope="module")
def con(tables_root):
    return duck(tables_root)


def _within(est: float, exact: int, rel: float, exact_below: int) -> bool:
    if exact <= exact_below:
        return est == exact
    return abs(est - exact) <= rel * exact


def _edges(con):
    return con.sql("SELECT DISTINCT follower_id, followee_id FROM social_follows "
                   "WHERE follower_id <> followee_id").fetchall()


def test_click_quantiles_rank_error(spark, tables_root, con):
    clicks = defaultdict(list)
    for month, c in con.sql("SELECT CAST(date_trunc('month', session_start) AS DATE), page_clicks "
                            "FROM travel_sessions WHERE session_start IS NOT NULL").fetchall():
        clicks[month].append(c)
    for r in travel.approx_click_quantiles(spark, tables_root).collect():
        values = np.sort(np.array(clicks[r.month]))
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_pagerank_broadcasts_no_scores(spark):
    rng = np.random.default_rng(5)
    pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 300, (1500, 2)) ** 2 // 300 if a != b and a % 7})
    nodes = sorted({u for pair in pairs for u in pair})
    n, index = len(nodes), {u: i for i, u in enumerate(nodes)}
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[index[b], index[a]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    # With this limit every broadcast fails.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = {r.node: r.score for r in pagerank(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert set(got) == set(nodes)
    assert all(abs(got[u] - exact[index[u]]) <= 1e-3 * exact[index[u]] for u in nodes)


def test_traveller_segments_cover_each_user_once(spark, tables_root, con):
    users = {u for (u,) in con.sql("SELECT DISTINCT user_id FROM travel_sessions").fetchall()}
    rows = travel.traveller_segments(spark, tables_root).collect()
    assert sorted(r.user_id for r in rows) == sorted(users)
    assert {r.segment for r in rows} <= set(range(4))
    assert len({r.segment for r in rows}) > 1
