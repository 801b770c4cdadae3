"""Operators against brute-force versions on generated inputs, and invariance under repartitioning."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, k_hop_reach
from quarry.operators.ranking import top_n_per_group
from quarry.operators.timeseries import cumulative_series, outcome_runs, rolling_month_sum, status_runs

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
D0 = dt.date(2023, 1, 1)

rows_pmv = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 12), st.integers(0, 50)), min_size=1, max_size=25)


@SETTINGS
@given(rows_pmv, st.sampled_from(["global", "per_key", None]))
def test_rolling_month_sum_equals_dense_grid(spark, rows, drop):
    df = spark.createDataFrame([(p, m, Decimal(v)) for p, m, v in rows], "part long, month int, v decimal(12,2)")
    got = {(r.part, r.month): int(r.s) for r in rolling_month_sum(df, "part", "month", "v", 3, drop, "s").collect()}
    grid = defaultdict(int)
    for p, m, v in rows:
        grid[(p, m)] += v
    top = max(m for _, m, _ in rows)
    want = {}
    for (p, m) in grid:
        if drop == "global" and m == top:
            continue
        if drop == "per_key" and m == max(mm for (pp, mm) in grid if pp == p):
            continue
        want[(p, m)] = sum(grid.get((p, k), 0) for k in (m - 2, m - 1, m))
    assert got == want


runs_rows = st.lists(st.tuples(st.integers(1, 20), st.sampled_from(["failed", "succeeded"])), min_size=1, max_size=30)


@SETTINGS
@given(runs_rows, st.booleans())
def test_status_runs_cover_each_row_once(spark, rows, gap):
    df = spark.createDataFrame([(D0 + dt.timedelta(days=d), s) for d, s in rows], "d date, s string")
    got = sorted((r.s, r.start_date, r.end_date) for r in status_runs(df, "d", "s", break_on_gap=gap).collect())
    ordered = sorted(set(rows))
    want, current = [], None
    for d, s in ordered:
        if current and current[0] == s and (not gap or d - current[2] <= 1):
            current[2] = d
        else:
            if current:
                want.append(current)
            current = [s, d, d]
    want.append(current)
    want = sorted((s, D0 + dt.timedelta(days=a), D0 + dt.timedelta(days=b)) for s, a, b in want)
    assert got == want


edges_st = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)


@SETTINGS
@given(edges_st, st.integers(0, 12), st.integers(1, 5))
def test_k_hop_reach_equals_breadth_first_search(spark, edges, seed, hops):
    df = spark.createDataFrame(edges or [(0, 0)], "a long, b long")
    if not edges:
        df = df.limit(0)
    seeds = spark.createDataFrame([(seed,)], "s long")
    got = {(r.node, r.hops) for r in k_hop_reach(df, "a", "b", seeds, hops).collect()}
    nxt = defaultdict(set)
    for a, b in edges:
        if a != b:
            nxt[a].add(b)
    seen, frontier, want = {seed}, {seed}, set()
    for level in range(1, hops + 1):
        frontier = {b for a in frontier for b in nxt[a]} - seen
        seen |= frontier
        want |= {(n, level) for n in frontier}
    assert got == want


@SETTINGS
@given(edges_st)
def test_connected_components_equal_union_find(spark, edges):
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges or [(0, 1)], "a long, b long")
    if not edges:
        df = df.limit(0)
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {u for e in edges for u in e}
    members = defaultdict(set)
    for u in nodes:
        members[find(u)].add(u)
    want = {u: min(members[find(u)]) for u in nodes}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 12)), min_size=1, max_size=30), st.booleans())
def test_cumulative_series_equals_brute_force(spark, rows, daily):
    df = spark.createDataFrame([(k, D0 + dt.timedelta(days=d)) for k, d in rows], "k long, d date")
    got = sorted((r.k, r.d, r.n) for r in cumulative_series(df, "k", "d", None, daily, "n").collect())
    last = max(d for _, d in rows)
    want = []
    for k in {k for k, _ in rows}:
        days = [d for kk, d in rows if kk == k]
        for d in range(min(days), last + 1):
            total = sum(1 for x in days if x <= d)
            copies = 1 if daily else max(1, days.count(d))
            want += [(k, D0 + dt.timedelta(days=d), total)] * copies
    assert got == sorted(want)


def test_top_n_per_group_ignores_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/social_posts.parquet")
    one = top_n_per_group(posts.coalesce(1), "post_date", "user_id", 3)
    many = top_n_per_group(posts.repartition(13, "post_id"), "post_date", "user_id", 3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert one.where(F.col("_rank") > 3).count() == 0


sessions_st = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 30), st.sampled_from(["b", "a"])),
                       min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(sessions_st)
def test_outcome_runs_stitch_across_slices(spark, rows):
    base = dt.datetime(2023, 1, 1)
    data = [(u, base + dt.timedelta(minutes=20 * m), f"s{m}", o) for u, m, o in rows]
    df = spark.createDataFrame(data, "u long, t timestamp_ntz, id string, o string")
    got = sorted(tuple(r) for r in outcome_runs(df, "u", "t", "id", F.col("o"), bucket="hour").collect())
    want = []
    for u in {r[0] for r in data}:
        seq = sorted((t, i, o) for uu, t, i, o in data if uu == u)
        run = None
        for t, _, o in seq:
            if run and run[1] == o:
                run[3], run[4] = t, run[4] + 1
            else:
                if run:
                    want.append(tuple(run))
                run = [u, o, t, t, 1]
        want.append(tuple(run))
    assert got == sorted(want)


def test_derby_form_is_independent_of_block_size(spark, sf001):
    from quarry.plans import shop

    whole = sorted(map(tuple, shop.installer_derby_form(spark, sf001).collect()))
    split = sorted(map(tuple, shop.installer_derby_form(spark, sf001, block=3).collect()))
    assert whole == split and len(whole) > 0


def test_connected_components_join_a_long_chain_in_scrambled_order(spark):
    chain = [(0, 300), *((i, i - 1) for i in range(300, 1, -1))]
    df = spark.createDataFrame(chain, "a long, b long")
    labels = connected_components(df, "a", "b").collect()
    assert len(labels) == 301 and {r.component for r in labels} == {0}
