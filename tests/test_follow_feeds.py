"""Suggestions and feeds against brute force on small random graphs, with hot accounts split into many pieces."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from quarry.operators.feeds import ranked_feeds
from quarry.operators.graph import suggest_by_shared
from quarry.operators.joins import split_hot_keys

LAST = dt.date(2024, 5, 31)
NOW = dt.datetime(2024, 5, 31, 8)


def random_follows(rng: random.Random, users: int) -> list[tuple[int, int]]:
    """Follows with repeats, self-follows and one account that most users follow and that follows many."""
    follows = [(rng.randrange(users), rng.randrange(users)) for _ in range(users * 3)]
    follows += [(u, 0) for u in range(users) if rng.random() < 0.8] + [(0, u) for u in range(0, users, 2)]
    return follows + follows[:10]


@pytest.mark.parametrize("seed,part_rows", [(1, 50_000), (2, 5)])
def test_suggestions_equal_counting_all_paths(spark, seed, part_rows):
    follows = random_follows(random.Random(seed), 40)
    out = defaultdict(set)
    for a, b in follows:
        if a != b:
            out[a].add(b)
    want = []
    for user in out:
        shared = Counter(w for v in out[user] for w in out.get(v, ()) if w != user and w not in out[user])
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:3]
        want += [(user, i + 1, w, n) for i, (w, n) in enumerate(best)]
    edges = spark.createDataFrame([*follows, (1, None), (None, 2)], "a long, b long")
    assert sorted(map(tuple, suggest_by_shared(edges, "a", "b", part_rows=part_rows).collect())) == sorted(want)


@pytest.mark.parametrize("seed,k,part_rows", [(1, 20, 50_000), (2, 4, 5), (3, 1, 3)])
def test_feeds_equal_sorting_all_candidates(spark, seed, k, part_rows):
    rng = random.Random(seed)
    follows = random_follows(rng, 25)
    posts = [(p, rng.choice([0, 0, rng.randrange(25)])) for p in range(160)]
    # Post 5 has very many likes, user 3 has liked most posts, and some likes lost their post or name an unknown one.
    likes = [(rng.randrange(25), min(rng.randrange(170), rng.randrange(170))) for _ in range(300)]
    likes += [(u, 5) for u in range(25)] * 2 + [(3, p) for p in range(150)] + [(4, None), (None, 7)]
    count, liked = Counter(p for _, p in likes), set(likes)
    want = []
    for user in range(25):
        followed = {b for a, b in follows if a == user and b != user}
        own = sorted(((-count[p], -p, a) for p, a in posts if a in followed and (user, p) not in liked))[:k]
        want += [(user, i + 1, -p, a, -n) for i, (n, p, a) in enumerate(own)]
    got = ranked_feeds(spark.createDataFrame(follows, "user long, author long"), spark.createDataFrame(posts, "post long, author long"),
                       spark.createDataFrame(likes, "user long, post long"), k, part_rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hot_keys_are_split_and_others_are_not(spark):
    many = spark.createDataFrame([(1, i) for i in range(100)] + [(2, 1)], "k long, x long")
    few = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, y string")
    a, b = split_hot_keys(many, few, "k", many.groupBy("k").count().withColumnRenamed("count", "rows"), 10)
    assert a.where("k = 1").select("_piece").distinct().count() == 10
    assert {r["k"]: r["count"] for r in b.groupBy("k").count().collect()} == {1: 10, 2: 1, 3: 1}
    assert sorted(map(tuple, a.join(b, ["k", "_piece"]).select("k", "x", "y").collect())) == sorted(
        [(1, i, "a") for i in range(100)] + [(2, 1, "b")])
