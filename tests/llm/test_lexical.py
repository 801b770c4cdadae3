"""Ranked lexical search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    lower = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
    return Counter(t.translate(lower) for t in TERM.findall(text or ""))


def score_all(docs, queries, k):
    counted = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for query, text in queries:
        found = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            s = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                    for t, times in terms(text).items() if c[t])
            found += [(-s, i)] if s > 0 else []
        yield from ((query, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k]))


@pytest.mark.parametrize("seed,k", [(1, 20), (2, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, seed, k):
    # Small blocks and runs, so that lists are skipped and thresholds carry over.
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 150)
    monkeypatch.setattr(lexical, "VISITED_AT_ONCE", 16)
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 else f"W{i}" for i in range(120)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.06)), 119)] for _ in range(n)) + rng.choice([".", "-İ", "\x00q", ""])
    docs = [(i, text(rng.randint(0, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?! ,"), (2003, text(20_000))]
    queries = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(50, docs[5][1]), (51, ""), (52, None), (53, "unheard"), (54, "w1é " * 9)]
    frame = lambda rows: spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, score long")
    want = sorted(score_all(docs, queries, k))
    found = lexical.rank_documents(frame(docs).repartition(4), frame(queries + queries[:3]), k)
    assert sorted(map(tuple, found.collect())) == want
    monkeypatch.setattr(lexical, "QUERY_CHARACTERS", 900)
    assert sorted(map(tuple, lexical.rank_documents(frame(docs), frame(queries), k).collect())) == want


def test_nothing_to_search_or_to_ask(spark):
    docs, none = spark.createDataFrame([(None, "a b"), (1, "c")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    assert lexical.rank_documents(none, docs).count() == 0 and lexical.rank_documents(docs, none).count() == 0
    assert [(r.query_id, r.rank, r.id) for r in lexical.rank_documents(docs, docs).collect()].count((None, 1, None)) == 1
