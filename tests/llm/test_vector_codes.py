"""Vector codes against assigning every part to every entry, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.llm import vector_codes


def plain_codes(rows, parts, entries, rounds, steps):
    rows = sorted(rows, key=lambda r: r[0])
    cut = np.array([[math.floor(steps * x) for x in v] for _, v in rows]).reshape(len(rows), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]

    def assign(p):
        far = ((cut[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(rounds):
        for p, book in enumerate(books):
            code, _ = assign(p)
            for e in set(code.tolist()):
                own = cut[code == e, p].tolist()
                book[e] = [sum(c) // len(own) for c in zip(*own)]
    found = [assign(p) for p in range(parts)]
    return {r[0]: (bytes(int(c[i]) for c, _ in found), sum(int(e[i]) for _, e in found)) for i, r in enumerate(rows)}, np.stack(books)


@pytest.mark.parametrize("seed,run", [(1, 4096), (2, 3)])
def test_equals_comparing_with_every_entry(spark, monkeypatch, seed, run):
    monkeypatch.setattr(vector_codes, "RUN_NODES", run)
    rng = random.Random(seed)
    # Coarse values, so that parts share prefixes, repeat and tie; a third of the rows are copies of one vector.
    rows = [(i, [rng.randint(-4, 4) / 8 for _ in range(12)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [float("nan")] * 12), (2004, [float("inf")] + [0.0] * 11)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "id long, v array<float>, code string").repartition(3)
    coded, books = vector_codes.compress(frame, "id", "v", parts=4, entries=5, rounds=3, steps=16)
    want, want_books = plain_codes(rows, 4, 5, 3, 16)
    assert np.array_equal(books, want_books)
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == want


def test_few_or_no_vectors(spark):
    schema = "id long, v array<double>, label string"
    assert vector_codes.compress(spark.createDataFrame([], schema), "id", "v")[0].count() == 0
    two = spark.createDataFrame([(None, [0.5] * 8, None), (3, [0.25] * 8, "a"), (3, [0.25] * 8, "a")], schema)
    coded, books = vector_codes.compress(two, "id", "v")
    assert books.shape == (8, 3, 1) and sorted(r["error"] for r in coded.collect()) == [0, 0, 0]
