"""Language identification: word splitting, features and forward-backward against plain versions, on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from quarry.llm import languages


def test_chains_are_runs_of_letters_by_line(monkeypatch):
    monkeypatch.setattr(languages, "CHAIN_WORDS", 3)
    texts = ["", None, "Ab c1d\n\n 12 \nÜber, x-y z w", "² ½ ①", "one two three", "日本語 ok", " lead\ntail "]
    words, lengths, owner = languages.chains(pa.array(texts))
    want = [(i, found[at : at + 3]) for i, t in enumerate(texts) for line in (t or "").lower().split("\n")
            for found in [regex.findall(r"\p{L}+", line)] for at in range(0, len(found), 3)]
    ends = np.cumsum(lengths)
    assert [(i, words.to_pylist()[e - n : e]) for i, e, n in zip(owner, ends, lengths)] == want


def test_features_depend_on_the_word_alone_and_read_all_of_it():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdéß語") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    flat, counts = languages.word_features(words)
    each = np.split(flat, np.cumsum(counts)[:-1])
    for word, found in zip(words, each):
        assert sorted(found) == sorted(languages.word_features([word])[0])
    long = "a" * 50
    assert set(languages.word_features([long + "bcd"])[0]) != set(languages.word_features([long + "dcb"])[0])


def test_forward_backward_equals_summing_all_label_paths():
    rng = np.random.default_rng(4)
    lengths, labels = np.array([3, 1, 4]), 3
    scores, moves = rng.normal(size=(8, labels)), rng.normal(size=(labels, labels))
    chance, changes = languages.marginals(scores, lengths, moves)
    want, want_changes, start = np.zeros_like(chance), np.zeros_like(changes), 0
    for n in lengths:
        paths = list(itertools.product(range(labels), repeat=n))
        weight = np.array([np.exp(sum(scores[start + i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            for i, k in enumerate(path):
                want[start + i, k] += w
            for a, b in zip(path, path[1:]):
                want_changes[a, b] += w
        start += n
    assert chance == pytest.approx(want) and changes == pytest.approx(want_changes)


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, word, lang) for i, (word, lang) in enumerate([("tak tik tok\n" * 5, "xa"), ("schwung lung fang\n" * 5, "xb")] * 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "² ½ ① 12"), (2, None), (3, "tok " * 50_000), (4, "lung")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(asked, table).collect()}
    assert found[1] == found[2] == ("und", 0.0) and found[3][0] == "xa" and found[4][0] == "xb"
