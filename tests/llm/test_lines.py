"""Deletion of repeated passages against a search through all pairs of places, on small made-up texts."""

from __future__ import annotations

import random

from quarry.llm import lines

SCHEMA = "doc_id long, text string"


def repeated(texts: list[tuple[int, str]], least: int) -> set[tuple[int, int]]:
    """Lines (document, number) in a run of ``least`` words or more that an earlier place holds; compares all pairs."""
    places = [(d, n, line.strip()) for d, text in sorted(texts) for n, line in enumerate(text.split("\n"))]
    found = set()
    for shift in range(1, len(places)):
        run = []
        for (d, n, line), (e, _, other), after in zip(places[shift:], places, [*places[shift + 1 :], None]):
            # A run ends where the lines differ or either document ends.
            if run and (run[-1][0] != d or run[-1][1] != e):
                run = []
            run = [*run, (d, e, n, len(line.split()))] if line == other else []
            if sum(words for *_, words in run) >= least:
                found |= {(document, number) for document, _, number, _ in run}
    return found


def deleted(spark, texts):
    found = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()}
    gone = set()
    for d, text in texts:
        # Lines are numbered in the text, so what is left can be told from the line's own number.
        left = found[d].text.split("\n")
        at = 0
        for n, line in enumerate(text.split("\n")):
            if at < len(left) and left[at] == line:
                at += 1
            else:
                gone.add((d, n))
        assert at == len(left) or left == [""]
        assert found[d].removed_lines == len([1 for e, _ in gone if e == d])
    return gone


def test_a_run_is_deleted_whole_when_the_first_place_holds_only_its_middle(spark):
    pick = random.Random(11)
    texts = []
    for triple in range(60):
        run = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(5)) for _ in range(10)]
        texts += [(3 * triple, "\n".join(run[1:9])), (3 * triple + 1, "\n".join(run)), (3 * triple + 2, "\n".join(run))]
    gone = deleted(spark, texts)
    assert {(3 * triple + 2, n) for triple in range(60) for n in range(10)} <= gone
    assert gone <= repeated(texts, lines.NOISE_WORDS)


def test_repeated_runs_equal_a_search_through_all_pairs(spark):
    pick = random.Random(12)
    pool = [" ".join(f"w{i}x{k}" for k in range(pick.choice([1, 3, 8, 8, 12, 60]))) for i in range(60)]
    texts = []
    for d in range(50):
        text = []
        while len(text) < 25:
            at = pick.randrange(len(pool))
            text += pool[at : at + pick.randint(1, 12)] + [f"own{d}at{len(text)}"]
        texts.append((d, "\n".join(text)))
    gone = deleted(spark, texts)
    assert repeated(texts, lines.NOISE_WORDS + lines.SLACK_WORDS) <= gone <= repeated(texts, lines.NOISE_WORDS)


def test_null_ids_and_clashing_columns(spark):
    run = "\n".join(f"made up line number {n} with a few more words" for n in range(9))
    rows = [(None, run, 1, 2, 3), (4, f"first\n{run}", 1, 2, 3), (None, None, 1, 2, 3), (5, "", 1, 2, 3)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone int, row int, removed_lines int"))
    assert found.columns == ["doc_id", "text", "gone", "row", "removed_lines"]
    want = [(4, "first", 1, 2, 9), (5, "", 1, 2, 0), (None, None, 1, 2, 0), (None, run, 1, 2, 0)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
