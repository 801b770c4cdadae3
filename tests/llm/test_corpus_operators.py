"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import common, languages, lines, mixing, near_duplicates, packing, quality, rollups, secrets, suffixes, vectors
from quarry.llm.common import closest_total
from quarry.llm.tokens import tokenizer_path, with_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, count long"
rng = random.Random(3)
VOCABULARY = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(600)]


def sentence(words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


PASSAGE = sentence(70)
BASE = sentence(200)
# Invented rows: equal and near copies, a shared passage, a long text, repeated rows, null and empty texts.
ROWS = [
    (1, BASE, "en", "a", 1), (2, BASE, "en", "a", 1), (3, BASE.replace(BASE.split()[90], "changed", 1), "en", "b", 1),
    (4, f"{sentence(60)}\n{PASSAGE}\n{sentence(30)}", "en", "b", 1), (5, f"{sentence(80)}\n{PASSAGE}", "de", "c", 1),
    (6, sentence(9000), "de", None, 1), (7, "", None, "a", 1), (8, None, "en", "a", 1), (9, "one two", None, None, 1),
    (9, "one two", None, None, 1), (10, "  \n\t ", "en", "c", 1), (11, sentence(120), "en", "c", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_closest_total_equals_trying_every_choice():
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        capacity = rng.randint(0, 30)
        totals = {0}
        for length, n in counts.items():
            totals = {t + k * length for t in totals for k in range(n + 1)}
        chosen = closest_total(counts, capacity)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(t for t in totals if t <= capacity)


def test_packing_is_a_round_trip(docs, nothing):
    tokens = with_token_ids(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    pieces = packing.pack(packing.cut(tokens)).cache()
    assert "count" in pieces.columns
    placed = sorted((r.sequence_id, r.offset, r.length) for r in pieces.collect())
    ends = {}
    for window, offset, length in placed:
        assert offset == ends.get(window, 0)
        ends[window] = offset + length
    assert max(ends.values()) <= packing.WINDOW
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = Counter((i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for i, t, *_ in ROWS if i != 9)
    parts = {}
    for r in sorted(pieces.where("doc_id <> 9").collect(), key=lambda r: (r.doc_id, r.start)):
        parts[r.doc_id] = parts.get(r.doc_id, b"") + bytes(r.ids)
    assert Counter(parts.items()) == want
    joined = packing.sequences(pieces).collect()
    assert sum(len(r.ids) // 4 for r in joined) == sum(n for *_, n in placed)
    assert packing.pack(packing.cut(with_token_ids(nothing, tokenizer_path("word_bpe_49k.json")))).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, nothing):
    many = docs.select("doc_id", "text", "source").unionByName(
        docs.sparkSession.createDataFrame([(100 + i, sentence(1 + i % 37), "abcd"[i % 4]) for i in range(800)], "doc_id long, text string, source string")
    )
    rows = mixing.mix(mixing.with_size(many)).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == many.count() and all(0 <= r.copies <= 2 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source in {r.source for r in rows if r.source}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * own[0].source_size + 1e-6
    again = mixing.mix(mixing.with_size(many.repartition(5))).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mix(mixing.with_size(nothing)).count() == 0


def test_repeated_lines_go_from_later_documents_only(docs, nothing):
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    texts = {i: t for i, t, *_ in ROWS}
    assert found[1].text == BASE and found[2].text == ""
    assert found[4].text == texts[4] and found[5].text == texts[5].split("\n")[0]
    assert all(found[i].text == texts[i] for i in (3, 6, 7, 8, 9, 10, 11))
    assert lines.remove_repeated_lines(docs).count() == len(ROWS) and lines.remove_repeated_lines(nothing).count() == 0


def test_near_duplicates_share_a_class(docs, nothing):
    found = near_duplicates.near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(ROWS)
    assert classes == {i: i for i in classes} | {2: 1, 3: 1}
    assert near_duplicates.without_near_duplicates(docs).count() == len(classes) - 2
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_copies_of_a_text_in_a_third_of_all_rows_share_a_class(spark):
    pick = random.Random(5)
    words = lambda n: [pick.choice(VOCABULARY) for _ in range(n)]
    base = words(200)
    texts = [base]
    for i in range(149):
        copy = base.copy()
        for at in pick.sample(range(200), 1 + i % 4):
            copy[at] = f"edit{i}"
        texts.append(copy)
    texts += [words(60) for _ in range(300)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert classes == {i: 0 if i < 150 else i for i in range(450)}


def test_unrelated_texts_stay_whatever_their_ids(spark):
    a, b, c, d = (sentence(100) for _ in range(4))
    near = a.replace(a.split()[50], "changed", 1)
    rows = [(None, a), (None, near), (None, b), (5, c), (5, d), (6, d), (None, None), (5, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((r.doc_id, a if r.text == near else r.text) for r in kept)
    assert found == Counter([(None, a), (None, b), (5, c), (5, d), (None, None), (5, "")])


def test_profiles_rule_out_no_link(spark):
    base, texts = sentence(80).split(), []
    for _ in range(60):
        words = base.copy()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    texts = sorted(set(texts))
    rows = [(t, hashlib.md5(t.encode()).digest(), 1, i) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(rows, "text string, digest binary, band long, _rank long").withColumn("component", F.col("digest"))
    weights = near_duplicates.ShingleWeights([], 1.0)
    every = rows.select(F.col("digest").alias("a")).join(rows.select(F.col("digest").alias("b")), F.col("a") != F.col("b"))
    links = {tuple(map(bytes, r)) for r in near_duplicates.similar_pairs(every, rows, weights, 0.8).collect()}
    members = rows.join(near_duplicates.profiles(rows, weights), "digest")
    possible = {tuple(map(bytes, r)) for r in near_duplicates.possible_pairs(members, members, 0.8).collect()}
    assert links and links <= possible and len(possible) < every.count()


def test_profiles_rule_out_long_texts_below_the_threshold(spark):
    # Every two of these texts have a similarity of about 0.74.
    base, rows = sentence(1000).split(), []
    for i in range(40):
        words = base.copy()
        for at in random.Random(i).sample(range(1000), 15):
            words[at] = f"edit{i}"
        rows.append((" ".join(words), str(i).encode(), 1, i))
    rows = spark.createDataFrame(rows, "text string, digest binary, band long, _rank long").withColumn("component", F.md5("digest"))
    members = rows.join(near_duplicates.profiles(rows, near_duplicates.ShingleWeights([], 1.0)), "digest")
    assert near_duplicates.possible_pairs(members, members, 0.8).count() < 0.1 * 40 * 39


def test_placing_pieces_keeps_no_shuffled_copy_of_their_ids(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffles()
    ids = F.concat(*(F.unhex(F.sha2(F.concat_ws("-", "id", F.lit(i)), 512)) for i in range(40)))
    tokens = spark.range(2000, numPartitions=4).select(F.col("id").alias("doc_id"), ids.alias("ids"))  # 5 MB
    with common.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        placed = packing.pack(packing.cut(tokens))
        assert sum(len(r["ids"]) for r in placed.collect()) == 2000 * 40 * 64
    for _ in range(50):  # those of a finished write go in the background
        left = sum(os.path.getsize(f) for f in shuffles() - before if os.path.exists(f))
        if left < 1_000_000:
            break
        time.sleep(0.1)
    assert left < 1_000_000


def test_a_settled_table_leaves_no_shuffle_behind(spark):
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = shuffles()
    common.settle(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):  # they go in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before


def test_stages_hand_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    step = corpus_pipeline.stage(lambda spark, docs, folder: docs.mapInArrow(sizes, "size long"))
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    with common.settings(spark, {name: spark.conf.get(name)}):
        found = [r["size"] for r in step(spark, docs, "").collect()]
    assert sum(found) >= 15_000_000 and max(found) < 5_000_000


def test_a_task_that_has_read_its_texts_returns_freed_memory():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [np.ones(8000) for _ in range(3000)]
    full = held()
    last = blocks.pop()  # what is freed below a block in use stays with the process
    blocks.clear()
    batch = pa.RecordBatch.from_pydict({"text": ["a", "b"]})
    assert [b.num_rows for b in common.slices([batch], "text", 100)] == [2]
    assert last.sum() == 8000 and full - held() > 150_000_000


def without_repeated_bytes(texts):
    first = {}
    rows = sorted(((i, (t or "").encode()) for i, t in texts), key=lambda r: r[0])
    for i, data in rows:
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    want = []
    for i, data in rows:
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        want.append((i, sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(want)


def test_repeated_bytes_equal_brute_force(docs, nothing):
    found = suffixes.remove_repeats(docs).select("doc_id", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == without_repeated_bytes((i, t) for i, t, *_ in ROWS)
    assert suffixes.remove_repeats(nothing).count() == 0


def test_a_phrase_between_many_neighbours_is_sorted_in_parts(spark, monkeypatch):
    phrase = sentence(20)[:60]
    texts = [(i, f"{sentence(12)} {phrase} {sentence(12)}") for i in range(90)]
    contexts = spark.createDataFrame([(7, i) for i in range(200)] + [(8, 1)], "anchor long, context long")
    parts = [r["count"] for r in suffixes.in_parts(contexts, 20).groupBy("anchor", "part").count().collect()]
    assert sum(parts) == 200 and max(parts) < 60
    monkeypatch.setattr(suffixes, "SHARD_CONTEXTS", 20)
    found = suffixes.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "n_removed", F.sha2("kept", 256)).collect())) == without_repeated_bytes(texts)


def test_texts_are_cut_where_they_lie(spark, docs, monkeypatch):
    monkeypatch.setattr(suffixes, "CHUNK_BYTES", 1 << 12)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 1 << 14, raising=False)
    found = suffixes.remove_repeats(docs)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.select("doc_id", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, rows)) == without_repeated_bytes((i, t) for i, t, *_ in ROWS)


def test_suffix_array_sorts_suffixes():
    for n in [0, 1, 2, *(rng.randint(3, 600) for _ in range(100))]:
        s = [rng.randint(1, 3) for _ in range(n)] + [0]
        order = suffixes.suffix_array(np.array(s), 4).tolist()
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        shared = suffixes.common_prefixes(np.array(s), np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([s[a:], s[b:]]))


def test_secrets_are_found_where_they_stand(spark, nothing):
    # Invented credentials: none of them opens anything.
    key = "q7Zt0WmB3xKf9LhR2vYc8NdJ5sGp1UaE4oTi6XwQ"
    text = f'é password = "hunter22" then AKIA{"Q7" * 8} and {"0f1e2d3c" * 4} or {key} in antidisestablishmentarianism'
    found = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")).collect()
    at = {(secrets.KINDS[r.kind][0], text[r.start : r.end]) for r in found}
    assert at == {("assign", 'password = "hunter22'), ("access", "AKIA" + "Q7" * 8), ("hex", "0f1e2d3c" * 4), ("random", key)}
    assert secrets.find_secrets(nothing).count() == 0


def test_vector_search_equals_brute_force(spark):
    table = np.random.default_rng(2).integers(-9, 9, (400, 6))
    rows = [(i // 2 if i > 390 else i, v.tolist()) for i, v in enumerate(table)]
    found = vectors.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 50 == 0, 5)
    ids = np.array([i for i, _ in rows])
    for query in range(0, 391, 50):
        if (ids == query).sum() > 1:
            continue
        scores = table @ table[np.flatnonzero(ids == query)[0]]
        want = [(int(ids[i]), int(scores[i])) for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [(r.id, r.score) for r in found.where(F.col("query_id") == query).orderBy("rank").collect()] == want


def test_rollup_commits_once_and_follows_changes(spark, docs, tmp_path):
    counted = rollups.token_counts(docs, tokenizer_path("word_bpe_49k.json"), "v1").cache()
    rollup = str(tmp_path / "totals")
    for _ in range(2):
        rollups.commit(rollups.signed_changes(counted), rollup, "first")
    tokens = lambda: (rollups.totals(spark, rollup).agg(F.sum("documents"), F.sum("tokens")).first())
    everything = counted.agg(F.count("*"), F.sum("tokens")).first()
    assert tuple(tokens()) == tuple(everything)
    revised = counted.where("doc_id = 6").withColumn("tokens", F.col("tokens") + 5)
    rollups.commit(rollups.signed_changes(revised, counted.where("doc_id in (1, 6)")), rollup, "second")
    gone = counted.where("doc_id = 1").first().tokens
    assert tuple(tokens()) == (everything[0] - 1, everything[1] + 5 - gone)
    # A batch without changes counts, and a commit that failed before its line was written doesn't.
    rollups.commit(rollups.signed_changes(counted.where("false")), rollup, "third")
    rollups.signed_changes(counted).write.parquet(f"{rollup}/sums/version=unfinished")
    assert tuple(tokens()) == (everything[0] - 1, everything[1] + 5 - gone)
    rollups.commit(rollups.signed_changes(deleted=counted), rollup, "first")
    rollups.commit(rollups.signed_changes(counted), rollup, "second")
    assert rollups.totals(spark, rollup).count() == 0


def test_quality_counts_and_outliers(spark, nothing):
    assert quality.text_counts("a b c a b c\nx\nx") == (8, 8, 0, 1, 6, 0) and quality.text_counts(None) == (0,) * 6
    clean = [(i, sentence(80), "en", "a", 1) for i in range(300)]
    junk = [(900 + i, " ".join(w + "###" for w in sentence(80).split()), "en", "a", 1) for i in range(20)]
    rows = quality.judge(spark.createDataFrame([*clean, *junk, (999, None, None, None, 1)], SCHEMA)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {r[0] for r in junk} | {999}
    assert quality.judge(nothing).count() == 0


def test_junk_in_a_third_of_a_source_is_rejected(spark):
    # The junk is made up: one text with symbols in every word, copied many times.
    junk = " ".join(w + "###" for w in sentence(80).split())
    rows = [(i, junk if i % 3 == 0 else sentence(80), "en", "a", 1) for i in range(600)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 600, 3))


def test_language_field_on_held_out_texts(spark, nothing):
    # Two invented languages with their own syllables.
    syllables = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sche", "lung", "bro", "fen"]}
    word = lambda language: "".join(rng.choice(syllables[language]) for _ in range(rng.randint(1, 4)))
    rows = [(i, "\n".join(" ".join(word(x) for _ in range(12)) for _ in range(3)), x, "a", 1) for i in range(120) for x in syllables]
    table = spark.createDataFrame(rows, SCHEMA)
    found = languages.identify_languages(table.where("doc_id >= 60").unionByName(spark.createDataFrame(
        [(500, None, "xa", "a", 1), (501, "12 34", "xa", "a", 1)], SCHEMA)), table.where("doc_id < 60")).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 500 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify_languages(table, nothing).collect()} == {"und"}


def test_profiles_of_a_hot_bucket_lose_no_link(spark, monkeypatch):
    # Texts that are alike but mostly below the threshold: every link that sorting all pairs finds must be kept.
    monkeypatch.setattr(near_duplicates, "TASK_MEMBERS", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = sentence(60).split()
    texts = {i: " ".join(rng.choice(VOCABULARY) if rng.random() < 0.02 * (i % 5) else w for w in base) for i in range(60)}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    shingles = {i: Counter(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts.items()}
    group = {i: {i} for i in texts}
    for a in texts:
        for b in texts:
            if a < b and (shingles[a] & shingles[b]).total() >= 0.8 * (shingles[a] | shingles[b]).total() and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert all(classes[i] == classes[min(g)] for i, g in group.items())
