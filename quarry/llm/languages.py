"""Language identification with a linear-chain conditional random field over words.

Every line of a text is a chain of words. A word's affixes, character n-grams and membership in the
training lexicon score each language, learned transitions score a change of language between
neighbours, and the forward-backward recursion gives every word its probability per language. The
document's language is the one with the highest mean, so text that switches languages is weighed
word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import read, slices

FEATURES = 1 << 16
# The model is fitted on at most this many lines per language; a longer line counts as several of at most LINE_WORDS words.
TRAINING_LINES = 500
LINE_WORDS = 100
# A line of more words is several chains, so that long lines are not walked word by word alone.
CHAIN_WORDS = 128

# Text that is scored at once: each byte of it takes about 40 bytes of memory.
SLICE_BYTES = 1 << 19

_NOT_LETTERS = r"[^\p{L}]+"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def chains(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case, the length of every chain of words, and the text it is from.

    Words are runs of letters. A chain is a line, or a stretch of a long one; lines without a word have none.
    """
    lines = pc.split_pattern(pc.utf8_lower(pc.fill_null(texts, "")), "\n")
    found = pc.split_pattern_regex(lines.values, _NOT_LETTERS)
    # A line that begins or ends with another sign has an empty string there.
    filled = pc.not_equal(found.values, "")
    so_far = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    words = np.diff(so_far[found.offsets.to_numpy()])
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    parts = -(-words // CHAIN_WORDS)
    lengths = np.full(parts.sum(), CHAIN_WORDS)
    lengths[np.cumsum(parts)[parts > 0] - 1] = (words - (parts - 1) * CHAIN_WORDS)[parts > 0]
    return found.values.filter(filled), lengths, np.repeat(owner, parts)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words (one at least) in a row, and how many each word has.

    A word has itself, its prefixes and suffixes up to three letters, and all its bigrams and trigrams,
    with a mark at both ends.
    """
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    signs = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), "<u4").astype(np.uint64)
    begin, end = np.cumsum(sizes) - sizes, np.cumsum(sizes)

    def spread(h: np.ndarray, kind: int) -> np.ndarray:
        h = (h + np.uint64(kind)) * _MIX
        return (((h ^ (h >> np.uint64(29))) * _MIX) >> np.uint64(40)).astype(np.int64) % FEATURES

    # Sums over the next 2, 3 and 4 signs; a word of one letter has three signs with its marks.
    grams, runs = {}, signs
    for n in (2, 3, 4):
        runs = runs * _MIX + np.append(signs[n - 1 :], np.zeros(n - 1, np.uint64))
        grams[n] = runs
    place = np.arange(len(signs)) - np.repeat(begin, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _MIX))
    found = [(np.arange(len(words)), spread(np.add.reduceat(signs * powers[place], begin), 1))]
    for n in (2, 3, 4):
        fits = sizes >= n
        at = np.flatnonzero(fits)
        found += [(at, spread(grams[n][begin[fits]], 10 + n)), (at, spread(grams[n][end[fits] - n], 20 + n))]
    word = np.repeat(np.arange(len(words)), sizes)
    for n in (2, 3):
        inside = place <= sizes[word] - n
        found.append((word[inside], spread(grams[n][inside], 30 + n)))
    owner, features = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return features[order], np.bincount(owner, minlength=len(words))


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` holds the label scores of all words, chain after chain. Returns every word's label
    probabilities, and the expected number of each label change over all chains.
    """
    labels = scores.shape[1]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    # Chains are stepped side by side, longest first, so the ones still running are a prefix.
    running = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    ahead = np.empty_like(emit)
    for t, n in enumerate(running):
        at = starts[:n] + t
        a = emit[at] if t == 0 else (a[:n] @ move) * emit[at]
        a /= a.sum(axis=1, keepdims=True)
        ahead[at] = a
    behind, changes = np.ones_like(emit), np.zeros((labels, labels))
    b = np.ones((0, labels))
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        b = np.concatenate([b, np.ones((n - len(b), labels))]) if len(b) < n else b
        at = starts[:n] + t
        carried = emit[at] * b
        b = carried @ move.T
        norm = (ahead[at - 1] * b).sum(axis=1, keepdims=True)
        changes += move * (ahead[at - 1].T @ (carried / norm))
        b /= b.sum(axis=1, keepdims=True)
        behind[at - 1] = b
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), changes


@dataclass
class LanguageModel:
    """Feature weights per language, label transitions and the words seen with one language only."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashed features of all words and their number per word; the first names the language whose lexicon holds the word."""
        flat, counts = word_features(words)
        listed = np.array([self.lexicon.get(w, len(self.languages)) for w in words], np.int64)
        return np.insert(flat, np.cumsum(counts) - counts, FEATURES + listed), counts + 1

    def score(self, words: list[str]) -> np.ndarray:
        """One row per word: its score for each language."""
        flat, counts = self.features(words)
        return np.add.reduceat(self.weights[flat], np.cumsum(counts) - counts)

    def identify(self, texts: pa.StringArray) -> tuple[list[str], list[float]]:
        """Language and its mean probability over the words of each text; ``und`` and 0 without letters or model."""
        words, lengths, owner = chains(texts)
        if not len(words) or not self.languages:
            return ["und"] * len(texts), [0.0] * len(texts)
        words = words.dictionary_encode()
        scores = self.score(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        chance, _ = marginals(scores, lengths, self.transitions)
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        np.add.at(total, owner, np.add.reduceat(chance, np.cumsum(lengths) - lengths))
        np.add.at(n, owner, lengths)
        mean = total / np.maximum(n, 1)[:, None]
        names = [self.languages[k] if m else "und" for k, m in zip(mean.argmax(axis=1), n)]
        return names, np.clip(mean.max(axis=1), 0.0, 1.0).tolist()


def fit(lines: list[tuple[str, str]], epochs: int = 6, rate: float = 0.5, seed: int = 5) -> LanguageModel:
    """Fit the field on ``(line, language)`` pairs by gradient steps on the likelihood of the word labels.

    Lines are shuffled and joined in chains of up to three, so chains hold the changes of language
    that switched text has, and the transitions can be learned.
    """
    languages = sorted({language for _, language in lines})
    label = {language: k for k, language in enumerate(languages)}
    rng = np.random.default_rng(seed)
    words, lengths, owner = chains(pa.array([line for line, _ in lines], pa.string()))
    words, ends = words.to_pylist(), np.cumsum(lengths)
    parsed = [(words[end - n : end], label[lines[i][1]]) for end, n, i in zip(ends, lengths, owner)]
    parsed = [parsed[i] for i in rng.permutation(len(parsed))]
    seen: dict[str, Counter] = {}
    for words, k in parsed:
        for w in words:
            seen.setdefault(w, Counter())[k] += 1
    lexicon = {w: next(iter(c)) for w, c in seen.items() if len(c) == 1 and sum(c.values()) > 2}
    size = FEATURES + len(languages) + 1
    model = LanguageModel(languages, np.zeros((size, len(languages))), np.zeros((len(languages),) * 2), lexicon)
    if not parsed:
        return model

    ids = {w: i for i, w in enumerate(seen)}
    flat, counts = model.features(list(seen))
    begin = np.cumsum(counts) - counts
    joined, i = [], 0
    while i < len(parsed):
        n = int(rng.integers(1, 4))
        joined.append(parsed[i : i + n])
        i += n
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(epochs):
        for first in range(0, len(joined), 200):
            part = joined[first : first + 200]
            words = np.array([ids[w] for chain in part for line, _ in chain for w in line])
            truth = np.array([k for chain in part for line, k in chain for _ in line])
            lengths = np.array([sum(len(line) for line, _ in chain) for chain in part])
            used, at = np.unique(words, return_inverse=True)
            first_feature = np.cumsum(counts[used]) - counts[used]
            own = np.repeat(begin[used] - first_feature, counts[used]) + np.arange(counts[used].sum())
            scores = np.add.reduceat(model.weights[flat[own]], first_feature)[at]
            chance, changes = marginals(scores, lengths, model.transitions)
            error = -chance
            error[np.arange(len(words)), truth] += 1
            total = lambda index, values, n: np.stack([np.bincount(index, v, n) for v in values.T], axis=1)
            by_word = np.repeat(total(at, error, len(used)), counts[used], axis=0)
            slope = total(flat[own], by_word, size) / len(words)
            inner = np.ones(len(words) - 1, bool)
            inner[np.cumsum(lengths)[:-1] - 1] = False
            real = np.zeros_like(changes)
            np.add.at(real, (truth[:-1][inner], truth[1:][inner]), 1)
            turn = (real - changes) / len(words)
            squares += slope**2
            move_squares += turn**2
            model.weights += rate * slope / np.sqrt(squares)
            model.transitions += rate * turn / np.sqrt(move_squares)
    return model


def training_lines(labelled: DataFrame, text: str, lang: str, per_language: int) -> list[tuple[str, str]]:
    """A seeded choice of at most ``per_language`` different lines with a letter for each language.

    Lines compete by a hash. How many there are is counted first, so that only those with hashes low
    enough to be chosen are sorted.
    """
    stretch = rf"(?:[^\s]+[^\S\n]*){{1,{LINE_WORDS}}}"
    lines = labelled.where(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(text, F.lit(stretch), F.lit(0))).alias("line")
    ).where("line rlike '\\\\p{L}'").withColumn("at", F.xxhash64("line"))
    # One row per language. Eight times the wanted number leaves room for the estimate's error.
    counts = lines.groupBy("lang").agg(F.approx_count_distinct("at").alias("n")).collect()
    share = {r["lang"]: min(1.0, 8 * per_language / r["n"]) for r in counts}
    if not share:
        return []
    limit = F.create_map(*(x for lang, s in share.items() for x in (F.lit(lang), F.lit(int(s * 2**32)).cast("long"))))
    low = F.pmod(F.col("at"), F.lit(2**32)) < limit[F.col("lang")]
    first = F.row_number().over(Window.partitionBy("lang").orderBy("at", "line"))
    rows = lines.where(low).distinct().withColumn("n", first).where(F.col("n") <= per_language).orderBy("lang", "n").collect()
    return [(r["line"], r["lang"]) for r in rows]


def identify_languages(
    docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TRAINING_LINES,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, by a field fitted on the texts and labels of ``labelled``.

    ``lang_pred`` is one of the labels seen in ``labelled``, or ``und`` for a text that is null or has
    no letter, and for every text when there are no labels. ``score`` is the mean probability of
    that language over the text's words, 0 for ``und``. Only ``text`` is used for a prediction.
    Equal texts get equal results; columns called like the added ones are replaced.
    """
    model = fit(training_lines(labelled, text, lang, per_language))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            names, scores = shared.value.identify(batch[text])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names), pa.array(scores)], schema.names)

    return docs.select(kept).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    found = identify_languages(docs.drop("lang"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
