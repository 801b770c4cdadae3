"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles, banded and verified.

A document is the weighted set of its five-word shingles: count times inverse document frequency.
Improved consistent weighted sampling draws shingles so that two documents agree on a draw with the
probability of their weighted Jaccard similarity. Bands of draws bring likely partners into one
bucket, exact similarity of the texts confirms links, and linked texts form a class.

A text that is copied often makes its own shingles common. So common shingles weigh only a little
less than rare ones, and a link also holds if the similarity reaches the threshold without weights.

Equal texts are collapsed before anything is compared. In a bucket, all texts are first compared with
the most central one; only texts that are not yet in one class go on, so a group of thousands of near
copies costs little more than one comparison per text. Those that go on are compared by profiles of
their weights, in blocks; a profile never hides a link, and only pairs that it can't rule out are
compared by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import read, return_memory, settings, settle, slices, with_rank
from quarry.operators.graph import connected_components
from quarry.operators.joins import split_hot_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts at the threshold share one of 10 bands of 3 draws with probability 0.9992, or at least 0.9985
# if only the similarity without weights reaches it.
BANDS, DRAWS_PER_BAND = 10, 3
# A shingle in under 1% of the documents has the full weight; more common ones weigh less.
COMMON_SHARE = 0.01
# Weight of a shingle that every document has; the full weight is 1.
LEAST_WEIGHT = 0.9
# A round compares this many times as many members of a bucket with the rest as the round before.
GROWTH = 64
# A text's profile has this many sums of shingle weights. With few shingles in each, hardly a pair below the threshold
# passes. ROUGH sums of these sums rule out most pairs first.
PROFILE, ROUGH = 1024, 256
# So many members of a bucket are compared at once.
BLOCK = 256
# Members of one bucket that a task compares with the leading ones.
TASK_MEMBERS = 2048

_BASE = 0x9E3779B97F4A7C15
# Bytes of text that are hashed at once. Two such slices, compared with each other, are below 2**21 bytes.
_SLICE = 1_000_000


@lru_cache(maxsize=1)
def hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def spread_bits(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of up to 4096 texts: row number, 52-bit hash and count, sorted by row and hash.

    Words are what stands between ASCII white space. A text of one to four words has one shingle, of
    all its words; a text without words, or null, has none.
    """
    encoded = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    begin, end = edge[::2], edge[1::2]
    row = np.searchsorted(ends, begin, side="right")
    up, down = hash_powers(1 << max(21, int(len(data)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])])
    word = spread_bits((total[end] - total[begin]) * down[begin])

    words = np.bincount(row, minlength=len(encoded))
    first = np.cumsum(words) - words
    at = np.arange(len(word)) - first[row]
    starts = np.flatnonzero((at <= words[row] - SHINGLE_WORDS) | (at == 0))
    size = np.minimum(words[row[starts]], SHINGLE_WORDS)
    h = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        here = size > k
        h[here] = spread_bits(h[here] + word[starts[here] + k] * np.uint64(2 * k + 3))
    key = np.sort(row[starts].astype(np.uint64) << np.uint64(52) | h >> np.uint64(12))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    counts = np.diff(np.concatenate([new, [len(key)]]))
    return (key[new] >> np.uint64(52)).astype(np.int64), key[new] & np.uint64((1 << 52) - 1), counts


class ShingleWeights:
    """Inverse document frequencies: one value per common shingle, and the full weight for all others."""

    def __init__(self, common: list[tuple[int, float]], full: float):
        pairs = sorted(common)
        self.hashes = np.array([h for h, _ in pairs], np.uint64)
        self.values = np.array([v for _, v in pairs] + [full])
        self.full = full

    def of(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        return counts * np.where(known, self.values[np.where(known, at, -1)], self.full)


def shingle_weights(docs: DataFrame, text: str, common_share: float = COMMON_SHARE) -> ShingleWeights:
    """Smoothed inverse document frequency: from ``LEAST_WEIGHT`` for a shingle in every document to 1 for rare ones.

    Between them it grows with ``ln(documents / documents with the shingle)``, up to ``ln(1 / common_share)``.

    All documents are counted in blocks. A block reports the shingles in at least half of
    ``common_share`` of its documents, so a total is short by less than that share of all documents.
    At most 2 / ``common_share`` times the mean number of shingles in a document can be that common,
    so the list that reaches the Spark driver doesn't grow with the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def report() -> pa.RecordBatch:
            found, seen = np.unique(np.concatenate(held), return_counts=True)
            often = seen >= common_share / 2 * n
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].astype(np.int64), -1)), pa.array(np.append(seen[often], n))], ["shingle", "n"]
            )

        for batch in slices(batches, text, _SLICE):
            held.append(shingles(batch[text])[1])
            n += batch.num_rows
            if sum(map(len, held)) > 4_000_000:
                yield report()
                held, n = [], 0
        if held:
            yield report()

    found = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    total = found.where("shingle = -1").select("n").scalar()
    rows = found.where((F.col("n") >= total * F.lit(common_share)) & (F.col("shingle") >= 0)).select(
        "shingle", (F.log(total / F.col("n")) / float(-np.log(common_share))).alias("rarity")
    ).collect()
    return ShingleWeights([(r["shingle"], LEAST_WEIGHT + (1 - LEAST_WEIGHT) * r["rarity"]) for r in rows], 1.0)


@lru_cache(maxsize=1)
def _draw_tables(draws: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per draw, 65,536 values of the sampling variables r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), and beta ~ U(0, 1)."""
    rng = np.random.default_rng(20_121)
    return [(rng.gamma(2, 1, 1 << 16), np.log(rng.gamma(2, 1, 1 << 16)), rng.random(1 << 16)) for _ in range(draws)]


def weighted_samples(starts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """Consistent samples, one column per draw, of the sets that begin at ``starts``.

    A shingle's hash picks its random variables. Its level t = floor(ln w / r + beta) is the same for
    nearby weights, and the shingle with the least ln a = ln c - r (t - beta) - r is drawn. That least
    value stands for the pair of shingle and level, since the low bits of the hash make it unique.
    """
    log_weight = np.log(weights)
    unique = (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64) * 1e-18
    out = np.empty((len(starts), draws), np.uint64)
    for d, (r, log_c, beta) in enumerate(_draw_tables(draws)):
        at = ((hashes * np.uint64(2 * d + 1) * np.uint64(_BASE) + np.uint64(d)) >> np.uint64(48)).astype(np.intp)
        step, shift = r[at], beta[at]
        level = np.floor(log_weight / step + shift)
        out[:, d] = np.minimum.reduceat(log_c[at] - step * (level - shift + 1) + unique * (1 << 20), starts).view(np.uint64)
    return out


def signatures(docs: DataFrame, id_col: str, text: str, weights: ShingleWeights) -> DataFrame:
    """``id``, ``digest`` of the text and ``bands``, the bucket keys of its samples, per document with words."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("digest", "binary").add("bands", T.ArrayType(T.LongType()))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in slices(batches, text, _SLICE):
            row, hashes, counts = shingles(batch[text])
            if not len(row):
                continue
            starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            samples = weighted_samples(starts, hashes, shared.value.of(hashes, counts), BANDS * DRAWS_PER_BAND)
            keys = np.zeros((len(starts), BANDS), np.uint64)
            for k in range(DRAWS_PER_BAND):
                keys = spread_bits(keys + samples[:, k::DRAWS_PER_BAND] * np.uint64(2 * k + 3) + np.arange(BANDS, dtype=np.uint64))
            rows = batch.take(pa.array(row[starts]))
            digests = [hashlib.md5(t.encode()).digest() for t in rows[text].to_pylist()]
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([rows[id_col], pa.array(digests, pa.binary()), bands], schema.names)
        # 47 MB that a later task draws again in a moment.
        _draw_tables.cache_clear()
        return_memory()

    return docs.select(id_col, text).mapInArrow(sign, schema)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: ShingleWeights, threshold: float) -> DataFrame:
    """The rows (``a``, ``b``) of ``pairs`` whose texts have a Jaccard similarity of at least ``threshold``, weighted or not."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", _SLICE, 2048), "text_b", _SLICE, 2048):
            n = batch.num_rows
            row, hashes, counts = shingles(pa.concat_arrays([batch["text_a"], batch["text_b"]]))
            key = (row % n).astype(np.uint64) << np.uint64(52) | hashes
            order = np.argsort(key, kind="stable")
            both = np.flatnonzero(key[order][1:] == key[order][:-1])
            close = np.zeros(n, bool)
            for weight in (shared.value.of(hashes, counts), counts):
                total = np.bincount(row, weight, 2 * n)
                least = np.minimum(weight[order[both]], weight[order[both + 1]])
                common = np.bincount((row[order[both]] % n), least, n)
                close |= common >= threshold * (total[:n] + total[n:] - common) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(close))

    first = texts.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a binary, b binary")


def profiles(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``digest`` and ``profile`` of each text: its shingle weights, summed by shingle hash into ``PROFILE`` numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            row, hashes, counts = shingles(batch["text"])
            at = row * PROFILE + (hashes % np.uint64(PROFILE)).astype(np.int64)
            sums = np.bincount(at, shared.value.of(hashes, counts), batch.num_rows * PROFILE).astype(np.float32)
            profile = pa.array([x.tobytes() for x in sums.reshape(-1, PROFILE)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["digest"], profile], ["digest", "profile"])

    return texts.select("digest", "text").mapInArrow(add_up, "digest binary, profile binary")


def possible_pairs(leaders: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of a leader and a member of its bucket, in different components, that can reach ``threshold``.

    The common weight of two texts is at most the common weight of their profiles, so no link is lost.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("band", F.floor(F.col("_rank") / BLOCK).alias(f"block_{name}")).agg(
            F.collect_list(F.struct("digest", "component", "profile")).alias(name)
        )

    def unpack(block: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        sums = np.frombuffer(b"".join(block.field("profile").to_pylist()), np.float32).reshape(-1, PROFILE)
        return block.field("digest"), np.array(block.field("component").to_pylist(), "S16"), sums

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["a"], batch["b"]):
                (a, own, sums), (b, component, others) = unpack(left.values), unpack(right.values)
                totals = others.sum(1)
                rough = [x.reshape(len(x), ROUGH, -1).sum(2) for x in (sums, others)]
                for k in range(len(a)):
                    near = np.flatnonzero(component != own[k])
                    for mine, theirs in (rough, (sums, others)):
                        common = np.minimum(theirs[near], mine[k]).sum(1) * 1.0001
                        near = near[common >= threshold * (sums[k].sum() + totals[near] - common)]
                    if len(near):
                        yield pa.RecordBatch.from_arrays([a.take(pa.array(np.full(len(near), k))), b.take(pa.array(near))], ["a", "b"])

    # A hot bucket's blocks are dealt to several tasks.
    sizes = members.groupBy("band").agg(F.count("*").alias("rows"))
    many, few = split_hot_keys(blocks(members, "b"), blocks(leaders, "a"), "band", sizes, TASK_MEMBERS)
    pairs = many.join(few, ["band", "_piece"]).select("a", "b")
    # A pair of blocks takes two megabytes, so only a few go to Python at once.
    with settings(members.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        return settle(pairs.mapInArrow(compare, "a binary, b binary"), "possible-pairs")


def wordless(text: str) -> Column:
    """Whether a text is null or has nothing but ASCII white space."""
    return ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to.

    Returns ``id_col``, ``class_id`` (the smallest id in the class), ``links`` (confirmed links of the
    document's text to other texts), ``text_id`` (MD5 of the text) and ``class_text`` (``text_id`` of one text that
    stands for the class; null for a text without words), one row per row of ``docs``. Texts are linked when the
    Jaccard similarity of their shingles, weighted or not, is at least ``threshold``; classes are the connected
    groups, and equal texts with a word are always in one class. A text without words, or null, has
    its own id as class. Rows that repeat an id with other texts are each classed by their own text.

    A bucket is left when its texts are in one class, or when every two of them in different classes
    have been compared by profile or text, so no link that could join two classes is skipped.
    """
    docs = docs.select(id_col, text)
    weights = shingle_weights(docs, text)
    signed = settle(signatures(docs, id_col, text, weights), "signatures")
    distinct = signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = distinct.select("digest", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = settle(with_rank(banded.join(sizes, "band"), ["band"], [F.col("digest")]), "buckets")

    wanted = members.groupBy("digest").agg(F.sum("size").alias("partners"))
    named = wanted.join(distinct.select("digest", "id"), "digest").select(F.col("digest").alias("_digest"), F.col("id").alias("_id"))
    texts = docs.withColumn("digest", F.unhex(F.md5(text))).join(
        named, (F.col("digest") == F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("_id"))
    ).select("digest", F.col(text).alias("text"))
    texts = settle(texts.dropDuplicates(["digest"]), "texts")

    # First the text with the most partners in its buckets: near copies are closest to their original.
    central = members.join(wanted, "digest").groupBy("band").agg(F.max_by("digest", F.struct("partners", "digest")).alias("a"))
    met = central.join(members, "band").select("a", F.col("digest").alias("b"))
    edges, groups, done, ahead = None, None, 0, GROWTH
    # What the weighted similarity is at least when the one without weights is at the threshold.
    least = threshold / (threshold + (1 - threshold) / LEAST_WEIGHT)
    while True:
        pairs = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = similar_pairs(pairs, texts, weights, threshold)
        edges = settle(found if edges is None else edges.unionByName(found).distinct(), "links")
        groups = settle(connected_components(edges, "a", "b").select(F.col("node").alias("digest"), "component"), "groups")
        grouped = members.where(F.col("size") > done).join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
        mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        left = settle(grouped.join(mixed.select("band"), "band"), "open")
        if left.isEmpty():
            break
        profiled = settle(left.join(profiles(texts.join(left.select("digest").distinct(), "digest"), weights), "digest"), "profiles")
        leaders = profiled.where((F.col("_rank") >= done) & (F.col("_rank") < done + ahead))
        met = possible_pairs(leaders, profiled, least)
        done, ahead = done + ahead, ahead * GROWTH

    degree = edges.select(F.explode(F.array("a", "b")).alias("digest")).groupBy("digest").agg(F.count("*").alias("links"))
    by_text = distinct.select("digest", "id").join(groups, "digest", "left").join(degree, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )
    classes = by_text.groupBy("component").agg(F.min("id").alias("class_id"))
    by_text = by_text.join(classes, "component").select(
        "digest", "class_id", F.coalesce("links", F.lit(0)).alias("links"), F.col("component").alias("class_text")
    )
    classed = signed.select("digest", F.col("id").alias(id_col)).join(by_text, "digest").select(
        id_col, "class_id", "links", F.col("digest").alias("text_id"), "class_text"
    )
    return classed.unionByName(docs.where(wordless(text)).select(
        id_col, F.col(id_col).alias("class_id"), F.lit(0).cast("long").alias("links"), F.unhex(F.md5(text)).alias("text_id"),
        F.lit(None).cast("binary").alias("class_text"),
    ))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate class is kept, the one with the smallest id.

    Documents without an id come last. Unrelated texts with one id, or without any, all stay. A text
    without words stays once for each id.
    """
    first = near_duplicates(docs, id_col, text).where("class_text is not null").groupBy("class_text").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("_unnamed"), F.col(id_col).alias("_id"), F.col("text_id").alias("_text_id"))).alias("first")
    ).select("first.*")
    kept = docs.withColumn("_own", F.unhex(F.md5(text))).join(
        first, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_text_id")), "left_semi"
    )
    return kept.dropDuplicates([id_col, "_own"]).drop("_own").unionByName(docs.where(wordless(text)).dropDuplicates([id_col, text]))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder)).drop("text_id", "class_text")
