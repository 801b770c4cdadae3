"""Ranked lexical search: the documents that best match each query text, exactly.

Documents are indexed in blocks, which hold a posting list per query term: the documents with the
term and how often they use it. For each query and block the short lists are added up term by term
into one list of partial scores. From then on that sum is one more posting list, with its highest
partial score as its bound, beside the long lists of frequent terms. These are read document by
document: lists whose bounds together can't reach the query's k-th score so far start no
visit of a document, and are only looked up, by skipping, for documents that can still reach it.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its part of a document's score falls
with the document's length and grows less and less with each repeat. All but the logarithm is
integer arithmetic, so scores don't depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, settle, slices

RESULTS = 20
# Text that makes one block of documents.
BLOCK_BYTES = 8 << 20
BLOCK_DOCUMENTS = 16_384
# Posting lists that hold less than this share of a block's documents are added up first.
SHORT_SHARE = 1 / 16
# Documents that the long lists are read for at once.
VISITED_AT_ONCE = 1024
# Characters of queries that are answered in one pass over the documents.
QUERY_CHARACTERS = 20_000_000
# Stands for a null document id.
NO_ID = np.iinfo(np.int64).min

# ASCII letters become lower case, other ASCII signs but digits end a term; everything else stays.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the posting lists of the terms in ``vocabulary``.

    ``docs`` has ``id`` (long) and ``text``. A block has its documents' ``ids`` and numbers of terms
    (``sizes``), and in equal order the ``term``, ``doc`` (place in the block) and ``times`` of all
    postings, sorted by term and document; all packed as integers. ``matched`` and ``found`` say
    how many documents hold each term, ``filled`` and ``total`` how many have terms, and how many.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES, BLOCK_DOCUMENTS):
            sizes, keys = np.zeros(batch.num_rows, np.int64), []
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                own = terms(text.as_py() or b"")
                sizes[i] = len(own)
                codes = np.array([vocabulary.get(t, -1) for t in own], np.int64)
                keys.append(codes[codes >= 0] * batch.num_rows + i)
            places, times = np.unique(np.concatenate(keys), return_counts=True)
            term, doc = np.divmod(places, batch.num_rows)
            matched, found = np.unique(term, return_counts=True)
            packed = [batch["id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False), sizes, term.astype(np.int32), doc.astype(np.int32), times.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x.tobytes()], pa.binary()) for x in packed), pa.array([matched.tolist()], pa.list_(pa.int64())),
                 pa.array([found.tolist()], pa.list_(pa.int64())), pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])],
                ["ids", "sizes", "term", "doc", "times", "matched", "found", "filled", "total"])

    return docs.mapInArrow(invert, "ids binary, sizes binary, term binary, doc binary, times binary, matched array<long>, found array<long>, filled long, total long")


@dataclass
class Best:
    """The best documents that a query has met so far."""

    k: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def needed(self) -> int:
        """The least score that can still enter; an equal one can, by a smaller id."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


@dataclass
class Postings:
    """Documents in ascending order, what each gets per unit of weight, and the highest score among them."""

    docs: np.ndarray
    parts: np.ndarray
    weight: int
    bound: int


def search_block(ids: np.ndarray, lists: list[Postings], best: Best) -> None:
    """Let the documents of a block compete for ``best``; ``lists`` are the query's posting lists there."""
    short = [p for p in lists if len(p.docs) < SHORT_SHARE * len(ids)]
    lists = [p for p in lists if len(p.docs) >= SHORT_SHARE * len(ids)]
    if short:
        sums = np.zeros(len(ids), np.int64)
        for p in short:
            sums[p.docs] += p.parts * p.weight
        held = np.flatnonzero(sums)
        lists.append(Postings(held, sums[held], 1, int(sums.max())))
    lists.sort(key=lambda p: p.bound)
    # What the lists up to each one can add to a document together.
    reach = np.cumsum([p.bound for p in lists])
    if not lists or reach[-1] < best.needed:
        return
    for start in range(0, len(ids), VISITED_AT_ONCE):
        end = min(start + VISITED_AT_ONCE, len(ids))
        first = int(np.searchsorted(reach, best.needed))
        scores = np.zeros(end - start, np.int64)
        for p in lists[first:]:
            low, high = np.searchsorted(p.docs, (start, end))
            scores[p.docs[low:high] - start] += p.parts[low:high] * p.weight
        visited = np.flatnonzero(scores)
        scores = scores[visited]
        for i in range(first - 1, -1, -1):
            able = scores + reach[i] >= best.needed
            visited, scores = visited[able], scores[able]
            if not len(visited):
                break
            p = lists[i]
            at = np.minimum(np.searchsorted(p.docs, visited + start), len(p.docs) - 1)
            scores += np.where(p.docs[at] == visited + start, p.parts[at] * p.weight, 0)
        good = scores >= best.needed
        if good.any():
            best.add(ids[start:end][visited[good]], scores[good])


def search(blocks: DataFrame, queries: list[dict[int, int]], documents: int, total: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents per query: ``query`` (place in ``queries``), ``id`` and ``score``.

    A query gives the weight of each of its terms, repeats included. ``documents`` have terms,
    ``total`` in all.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in zip(*(batch[c] for c in ("ids", "sizes", "term", "doc", "times"))):
                ids, sizes, term, doc, times = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, (np.int64, np.int64, np.int32, np.int32, np.int32)))
                length = 75 + 25 * sizes * documents // total
                parts = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * length[doc])
                starts = np.flatnonzero(np.diff(term, prepend=-1))
                ends, highest = np.append(starts[1:], len(term)), np.maximum.reduceat(parts, starts) if len(starts) else parts
                lists = {t: (doc[a:b], parts[a:b], h) for t, a, b, h in zip(term[starts].tolist(), starts.tolist(), ends.tolist(), highest.tolist())}
                for query, own in zip(queries, best):
                    search_block(ids, [Postings(*lists[t][:2], w, w * lists[t][2]) for t, w in query.items() if t in lists], own)
        found = [(i, d, s) for i, own in enumerate(best) for d, s in zip(own.ids.tolist(), own.scores.tolist())]
        numbers, ids, scores = (pa.array(c, pa.int64()) for c in zip(*found)) if found else (pa.array([], pa.int64()),) * 3
        yield pa.RecordBatch.from_arrays([numbers, ids, scores], ["query", "id", "score"])

    return blocks.select("ids", "sizes", "term", "doc", "times").mapInArrow(find, "query long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, ties to the smaller id.

    ``docs`` and ``queries`` have ``id`` (long) and ``text``; other columns are ignored. Whole texts
    count, and a null text has no terms. Equal query rows are answered once; different texts under
    one id are separate queries, each ranked from 1. Document rows that share an id compete as
    separate documents; a null id sorts first. Without documents or queries the result is empty.
    Queries are answered in passes that hold at most about ``QUERY_CHARACTERS`` of their texts.
    Columns: ``query_id``, ``rank``, ``id``, ``score``.
    """
    spark = docs.sparkSession
    queries = queries.select("id", "text").where("text is not null").distinct()
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS
    results = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    for number in range(passes):
        own = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()
        counted = [Counter(terms(q["text"].encode())) for q in own]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
        blocks = settle(index(docs.select("id", "text"), vocabulary), "lexical-index")
        documents, total = blocks.agg(F.sum("filled"), F.sum("total")).first()
        if not total or not vocabulary:
            continue
        # One row per query term, whatever the number of documents.
        holding = blocks.select(F.explode(F.arrays_zip("matched", "found")).alias("x")).groupBy("x.matched").agg(F.sum("x.found").alias("n"))
        weights = {r["matched"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["n"] + 1))) for r in holding.collect()}
        coded = [{vocabulary[t]: n * weights[vocabulary[t]] for t, n in c.items() if vocabulary[t] in weights} for c in counted]
        found = search(blocks, coded, documents, total, k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        names = spark.createDataFrame([(i, q["id"]) for i, q in enumerate(own)], "query long, query_id long")
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        results = results.unionByName(ranked.select("query_id", "rank", F.nullif("id", F.lit(int(NO_ID))).alias("id"), "score"))
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their terms, to find items that leaked into the corpus."""
    docs = read(spark, folder).select(F.col("doc_id").cast("long").alias("id"), "text")
    items = read(spark, folder, "benchmark").select(F.col("item_id").cast("long").alias("id"), "text")
    return rank_documents(docs, items).select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
