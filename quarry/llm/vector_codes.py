"""Compress vectors to short codes: one byte per part of the vector, naming the nearest entry of that part's codebook.

Many vectors share parts, and different parts share their first components. Parts are therefore
sorted, repeats are counted once, and the distinct ones are read as a trie: the squared distances
to all entries, summed over a prefix of components, are computed once for everything below it. The
trie is walked depth first, a bounded run of neighbouring nodes at a time, so only the distances
along the way down are held. At the leaves stand the nearest entry and the weighted sums for the
next codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read, settle

PARTS, ENTRIES, ROUNDS, STEPS = 8, 16, 6, 4096
# Components this large take no part: their squared distances could pass 64 bits.
LARGEST = 1 << 16
# Trie nodes whose distances are computed at once.
RUN_NODES = 4096
# Labels whose sums are broadcast at most.
BROADCAST_LABELS = 100_000


def leaf_distances(parts: np.ndarray, book: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Squared distances from sorted, distinct ``parts`` to the entries of ``book``: runs of (first row, distances)."""
    changed = np.ones(parts.shape, bool)
    changed[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    # The nodes of each depth, given by the first row below them; the root is depth 0.
    nodes = [np.zeros(1, np.int64), *(np.flatnonzero(c) for c in changed.T)]

    def walk(depth: int, low: int, high: int, sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if depth == parts.shape[1]:
            yield low, sums
            return
        own, below = nodes[depth], nodes[depth + 1]
        end = len(below) if high == len(own) else np.searchsorted(below, own[high])
        for at in range(int(np.searchsorted(below, own[low])), int(end), RUN_NODES):
            rows = below[at : min(at + RUN_NODES, int(end))]
            parent = np.searchsorted(own, rows, "right") - 1 - low
            yield from walk(depth + 1, at, at + len(rows), sums[parent] + (parts[rows, depth, None] - book[:, depth]) ** 2)

    if len(parts):
        yield from walk(0, 0, 1, np.zeros((1, len(book)), np.int64))


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each of the sorted, distinct ``parts``, ties to the lower index, and its squared distance."""
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at, sums in leaf_distances(parts, book):
        codes[at : at + len(sums)] = sums.argmin(axis=1)
        errors[at : at + len(sums)] = sums.min(axis=1)
    return codes, errors


def whole_numbers(vectors: pa.ListArray, steps: int) -> np.ndarray:
    """One row per vector: each component in steps of 1/``steps``, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * steps).astype(np.int64).reshape(len(vectors), -1)


def distinct_parts(vectors: DataFrame, parts: int, steps: int) -> DataFrame:
    """Per batch of vectors and part position: the sorted distinct parts and how often each occurs."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [np.unique(p, axis=0, return_counts=True) for p in np.split(whole_numbers(batch["vector"], steps), parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([p.astype("<i4").tobytes() for p, _ in rows], pa.binary()),
                     pa.array([n.astype("<i8").tobytes() for _, n in rows], pa.binary())], ["part", "distinct", "counts"])

    return vectors.select("vector").mapInArrow(collect, "part int, distinct binary, counts binary")


def improved(books: np.ndarray, table: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    _, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per entry: the sums of the components, then the number of parts.
        sums = np.zeros((len(books), entries, width + 1), np.int64)
        for batch in batches:
            for part, distinct, counts in zip(*(c.to_pylist() for c in batch.columns)):
                distinct, counts = np.frombuffer(distinct, "<i4").reshape(-1, width).astype(np.int64), np.frombuffer(counts, "<i8")
                codes, _ = nearest(distinct, books[part])
                np.add.at(sums[part], codes, np.column_stack([distinct, np.ones_like(counts)]) * counts[:, None])
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "sum"])

    # As many rows as the codebooks have components, whatever the number of vectors.
    found = table.mapInArrow(add, "at long, sum long").groupBy("at").agg(F.sum("sum").alias("sum")).collect()
    sums = np.zeros(len(books) * entries * (width + 1), np.int64)
    for row in found:
        sums[row["at"]] = row["sum"]
    sums = sums.reshape(len(books), entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), books)


def usable(vector: str) -> Column:
    """Whether a vector is present and all its components are numbers of a size that the distances allow."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce((F.size(vector) > 0) & known, F.lit(False))


def compress(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    Vectors are cut into ``parts`` equal parts; all must have one length, a multiple of ``parts``.
    The codebooks start as the parts of the vectors with the ``entries`` smallest ids (nulls last,
    equal ids by their vectors) and are improved ``rounds`` times over all vectors. Vectors that are
    null, empty or hold a null, a non-finite or a very large component (2**16 or more) are left out.

    The result keeps the other columns of ``vectors`` and adds ``code`` (one byte per part) and
    ``error`` (squared distance to what the code stands for, in squares of 1/``steps``); columns of
    these names are replaced. Repeated rows are coded alike; without vectors the result is empty.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    kept = vectors.where(usable(vector_col))
    first = kept.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    result = kept.select(*others, vector_col)
    schema = ", ".join(f"`{c}` {result.schema[c].dataType.simpleString()}" for c in others) + ", code binary, error long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(whole_numbers(first["vector"].combine_chunks(), steps), parts, axis=1))
    table = settle(distinct_parts(kept.select(F.col(vector_col).alias("vector")), parts, steps), "vector-parts")
    for _ in range(rounds):
        books = improved(books, table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for i, own in enumerate(np.split(whole_numbers(batch[vector_col], steps), parts, axis=1)):
                distinct, places = np.unique(own, axis=0, return_inverse=True)
                code, error = nearest(distinct, books[i])
                codes[:, i] = code[places.ravel()]
                errors += error[places.ravel()]
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), packed, pa.array(errors)], [*others, "code", "error"])

    return result.mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a checksum of the codebooks."""
    rows = read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    coded, books = compress(rows, "vec_id", "embedding")
    coded = settle(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = settle(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
