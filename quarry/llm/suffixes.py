"""Remove long byte strings that an earlier document already holds, with suffix arrays over shards.

Every 50-byte string has an anchor: the 24-byte string in it with the smallest hash. Equal strings
have equal anchors, so all places of a string meet in the shard of their anchor. Most occur with
other neighbours or not at all, so texts first send packed hashes of each anchor with 13 bytes beside it,
and get back those that occur again. Neighbouring strings with one anchor travel as one context. Equal contexts are collapsed first; where an anchor has
different contexts, those that agree far enough around the anchor to share a string are kept; the
shard sorts their suffixes, and a run of suffixes with a common prefix of 50 bytes shows the documents
that share a string. An anchor with very many contexts is sorted in several parts, whose distinct
strings are then merged.

Texts lie in chunks. Every step that reads them takes the chunks as they were written, and only hashes,
places and the contexts to sort are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import discard, read, settle, settle_by, slices
from quarry.llm.near_duplicates import hash_powers, spread_bits

LENGTH = 50
ANCHOR = 24
# A shared string has 26 more bytes than its anchor. However they lie around it, at least one of these
# (left, right) stretches is part of the string.
AROUND = [(18, 0), (9, 9), (0, 18)]
# At least half of those 26 bytes lie on one side of the anchor.
BESIDE = (LENGTH - ANCHOR) // 2
# Distinct contexts that one shard sorts, on average. An anchor with more of them is dealt to several parts.
SHARD_CONTEXTS = 4_000
# Shards that one task sorts, on average.
TASK_SHARDS = 8
# Bytes of text whose anchors are sent together, and bytes of text for each range of anchor hashes that one task compares.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
# Bytes of text that one task reads, in chunks.
BUCKET_BYTES = 16 << 20


def suffix_array(s: np.ndarray, symbols: int) -> np.ndarray:
    """Positions of the suffixes of ``s`` in order, by induced sorting. The last symbol is 0 and occurs once.

    A suffix is small if it sorts before its right neighbour. The leftmost small ones, each after a
    large one, are sorted by their substrings, recursively where substrings are equal; one pass to the
    right then places all large suffixes and one pass to the left all small ones.
    """
    n = len(s)
    if n == 1:
        return np.zeros(1, np.int64)
    differs = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    decides = differs[np.searchsorted(differs, np.arange(n))]
    small = np.append(s, symbols)[decides + 1] > s[decides]
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    induce = induce_buckets if symbols * 64 < n else induce_each

    by_substring = induce(s, small, leftmost, symbols)
    by_substring = by_substring[small[by_substring] & (by_substring > 0)]
    by_substring = by_substring[~small[by_substring - 1]]
    sizes = np.zeros(n, np.int64)
    sizes[leftmost] = np.diff(np.append(leftmost, n - 1)) + 1
    a, b = by_substring[:-1], by_substring[1:]
    equal = sizes[a] == sizes[b]
    open_, k = np.flatnonzero(equal), 0
    while len(open_):
        same = s[a[open_] + k] == s[b[open_] + k]
        equal[open_[~same]] = False
        k += 1
        open_ = open_[same & (sizes[a[open_]] > k)]
    if equal.any():
        names = np.zeros(n, np.int64)
        names[b] = np.cumsum(~equal)
        by_substring = leftmost[suffix_array(names[leftmost], int(names.max()) + 1)]
    return induce(s, small, by_substring, symbols)


def induce_buckets(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Place all suffixes from the leftmost small ones in ``seeds``, a whole bucket of a first symbol at a time."""
    sizes = np.bincount(s, minlength=symbols)
    last = np.cumsum(sizes)
    first = last - sizes
    order = np.full(len(s), -1)

    def dealt(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes by first symbol, otherwise in their order; their symbols, their ranks in it, and the number of each symbol."""
        by_symbol = np.argsort(s[found], kind="stable")
        symbol = s[found][by_symbol]
        number = np.bincount(symbol, minlength=symbols)
        return found[by_symbol], symbol, np.arange(len(found)) - (np.cumsum(number) - number)[symbol], number

    placed, symbol, rank, seeded = dealt(seeds)
    order[(last - seeded)[symbol] + rank] = placed

    head = first.copy()

    def place_large(after: np.ndarray) -> None:
        found = after[after > 0] - 1
        placed, symbol, rank, number = dealt(found[~small[found]])
        order[head[symbol] + rank] = placed
        head[:] += number

    for c in np.flatnonzero(sizes):
        done = first[c]
        while done < head[c]:
            done, at = head[c], done
            place_large(order[at:done])
        place_large(order[last[c] - seeded[c] : last[c]])

    tail = last.copy()

    def place_small(after: np.ndarray) -> None:
        found = after[after > 0] - 1
        placed, symbol, rank, number = dealt(found[small[found]])
        order[tail[symbol] - 1 - rank] = placed
        tail[:] -= number

    for c in np.flatnonzero(sizes)[::-1]:
        done = last[c]
        while done > tail[c]:
            done, at = tail[c], done
            place_small(order[done:at][::-1])
        place_small(order[first[c] : head[c]][::-1])
    return order


def induce_each(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """The same as ``induce_buckets``, one suffix at a time: faster where most buckets hold a few suffixes."""
    sizes = np.bincount(s, minlength=symbols)
    ends = np.cumsum(sizes)
    head, tail, again = (ends - sizes).tolist(), ends.tolist(), ends.tolist()
    s, small, order = s.tolist(), small.tolist(), [-1] * len(s)
    for i in reversed(seeds.tolist()):
        tail[s[i]] -= 1
        order[tail[s[i]]] = i
    for at in range(len(s)):
        i = order[at] - 1
        if i >= 0 and not small[i]:
            order[head[s[i]]] = i
            head[s[i]] += 1
    for at in range(len(s) - 1, -1, -1):
        i = order[at] - 1
        if i >= 0 and small[i]:
            again[s[i]] -= 1
            order[again[s[i]]] = i
    return np.array(order)


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many symbols its suffix shares with the one before it in ``order``.

    In text order the value is one less than at the position before, wherever the symbols before both
    suffixes are equal. Only the other positions are compared symbol by symbol.
    """
    at = np.arange(len(s))
    before = np.full(len(s), -1)
    before[order[1:]] = order[:-1]
    own = (at == 0) | (before <= 0) | (s[at - 1] != s[np.maximum(before, 1) - 1])
    found = np.zeros(len(s), np.int64)
    open_, k = np.flatnonzero(own & (before >= 0)), 0
    while len(open_):
        open_ = open_[s[open_ + k] == s[before[open_] + k]]
        k += 1
        found[open_] = k
    compared = np.maximum.accumulate(np.where(own, at, 0))
    return found[compared] - (at - compared)


def equal_strings(contexts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes in order: number of the context, start in it, and a number that equal strings share."""
    sizes = np.array([len(c) + 1 for c in contexts])
    ends = np.cumsum(sizes)
    s = np.frombuffer(b"\0".join(contexts) + b"\0\0", np.uint8).astype(np.int64) + 2
    s[ends - 1], s[-1] = 1, 0
    order = suffix_array(s, 258)
    run = np.cumsum(common_prefixes(s, order)[order] < length)
    owner = np.repeat(np.arange(len(contexts)), sizes)
    inside = (order < len(owner)) & (order + length < np.append(ends[owner], 0)[order])
    start, run = order[inside], run[inside]
    return owner[start], start - (ends - sizes)[owner[start]], run


def earlier_strings(contexts: list[bytes], docs: list, length: int = LENGTH) -> list[np.ndarray]:
    """For each context, the starts of its strings of ``length`` bytes that a context of a smaller document holds."""
    owner, start, run = equal_strings(contexts, length)
    doc = np.unique(np.array(docs), return_inverse=True)[1][owner]
    least = np.full(run.max(initial=0) + 1, len(contexts))
    np.minimum.at(least, run, doc)
    gone = np.flatnonzero(doc > least[run])
    gone = gone[np.lexsort((start[gone], owner[gone]))]
    return np.split(start[gone], np.searchsorted(owner[gone], np.arange(1, len(contexts))))


def in_parts(contexts: DataFrame, most: int) -> DataFrame:
    """The contexts of anchors that have more than ``most``, with a ``part`` of about ``most`` contexts at the largest."""
    large = contexts.groupBy("anchor").count().where(F.col("count") > most)
    parts = large.select("anchor", F.ceil(F.col("count") / most).alias("parts"))
    return contexts.join(parts, "anchor").withColumn("part", F.pmod("context", "parts")).drop("parts")


def merged_strings(parts: DataFrame) -> DataFrame:
    """``anchor``, ``context`` and ``strings``, the starts of ``earlier_strings`` as bits, for anchors whose contexts are in parts.

    Each part gives its distinct strings with their smallest document; the smallest over all parts decides.
    """
    doc = T.ArrayType(parts.schema["doc"].dataType)
    schema = T.StructType([T.StructField("string", T.BinaryType()), T.StructField("least", doc.elementType), T.StructField("anchor", T.LongType())])
    schema = schema.add("context", T.ArrayType(T.LongType())).add("doc", doc).add("start", T.ArrayType(T.LongType()))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["bytes"].map(bytes).tolist()
        owner, start, run = equal_strings(texts)
        first = np.flatnonzero(np.diff(run, prepend=-1))
        contexts, docs = (np.split(rows[c].to_numpy()[owner], first[1:]) for c in ("context", "doc"))
        return pd.DataFrame({
            "string": [texts[i][at : at + LENGTH] for i, at in zip(owner[first], start[first])], "least": [d.min() for d in docs],
            "anchor": rows["anchor"].iloc[0], "context": contexts, "doc": docs, "start": np.split(start, first[1:]),
        })

    strings = settle(parts.groupBy("anchor", "part").applyInPandas(sort, schema), "strings")
    least = strings.groupBy("string").agg(F.min("least").alias("low"))
    places = strings.join(least, "string").select("anchor", "low", F.explode(F.arrays_zip("context", "doc", "start")).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at.start as int))")
    return places.where("at.doc > low").groupBy("anchor", F.col("at.context").alias("context")).agg(F.bit_or(bit).alias("strings"))


def anchored(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The contexts of texts: text number, anchor hash, first string, number of strings, bytes before the anchor and hash of the bytes.

    Two more arrays hold the hash of the anchor with the ``BESIDE`` bytes left of it and right of it, or 0
    where these bytes are not in the context.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6 + (np.zeros(0, np.uint64),) * 2
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    up, down = hash_powers(1 << max(22, int(len(data) + 1).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)])])
    at = np.arange(len(data) - ANCHOR + 1, dtype=np.uint64)
    grams = spread_bits((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(at)])
    least, width, span = grams & np.uint64(0xFFFFFFFF00000000) | at, 1, length - ANCHOR + 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    strings = len(data) - length + 1
    least = np.minimum(least[:strings], least[span - width : span - width + strings]) & np.uint64(0xFFFFFFFF)
    # Strings that cross from one text into the next don't count.
    within = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), within)
    start = np.arange(len(text)) + (begin - np.cumsum(within) + within)[text]
    least = least[start]
    new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(start) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(start)))
    first = start[new]
    end = first + count + length - 1
    anchor = least[new].astype(np.int64)

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        inside = (a >= first) & (b <= end)
        a, b = np.where(inside, a, first), np.where(inside, b, first)
        return np.where(inside, spread_bits((total[b] - total[a]) * down[a]), np.uint64(0))

    beside = hashed(anchor - BESIDE, anchor + ANCHOR), hashed(anchor, anchor + ANCHOR + BESIDE)
    return text[new], grams[anchor].view(np.int64), first - begin[text[new]], count, anchor - first, hashed(first, end).view(np.int64), *beside


def in_chunks(docs: DataFrame) -> DataFrame:
    """Add ``chunk``, a number that neighbouring rows with about ``CHUNK_BYTES`` of text share, and ``nth``, the row's place in it from 0."""
    schema = T.StructType([*docs.schema.fields, T.StructField("chunk", T.LongType()), T.StructField("nth", T.LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, nth, held = TaskContext.get().partitionId() << 33, 0, 0
        for batch in slices(batches, "bytes", 1 << 20):
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, chunk)), pa.array(np.arange(nth, nth + n))], schema.names)
            nth, held = nth + n, held + batch["bytes"].nbytes
            if held >= CHUNK_BYTES:
                chunk, nth, held = chunk + 1, 0, 0

    return docs.mapInArrow(deal, schema)


def repeated_places(chunks: DataFrame, size: int) -> DataFrame:
    """The contexts whose anchor occurs again with equal bytes beside it: ``doc``, ``chunk``, ``nth``, ``anchor``, ``first``, ``count``, ``before``, ``context``.

    ``size`` is the number of bytes of all texts. Each chunk sends 32 bits of every such hash to the task of its range, which returns those it got
    twice. About one in a thousand comes back for other bytes with the same hash; later steps drop it.
    """
    ranges = 1 + size // RANGE_BYTES
    sent = T.StructType().add("range", "long").add("chunk", "long").add("hashes", "binary")
    places = T.StructType([chunks.schema[c] for c in ("doc", "chunk", "nth")])
    for name in ("anchor", "first", "count", "before", "context"):
        places = places.add(name, "long")

    def keys(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(ranges) << np.uint64(32) | hashes >> np.uint64(32)

    def beside(texts: list[bytes]) -> np.ndarray:
        hashes = np.concatenate(anchored(texts)[-2:])
        return keys(hashes[hashes > 0])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in slices(batches, "bytes", 1 << 17):
            chunk = batch["chunk"].to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)]):
                yield int(chunk[a]), batch.slice(a, b - a)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in groupby(pieces(batches), key=lambda piece: piece[0]):
            found = np.sort(np.concatenate([beside(part["bytes"].to_pylist()) for _, part in parts]))
            # Two copies tell as much as more of them, so very frequent bytes stay small.
            found = found[np.append([True, True], found[2:] != found[:-2])[: len(found)]]
            at = np.flatnonzero(np.diff(found >> np.uint64(32), prepend=np.uint64(1 << 32)))
            hashes = [h.astype(np.uint32).tobytes() for h in np.split(found, at[1:])] if len(at) else []
            yield pa.RecordBatch.from_arrays([
                pa.array((found[at] >> np.uint64(32)).astype(np.int64)), pa.array(np.full(len(at), chunk)), pa.array(hashes, pa.binary())
            ], sent.names)

    def meet(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint32) for h in rows["hashes"].to_pylist()]
        every = np.sort(np.concatenate(hashes))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        return rows.set_column(2, "hashes", pa.array([np.unique(h[among(h, again)]).tobytes() for h in hashes], pa.binary()))

    def pick(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = [
            np.frombuffer(h, np.uint32) | np.uint64(r) << np.uint64(32)
            for r, h in zip(found["range"].to_pylist(), found["hashes"].to_pylist())
        ]
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *known]))
        picked = []
        for batch in slices(texts.to_batches(), "bytes", 1 << 17):
            row, *columns, left, right = anchored(batch["bytes"].to_pylist())
            held = (left > 0) & among(keys(left), known) | (right > 0) & among(keys(right), known)
            taken = batch.select(["doc", "chunk", "nth"]).take(pa.array(row[held]))
            picked.append(pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(c[held]) for c in columns)], places.names))
        return pa.Table.from_batches(picked)

    again = chunks.select("chunk", "bytes").mapInArrow(send, sent).groupBy("range").applyInArrow(meet, sent).where("length(hashes) > 0")
    return chunks.groupBy("chunk").cogroup(again.groupBy("chunk")).applyInArrow(pick, places)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def can_share(contexts: DataFrame) -> DataFrame:
    """The contexts that agree with another document's in one of the stretches ``AROUND`` their anchor."""
    stretches = F.array(*(
        F.when(
            (F.col("before") >= left) & (F.col("before") + ANCHOR + right <= F.length("bytes")),
            F.xxhash64(F.lit(left), "anchor", F.col("bytes").substr(F.col("before") - left + 1, F.lit(left + ANCHOR + right))),
        )
        for left, right in AROUND
    ))
    keyed = contexts.select("anchor", "context", "doc", F.explode(F.array_compact(stretches)).alias("stretch"))
    met = keyed.groupBy("anchor", "stretch").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low <> high")
    found = keyed.join(met, ["anchor", "stretch"]).select("anchor", "context").distinct()
    return contexts.join(found, ["anchor", "context"])


def cut_contexts(chunks: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add ``bytes`` to contexts, cut from the texts where they lie: ``anchor``, ``context``, ``doc``, ``before``, ``bytes``."""
    names = ["anchor", "context", "doc", "before"]
    schema = T.StructType([contexts.schema[c] for c in names]).add("bytes", "binary")

    def cut(texts: pa.Table, rows: pa.Table) -> pa.Table:
        by_nth = dict(zip(texts["nth"].to_pylist(), texts["bytes"].to_pylist())) if rows.num_rows else {}
        places = zip(*(rows[c].to_pylist() for c in ("nth", "first", "count")))
        return rows.select(names).append_column("bytes", pa.array([by_nth[n][a : a + k + LENGTH - 1] for n, a, k in places], pa.binary()))

    return chunks.select("chunk", "nth", "bytes").groupBy("chunk").cogroup(contexts.groupBy("chunk")).applyInArrow(cut, schema)


def without_strings(chunks: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """Cut strings of ``LENGTH`` bytes from the texts: where bit k of ``strings`` is set, the one that starts k bytes after ``first``."""
    out = T.StructType([T.StructField(id_col, chunks.schema["doc"].dataType)]).add("n_bytes", "long").add("n_removed", "long")
    out = out.add("n_spans", "long").add("kept", "binary")

    def remove(texts: pa.Table, strings: pa.Table) -> pa.Table:
        sizes = pc.binary_length(texts["bytes"]).to_numpy().astype(np.int64)
        end = np.cumsum(sizes)
        begin = end - sizes
        data = np.frombuffer(b"".join(texts["bytes"].to_pylist()), np.uint8)
        by_nth = np.zeros(len(sizes), np.int64)
        by_nth[texts["nth"].to_numpy()] = begin
        first, bits = by_nth[strings["nth"].to_numpy()] + strings["first"].to_numpy(), strings["strings"].to_numpy()
        change = np.zeros(len(data) + LENGTH, np.int8)
        for k in range(LENGTH - ANCHOR + 1):
            change[first[bits >> k & 1 > 0] + k] = 1
        change[LENGTH:] -= change[:-LENGTH].copy()
        # At most LENGTH strings cover one byte, so small numbers do.
        removed = np.cumsum(change, dtype=np.int8)[: len(data)] > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        opens[begin[sizes > 0]] = removed[begin[sizes > 0]]

        def inside(found: np.ndarray) -> np.ndarray:
            at = np.flatnonzero(found)
            return np.searchsorted(at, end) - np.searchsorted(at, begin)

        cut = inside(removed)
        ends = np.concatenate([[0], np.cumsum(sizes - cut)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[~removed].tobytes())])
        return pa.Table.from_arrays([texts["doc"], pa.array(sizes), pa.array(cut), pa.array(inside(opens)), kept], out.names)

    return chunks.groupBy("chunk").cogroup(gone.groupBy("chunk")).applyInArrow(remove, out)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from each text, as UTF-8 bytes, what lies in a 50-byte string that starts in a document with a smaller id.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the other
    bytes in order). Strings are judged on the input. A null text counts as empty. Rows that repeat an
    id are cut by what smaller ids hold, each by its own text.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("bytes"))
    size = docs.agg(F.sum(F.octet_length("bytes").cast("long"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    docs = settle_by(in_chunks(docs), "chunks", ["chunk", "nth"], buckets)
    used: list[str] = []
    passing: list[str] = []
    places = settle(repeated_places(docs, size).where("doc is not null"), "places", used)
    contexts = places.groupBy("anchor", "context").agg(
        F.min(F.struct("doc", "chunk", "nth", "first", "count", "before")).alias("at"), F.max("doc").alias("high"))
    contexts = settle(contexts.select("anchor", "context", "high", "at.*"), "all-contexts", passing)
    shared = contexts.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("high").alias("high"), (F.count("*") > 1).alias("several"))
    contexts = settle(contexts.drop("high").join(shared.where("low <> high").select("anchor", "several"), "anchor"), "contexts", used)
    discard(docs.sparkSession, passing)

    # Only anchors with different contexts need sorting; each context comes once, from its first document.
    several = cut_contexts(docs, contexts.where("several")).withColumn("before", F.col("before").cast("int"))
    sortable = settle(can_share(settle(several, "several-contexts", passing)).drop("before"), "sortable-contexts", used)
    discard(docs.sparkSession, passing)
    shards = 1 + sortable.count() // SHARD_CONTEXTS
    parts = settle(in_parts(sortable, SHARD_CONTEXTS), "parts", used)
    shard = sortable.join(parts.select("anchor").distinct(), "anchor", "left_anti").withColumn("shard", F.pmod("anchor", F.lit(shards)))
    # Sorting takes long for few bytes, so the number of tasks follows the contexts.
    shard = shard.repartition(1 + shards // TASK_SHARDS, "shard")

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        starts = earlier_strings(rows["bytes"].map(bytes).tolist(), rows["doc"].tolist())
        return rows[["anchor", "context"]].assign(strings=[int((1 << x).sum()) for x in starts])

    sorted_out = shard.groupBy("shard").applyInPandas(sort, "anchor long, context long, strings long").unionByName(merged_strings(parts))
    first_doc = contexts.select("anchor", "context", F.col("doc").alias("from_doc"), "count").join(sorted_out, ["anchor", "context"], "left")
    # A later document's context is removed whole; the first one's, where a yet earlier document holds a string of it.
    whole = F.expr("shiftleft(1L, cast(count as int)) - 1")
    gone = places.drop("count", "before").join(first_doc, ["anchor", "context"]).select(
        "chunk", "nth", "first", F.when(F.col("doc") > F.col("from_doc"), whole).otherwise(F.col("strings")).alias("strings")
    ).where("strings <> 0")
    gone = settle_by(gone.repartition(buckets, "chunk"), "strings", ["chunk", "nth"], buckets)
    discard(docs.sparkSession, used)
    return without_strings(docs, gone, id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already hold, with a digest of the bytes that stay."""
    found = remove_repeats(read(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
