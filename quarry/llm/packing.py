"""Pack documents into fixed windows of tokens with minimum bin slack.

A document longer than the window is cut: its full windows stand alone and the rest joins the other
short pieces. Only the number of pieces of each length matters for filling windows, so the plan is
made on that small table (at most one row per length up to the window). For each window, a bitset
holds every total that some multiset of the remaining lengths can reach; the total closest to the
capacity is traced back to counts per length, and that filling is repeated for as many windows as
the remaining counts allow. Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import closest_total, numbered, read, with_rank
from quarry.llm.tokens import tokenizer_path, with_token_ids

WINDOW = 2048
END_ID = 1


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Counts per length whose total comes closest to ``capacity`` without passing it.

    The longest remaining length is always used, so that long pieces are placed while short ones
    can still fill the gaps.
    """
    first = max(counts)
    rest = counts | {first: counts[first] - 1}
    chosen = closest_total(rest, capacity - first)
    return chosen | {first: chosen.get(first, 0) + 1}


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, last rank + 1, copies per window, first window, offset) that place every piece.

    Each filling uses up at least one length, or all but fewer than one more window of it, so there
    are few fillings whatever the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, window = [], 0
    while left:
        chosen = fill_window(left, capacity)
        repeat = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * repeat, n, window, offset))
            used[length] += n * repeat
            left[length] -= n * repeat
            if not left[length]:
                del left[length]
            offset += n * length
        window += repeat
    return rows


def cut(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per piece: the columns of ``tokens`` with ``ids`` cut to the piece, ``start``, ``length``, ``doc_tokens``.

    ``tokens`` holds ``ids`` as ``with_token_ids`` makes them. Every token is in one piece; documents
    without tokens have none.
    """
    others = [c for c in tokens.columns if c not in ("ids", "start", "length", "doc_tokens")]
    size = (F.octet_length("ids") / 4).cast("long")
    return (
        tokens.select(*others, "ids", size.alias("doc_tokens"))
        .where("doc_tokens > 0")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))).alias("start"))
        .select(
            *others, "start", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
            F.expr(f"substring(ids, cast(start * 4 + 1 as int), {window * 4})").alias("ids"), "doc_tokens",
        )
    )


def pack(pieces: DataFrame, id_col: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Place pieces, as ``cut`` makes them, in windows of ``window`` tokens.

    Adds ``sequence_id`` and ``offset`` (tokens before the piece in its window, without gaps);
    columns of these names are replaced. Only ``length`` matters for the place, and only numbers of
    pieces are ranked; their other columns join the places at the end. Every piece gets one place. Rows that
    repeat an id are packed like any others; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    columns = pieces.drop("sequence_id", "offset").columns
    pieces = numbered(pieces.select(columns), "pieces", in_groups=True)
    row = F.col("row")
    keys = pieces.select("at", row[id_col].alias("id"), row["start"].alias("start"), row["length"].alias("length"))

    # At most `window` rows come to the driver, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in keys.groupBy("length").count().collect()}
    plan = plan_windows(counts, window)
    rows: dict[int, list] = {}
    for length, *place in plan:
        rows.setdefault(length, []).append(tuple(place))
    places = spark.createDataFrame(
        list(rows.items()),
        "length long, _places array<struct<first: long, last: long, copies: long, window: long, offset: long>>",
    )

    ranked = (
        with_rank(keys, ["length"], [F.col("id"), F.col("start")])
        .join(F.broadcast(places), "length")
        .withColumn("_place", F.expr("filter(_places, p -> _rank >= p.first and _rank < p.last)[0]"))
    )
    nth = F.col("_rank") - F.col("_place.first")
    placed = ranked.select(
        "at", (F.col("_place.window") + F.floor(nth / F.col("_place.copies"))).alias("sequence_id"),
        (F.col("_place.offset") + nth % F.col("_place.copies") * F.col("length")).alias("offset"),
    )
    return pieces.join(placed, "at").select(*(row[c].alias(c) for c in columns), "sequence_id", "offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per window: ``sequence_id``, its token ``ids`` in order and its ``length``, ready for training."""
    joined = F.expr("aggregate(array_sort(collect_list(struct(offset, ids))), cast('' as binary), (a, p) -> concat(a, p.ids))")
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in windows of 2048 tokens, with a checksum of its ids."""
    docs = read(spark, folder).select("doc_id", "text")
    pieces = cut(with_token_ids(docs, tokenizer_path("word_bpe_49k.json"), end_id=END_ID))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
