"""Remove passages of lines that an earlier document, or an earlier place in the same one, already holds.

A passage is a run of lines. Every line starts a frame: the lines that begin within ``NOISE_WORDS``
words from it. Winnowing keeps the frame with the smallest hash among those that start within the
next ``SLACK_WORDS`` words, so a repeated run of at least the sum of both always shares a kept frame,
wherever it starts. Places that share a kept frame are joined by it, and each match is extended line by
line both ways for as long as any earlier place of the frame goes on alike; what matches is deleted at
the later place. An extension is a hash of the frame and the lines beside it, and only the first place
of each is looked up, so places are never compared in pairs. Only hashes and positions are shuffled
until the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, settle

NOISE_WORDS = 40
SLACK_WORDS = 10


def hashed_lines(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per line with a word: place (``doc``, ``text_hash``, ``n``), ``hash``, ``at`` (words before it) and ``words``.

    Blank lines are left out and white space around a line doesn't count. Rows with the same id and
    text are one document. ``doc`` holds the id in a struct, so that null ids join like others.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\r\x0b\x0c", "    ")))
    return (
        docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(lines).alias("line", "value"))
        .where("value <> ''")
        .select("doc", "text_hash", "line", F.xxhash64("value").alias("hash"), F.size(F.split("value", " +")).alias("words"))
    )


def repeated_lines(lines: DataFrame, noise_words: int = NOISE_WORDS, slack_words: int = SLACK_WORDS) -> DataFrame:
    """The places (``doc``, ``text_hash``, ``line``) that belong to later copies of a repeated run of lines."""
    place = ["doc", "text_hash"]
    in_order = Window.partitionBy(*place).orderBy("line")
    lines = lines.dropDuplicates([*place, "line"]).select(
        *place, "line", "hash", "words",
        (F.row_number().over(in_order)).alias("n"),
        (F.sum("words").over(in_order) - F.col("words")).alias("at"),
    )
    lines = settle(lines, "lines")

    # A run shares the frames kept at all its starts, so what is left of it beside them is short: fewer
    # than slack_words before the first, fewer than noise_words + slack_words after the last.
    by_start = Window.partitionBy(*place).orderBy("at")
    by_end = Window.partitionBy(*place).orderBy("end")
    frame = by_start.rangeBetween(0, noise_words - 1)
    hashes = lambda window: F.collect_list("hash").over(window)
    frames = (
        lines.withColumn("end", F.col("at") + F.col("words"))
        .withColumn("after", hashes(by_end.rangeBetween(1, noise_words + slack_words - 1)))
        .withColumn("before", F.reverse(hashes(by_start.rangeBetween(-slack_words + 1, -1))))
        .select(
            *place, "n", "at", "before", F.last("after").over(frame).alias("after"), F.last("n").over(frame).alias("last"),
            F.when(F.sum("words").over(frame) >= noise_words, F.xxhash64(hashes(frame))).alias("frame"),
        )
        .where("frame is not null")
    )
    best = F.min(F.struct("frame", "n", "last", "before", "after")).over(by_start.rangeBetween(0, slack_words - 1))
    picked = settle(frames.select(*place, best.alias("best")).select(*place, "best.*").dropDuplicates([*place, "n"]), "frames")
    several = picked.groupBy("frame").count().where("count > 1").select("frame")

    # The frame itself, then with one line more on one side, two lines more, and so on.
    longer = lambda side, sign: F.transform(
        F.sequence(F.lit(1), F.size(side)),
        lambda k: F.struct((k * sign).alias("reach"), F.xxhash64("frame", F.lit(sign), F.slice(side, F.lit(1), k)).alias("key")),
    )
    sides = [F.when(F.size(side) > 0, longer(side, sign)).otherwise(F.array().cast("array<struct<reach:int,key:bigint>>"))
             for side, sign in (("before", -1), ("after", 1))]
    alone = F.array(F.struct(F.lit(0).alias("reach"), F.col("frame").alias("key")))
    reaches = picked.join(several, "frame").select(*place, "n", "last", F.explode(F.concat(alone, *sides)).alias("r")).select(*place, "n", "last", "r.*")

    # The first place of each is found with partial aggregation; later places join to it.
    here = F.struct(*place, "n")
    first = reaches.groupBy("key").agg(F.min(here).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    runs = reaches.join(first, "key").where(here > F.col("first")).groupBy(*place, "n", "last").agg(
        F.min("reach").alias("left"), F.max("reach").alias("right")
    )
    gone = runs.select(*place, F.explode(F.sequence(
        F.col("n") + F.least("left", F.lit(0)), F.col("last") + F.greatest("right", F.lit(0))
    )).alias("n")).distinct()
    return lines.join(gone, [*place, "n"]).select(*place, "line")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text",
    noise_words: int = NOISE_WORDS, slack_words: int = SLACK_WORDS,
) -> DataFrame:
    """Delete from ``text`` the later copies of every repeated run of lines, and count them in ``removed_lines``.

    Every run of ``noise_words`` + ``slack_words`` words or more that an earlier place holds is deleted
    whole, whichever places hold parts of it; runs under ``noise_words`` words are never deleted. Places
    are ordered by id (null first), text hash and line, and the first one keeps its lines. The rest of a
    text is unchanged, line breaks between kept lines included. A null text stays null and a text that
    loses all its lines becomes empty. Rows with the same id and text are one document and get the same
    result. A column called ``removed_lines`` is replaced.
    """
    repeated = repeated_lines(hashed_lines(docs, id_col, text), noise_words, slack_words)
    gone = repeated.groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("line", F.lit(True)))).alias("gone"))
    kept = docs.drop("removed_lines")
    # The caller's columns travel in one struct, so that none can clash with those added here.
    rows = kept.select(F.struct(*kept.columns).alias("row"), F.struct(F.col(id_col).alias("id")).alias("doc"), F.xxhash64(text).alias("text_hash"))
    whole = F.col("row")[text]
    rest = F.array_join(F.filter(F.split(whole, "\n"), lambda line, i: F.element_at("gone", i).isNull()), "\n")
    columns = [F.col("row")[c].alias(c) for c in kept.columns if c != text]
    columns.insert(kept.columns.index(text), F.when(F.col("gone").isNull(), whole).otherwise(rest).alias(text))
    return rows.join(gone, ["doc", "text_hash"], "left").select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of passages that earlier documents hold."""
    return remove_repeated_lines(read(spark, folder))
