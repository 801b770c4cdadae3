"""Joins whose keys are very unevenly filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that are split at most, which bounds the broadcast list of them.
MOST_HOT_KEYS = 100_000


def split_hot_keys(many: DataFrame, few: DataFrame, key: str, sizes: DataFrame, part_rows: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Add ``_piece`` to both sides so that a join on ``key`` and ``_piece`` deals a hot key to many tasks.

    ``sizes`` has one row per key: ``key`` and ``rows``, how many rows (or how much other work) the
    key stands for in ``many``. A key above ``part_rows`` is cut into pieces of about that size:
    each row of ``many`` goes to one piece, and the rows of ``few`` are copied to all of them. The
    limit rises with the total, so at most ``MOST_HOT_KEYS`` keys can be above it and their list
    can be broadcast whatever the size of the tables. Joining on both columns gives the same rows
    as joining on ``key`` alone.
    """
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    limit = max(part_rows, -(-total // MOST_HOT_KEYS))
    hot = F.broadcast(sizes.where(F.col("rows") > limit).select(key, F.ceil(F.col("rows") / limit).alias("_pieces")))
    pieces = F.coalesce("_pieces", F.lit(1))
    many = many.join(hot, key, "left").withColumn("_piece", F.pmod(F.xxhash64(*many.columns), pieces)).drop("_pieces")
    few = few.join(hot, key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).drop("_pieces")
    return many, few
