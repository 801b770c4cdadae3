"""Ranked feeds: merge each followed author's short list of best posts instead of all their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import clean_edges
from quarry.operators.joins import split_hot_keys
from quarry.session import cut_lineage


def ranked_feeds(follows: DataFrame, posts: DataFrame, likes: DataFrame, k: int = 20, part_rows: int = 50_000) -> DataFrame:
    """The ``k`` most liked posts of followed authors that a user hasn't liked, for every user.

    ``follows`` has ``user`` and ``author``, ``posts`` has unique ``post`` ids with their
    ``author``, and ``likes`` has one row per like: ``user`` and ``post``. Repeated follows count
    once and self-follows are ignored; likes without a post are ignored, all other like rows count,
    repeats included. Ties go to the larger post id.

    No user needs more of an author's list than its first ``k`` posts and as many more as the user
    has liked of that author's, so each author's posts are ranked once, cut into stretches of
    ``k``, and a follow reads only the stretches it can need. Posts with very many likes and
    authors with very many followers are dealt to several tasks.
    Columns: ``user``, ``position``, ``post``, ``author``, ``likes``.
    """
    counts = likes.where("post is not null").groupBy("post").agg(F.count("*").alias("likes"))
    posts = cut_lineage(posts.select("post", "author").join(counts, "post", "left").select(
        "post", "author", F.coalesce("likes", F.lit(0)).alias("likes")))
    edges = cut_lineage(clean_edges(follows, "user", "author"))

    # What users have liked of the authors they follow.
    given = likes.select("user", "post").where("user is not null and post is not null")
    given, liked = split_hot_keys(given, posts.select("post", "author"), "post", posts.select("post", F.col("likes").alias("rows")), part_rows)
    seen = cut_lineage(given.join(liked, ["post", "_piece"]).select("user", "author", "post").distinct().join(
        edges, ["user", "author"], "left_semi"))
    extra = seen.groupBy("user", "author").agg(F.count("*").alias("extra"))
    deepest = k + (extra.agg(F.max("extra")).first()[0] or 0)

    place = F.row_number().over(Window.partitionBy("author").orderBy(F.desc("likes"), F.desc("post")))
    stretches = posts.withColumn("place", place).where(F.col("place") <= deepest).groupBy(
        "author", F.floor((F.col("place") - 1) / k).alias("stretch")).agg(F.collect_list(F.struct("post", "likes")).alias("posts"))
    edges = cut_lineage(edges.join(extra, ["user", "author"], "left").fillna(0, "extra"))
    followers = edges.groupBy("author").agg(F.count("*").alias("rows"))

    def candidates(edges: DataFrame) -> DataFrame:
        last = F.floor((F.col("extra") + k - 1) / k)
        wanted = edges.select("user", "author", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("stretch"))
        wanted, offered = split_hot_keys(wanted, stretches, "author", followers, part_rows)
        return wanted.join(offered, ["author", "stretch", "_piece"]).select("user", "author", F.inline("posts"))

    # Only follows with liked posts need the comparison with them.
    fresh = candidates(edges.where("extra = 0")).unionByName(
        candidates(edges.where("extra > 0")).join(seen, ["user", "author", "post"], "left_anti"))
    position = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("likes"), F.desc("post")))
    return fresh.withColumn("position", position).where(F.col("position") <= k).select("user", "position", "post", "author", "likes")
