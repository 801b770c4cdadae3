"""Ranking operators: contest standings, personal bests, most frequent keys, rank histograms, top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import ColumnLike, col

Side = tuple[str, str]  # (contestant id column, time column)


def side_entries(matches: DataFrame, match_id: str, sides: tuple[Side, Side]) -> DataFrame:
    """Unpivot each two-sided match into one row per side in a single pass over the matches.

    Output columns: ``match_id``, ``contestant``, ``time``, ``other_time``.
    """
    (id1, t1), (id2, t2) = sides

    def side(i: str, own: str, other: str):
        return F.struct(
            F.col(match_id).alias("match_id"),
            F.col(i).alias("contestant"),
            F.col(own).alias("time"),
            F.col(other).alias("other_time"),
        )

    return matches.select(F.inline(F.array(side(id1, t1, t2), side(id2, t2, t1))))


def match_points(time: ColumnLike = "time", other: ColumnLike = "other_time",
                 points: tuple[int, int, int] = (3, 1, 0)) -> Column:
    """Points of one side: win for the strictly smaller time, draw for equal times, loss otherwise.

    A NULL time on either side gives both sides the loss value.
    """
    win, draw, loss = points
    t, o = col(time), col(other)
    return (F.when(t.isNull() | o.isNull(), F.lit(loss))
            .when(t < o, F.lit(win))
            .when(t == o, F.lit(draw))
            .otherwise(F.lit(loss)))


def league_table(matches: DataFrame, roster: DataFrame, sides: tuple[Side, Side], roster_key: str,
                 match_id: str = "match_id", points: tuple[int, int, int] = (3, 1, 0),
                 name: str = "num_points") -> DataFrame:
    """Total points per roster member over all matches on either side; 0 without matches.

    Points are summed per contestant before the roster join, so the join sees one row per
    contestant. Contestants missing from the roster are dropped.
    """
    entries = side_entries(matches, match_id, sides)
    totals = entries.groupBy("contestant").agg(F.sum(match_points(points=points)).alias("_pts"))
    joined = roster.join(totals, roster[roster_key] == totals["contestant"], "left")
    return joined.select(*[roster[c] for c in roster.columns],
                         F.coalesce(F.col("_pts"), F.lit(0)).cast("long").alias(name))


def personal_best(matches: DataFrame, match_id: str, sides: tuple[Side, Side]) -> DataFrame:
    """Each contestant's smallest time and the match it came from.

    Equal times go to the smaller match id and NULL times rank after every number. The choice is a
    ``min`` over a (time-is-null, time, match) struct, which aggregates partially on the map side
    instead of sorting every contestant's matches in one window.
    Output columns: ``contestant``, ``match_id``, ``time``.
    """
    entries = side_entries(matches, match_id, sides)
    best = entries.groupBy("contestant").agg(
        F.min(F.struct(F.col("time").isNull().alias("n"), F.col("time").alias("t"),
                       F.col("match_id").alias("m"))).alias("_b")
    )
    return best.select("contestant", F.col("_b.m").alias("match_id"), F.col("_b.t").alias("time"))


def head_to_head(matches: DataFrame, sides: tuple[Side, Side]) -> DataFrame:
    """Win/draw/loss record per unordered pair of contestants (``a`` the smaller id).

    Output: ``a``, ``b``, ``a_wins``, ``b_wins``, ``draws``, ``no_result``. A match of a contestant
    against itself is ignored.
    """
    (id1, t1), (id2, t2) = sides
    one_is_a = F.col(id1) < F.col(id2)
    m = matches.where(F.col(id1) != F.col(id2)).select(
        F.least(id1, id2).alias("a"),
        F.greatest(id1, id2).alias("b"),
        F.when(one_is_a, F.col(t1)).otherwise(F.col(t2)).alias("ta"),
        F.when(one_is_a, F.col(t2)).otherwise(F.col(t1)).alias("tb"),
    )
    return m.groupBy("a", "b").agg(
        F.count_if(F.col("ta") < F.col("tb")).alias("a_wins"),
        F.count_if(F.col("tb") < F.col("ta")).alias("b_wins"),
        F.count_if(F.col("ta") == F.col("tb")).alias("draws"),
        F.count_if(F.col("ta").isNull() | F.col("tb").isNull()).alias("no_result"),
    )


def most_frequent(df: DataFrame, key: str, counted: str | None = None) -> DataFrame:
    """Every non-NULL ``key`` whose row count (or non-NULL ``counted`` count) is the largest; ties kept.

    Counts are aggregated first; the largest count is a scalar subquery over the counts, so no
    window ever sees the raw rows in one partition. Output columns: ``key``, ``n``.
    """
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(measure.alias("n"))
    top = counts.select(F.max("n")).scalar()
    return counts.where(F.col("n") == top)


def dense_rank_histogram(df: DataFrame, value: str, partition: Sequence[str] = (), impute: bool = False,
                         rank_name: str = "ba_rank", count_name: str = "rank_count") -> DataFrame:
    """Dense-rank the distinct values of ``value`` (largest first, NULL first) and count rows per rank.

    With ``impute`` a NULL value is replaced by the mean of the non-NULL values of its partition
    first (it stays NULL when the partition has none). Rows are grouped by value before ranking,
    so the window sees one row per distinct value, not one per input row.
    """
    parts = list(partition)
    v = F.col(value).cast("double")
    if impute:
        means = df.groupBy(*parts).agg(F.avg(v).alias("_mean")) if parts else None
        if parts:
            df = df.join(means, parts, "left")
            v = F.coalesce(v, F.col("_mean"))
        else:
            v = F.coalesce(v, df.select(F.avg(F.col(value).cast("double"))).scalar())
    grouped = df.groupBy(*parts, v.alias("_v")).agg(F.count(F.lit(1)).alias(count_name))
    w = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(F.desc_nulls_first("_v"))
    return grouped.select(*parts, F.dense_rank().over(w).cast("long").alias(rank_name), count_name)


def top_n_per_group(df: DataFrame, group: str | Sequence[str], key: str | Sequence[str], n: int = 3,
                    method: str = "rank", count_name: str = "posts", rank_name: str = "_rank") -> DataFrame:
    """Rows per (group, key) counted, then the keys ranking ``n`` or better within each group.

    ``method`` is ``"rank"`` (ties share a rank and the next rank skips, so more than ``n`` keys can
    be kept) or ``"dense_rank"`` (the ``n`` largest distinct counts). Spark pushes the rank filter
    below the shuffle as a per-partition group limit.
    """
    groups = [group] if isinstance(group, str) else list(group)
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*groups).orderBy(F.desc(count_name))
    fn = {"rank": F.rank, "dense_rank": F.dense_rank}[method]
    return counts.withColumn(rank_name, fn().over(w)).where(F.col(rank_name) <= n)


def rank_by_size(df: DataFrame, key: str, counted: str, count_name: str = "users",
                 rank_name: str = "rank") -> DataFrame:
    """Distinct ``counted`` per non-NULL ``key``, numbered 1, 2, 3, ... by size desc, then key asc.

    The numbering window sees one row per key.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct(counted).alias(count_name))
    w = Window.partitionBy().orderBy(F.desc(count_name), F.asc(key))
    return sizes.withColumn(rank_name, F.row_number().over(w))


def largest_groups(df: DataFrame, key: str, counted: str, top: int) -> DataFrame:
    """The ``top`` non-NULL keys with the most distinct ``counted`` values, ties by key ascending.

    The result has at most ``top`` rows, so it is safe to broadcast.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct(counted).alias("_size"))
    return sizes.orderBy(F.desc("_size"), F.asc(key)).limit(top).select(key)

