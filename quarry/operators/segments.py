"""Segment operators: seasonal and monthly rates, deviation bands, shares, length counts, distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import ColumnLike, col, month_start, ratio3


def seasonal_rate(df: DataFrame, user: str, ts: ColumnLike, flag: Column,
                  months: Sequence[int] = (6, 7, 8)) -> DataFrame:
    """One row: distinct users, and the share of rows with ``flag`` inside and outside ``months``.

    A row with a NULL timestamp belongs to neither season; a NULL flag counts in the denominator
    only. A season without rows gives NULL. Columns: ``count``, ``season_rate``, ``other_rate``.
    """
    m = F.month(col(ts))
    inside = m.isin(list(months))
    outside = ~m.isin(list(months))
    return df.agg(
        F.countDistinct(user).alias("count"),
        ratio3(F.count_if(inside & flag), F.count_if(inside)).alias("season_rate"),
        ratio3(F.count_if(outside & flag), F.count_if(outside)).alias("other_rate"),
    )


def monthly_rate(df: DataFrame, ts: ColumnLike, flag: Column) -> DataFrame:
    """Per calendar month of a non-NULL ``ts``: rows, rows with ``flag``, and their three-place share."""
    rows = df.where(col(ts).isNotNull()).groupBy(month_start(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(flag).alias("abandoned")
    )
    return rows.withColumn("abandon_rate", ratio3("abandoned", "sessions"))


def stddev_bands(df: DataFrame, key: str, flag: Column, k: float = 1.0, include_zero: bool = False) -> DataFrame:
    """Band keys by their number of ``flag`` rows: above (``gt``), below (``lt``) or within k sample deviations.

    Per key the flagged rows are counted (keys without any are dropped unless ``include_zero``).
    Mean and sample deviation over the keys are scalar subqueries; a single key has no deviation
    and lands in ``middle``. Per label: keys, mean count and count range.
    Columns: ``distribution_loc``, ``abandon_n``, ``abandon_avg``, ``abandon_range``.
    """
    per = df.groupBy(key).agg(F.count_if(flag).alias("_n"))
    if not include_zero:
        per = per.where(F.col("_n") > 0)
    stats = per.select(F.avg("_n").alias("mu"), F.stddev_samp("_n").alias("sd"))
    mu = stats.select("mu").scalar()
    sd = stats.select("sd").scalar()
    n = F.col("_n")
    label = (F.when(n > mu + F.lit(k) * sd, F.lit("gt"))
             .when(n < mu - F.lit(k) * sd, F.lit("lt"))
             .otherwise(F.lit("middle")))
    return per.groupBy(label.alias("distribution_loc")).agg(
        F.count(F.lit(1)).alias("abandon_n"),
        F.avg(n).cast("double").alias("abandon_avg"),
        (F.max(n) - F.min(n)).cast("long").alias("abandon_range"),
    )


def daily_outcomes(df: DataFrame, ts: ColumnLike, num: Column, den: Column, by: Sequence[str] = (),
                   num_name: str = "booked", den_name: str = "abandoned", date_name: str = "session_date") -> DataFrame:
    """Per ``by`` and calendar date of a non-NULL ``ts``: rows with ``den`` and rows with ``num``."""
    return df.where(col(ts).isNotNull()).groupBy(*by, col(ts).cast("date").alias(date_name)).agg(
        F.count_if(den).alias(den_name), F.count_if(num).alias(num_name)
    )


def active_share(population: DataFrame, activity: DataFrame, on: str, more_than: int = 10) -> DataFrame:
    """One row: the share of ``population`` keys with more than ``more_than`` rows in ``activity``.

    Activity is counted per key first; the population is then left-joined to those counts, so keys
    without activity stay in the denominator. NULL for an empty population.
    """
    counts = activity.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    joined = population.select(on).join(counts, on, "left")
    return joined.agg(ratio3(F.count_if(F.col("_n") > more_than), F.count(F.lit(1))).alias("share"))


def count_distribution(population: DataFrame, activity: DataFrame, on: str, count_name: str = "posts",
                       keys_name: str = "users") -> DataFrame:
    """How many ``population`` keys have each number of ``activity`` rows, zero included."""
    counts = activity.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    per = population.select(on).join(counts, on, "left").select(F.coalesce("_n", F.lit(0)).cast("long").alias(count_name))
    return per.groupBy(count_name).agg(F.count(F.lit(1)).alias(keys_name))


def length_count(df: DataFrame, text: str, length: int = 25, name: str = "n") -> DataFrame:
    """One row: rows whose ``text`` has exactly ``length`` characters (code points); NULL text is not counted."""
    return df.agg(F.count_if(F.length(text) == length).cast("long").alias(name))
