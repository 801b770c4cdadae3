"""Commerce operators: commissions, spend splits, basket rules and basket pair counts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import ColumnLike, col


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def commission(df: DataFrame, by: str | Sequence[str], amount: ColumnLike, rate: float | str = "0.1",
               scale: int = 0, name: str = "bonus") -> DataFrame:
    """Per group of ``by``: ``rate`` times the summed ``amount``, rounded once, halves away from zero.

    The rate is a decimal literal so money stays exact; NULL amounts are ignored by the sum and a
    group whose amounts are all NULL gets a NULL commission.
    """
    rate_lit = F.lit(Decimal(str(rate)))
    return df.groupBy(*_names(by)).agg(
        F.round(F.sum(col(amount)) * rate_lit, scale).cast(f"decimal(38,{scale})").alias(name)
    )


def unmatched_spend(df: DataFrame, matched: DataFrame, on: str | Sequence[str], by: str | Sequence[str],
                    amount: ColumnLike, minimum: float | int | str | None = None,
                    name: str = "spend") -> DataFrame:
    """Sum ``amount`` per ``by`` over rows of ``df`` whose ``on`` key never occurs in ``matched``.

    Exclusion is per row key (an anti join), so a group with some matched rows still sums the rest.
    With ``minimum`` only groups whose sum reaches it (inclusive) are kept.
    """
    keys = _names(on)
    rest = df.join(matched.select(*keys), keys, "left_anti")
    out = rest.groupBy(*_names(by)).agg(F.sum(col(amount)).alias(name))
    if minimum is not None:
        out = out.where(F.col(name) >= F.lit(Decimal(str(minimum))))
    return out


def basket_filter(df: DataFrame, by: str | Sequence[str], item: str, all_of: Sequence[str],
                  none_of: Sequence[str] = ()) -> DataFrame:
    """Groups of ``by`` whose rows include every value of ``all_of`` and no value of ``none_of``.

    Rows with other items cannot change the answer, so they are filtered out before the shuffle;
    one grouped pass then counts each wanted and unwanted item.
    """
    wanted = list(all_of) + list(none_of)
    relevant = df.where(F.col(item).isin(wanted))
    counts = [F.count_if(F.col(item) == F.lit(v)).alias(f"_n{i}") for i, v in enumerate(wanted)]
    grouped = relevant.groupBy(*_names(by)).agg(*counts)
    cond = F.lit(True)
    for i in range(len(all_of)):
        cond = cond & (F.col(f"_n{i}") > 0)
    for i in range(len(all_of), len(wanted)):
        cond = cond & (F.col(f"_n{i}") == 0)
    return grouped.where(cond).select(*_names(by))


def pair_counts(df: DataFrame, group: str, item: str, left: str = "item_a", right: str = "item_b",
                name: str = "groups") -> DataFrame:
    """For each pair of distinct items (``left`` < ``right``), the number of groups holding both.

    Rows are first reduced to distinct (group, item) pairs, so a group contributes one row per item
    however many rows it had: the pairs a group emits are bounded by the number of distinct items,
    not by the size of the group. Pair counts are pre-aggregated on the map side of the shuffle.
    """
    held = df.select(F.col(group).alias("_g"), F.col(item).alias("_i")).where(
        F.col("_g").isNotNull() & F.col("_i").isNotNull()
    ).distinct()
    a = held.select("_g", F.col("_i").alias(left))
    b = held.select("_g", F.col("_i").alias(right))
    return (a.join(b, "_g").where(F.col(left) < F.col(right))
            .groupBy(left, right).agg(F.count(F.lit(1)).alias(name)))


def split_spend(lines: DataFrame, matched: DataFrame, on: str, by: str, amount: ColumnLike,
                matched_name: str, unmatched_name: str, count_name: str) -> DataFrame:
    """Per ``by``: row count and the sum of ``amount`` split by whether ``on`` occurs in ``matched``.

    The matched keys are reduced to distinct values before the join, so a key repeated in
    ``matched`` cannot multiply the rows of ``lines``.
    """
    flags = matched.select(on).distinct().withColumn("_hit", F.lit(True))
    flagged = lines.join(flags, on, "left")
    hit = F.col("_hit").isNotNull()
    zero = F.lit(Decimal("0.00"))
    return flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum(F.when(hit, col(amount))), zero).cast("decimal(38,2)").alias(matched_name),
        F.coalesce(F.sum(F.when(~hit, col(amount))), zero).cast("decimal(38,2)").alias(unmatched_name),
    )
