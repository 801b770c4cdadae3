"""Approximate operators: distinct counts, quantiles, heavy hitters and multi-step reach.

Distinct counts use Spark's DataSketches HLL aggregates (``hll_sketch_agg``): a sketch starts as
an exact list of hashed coupons and turns into a fixed-size register array only once it grows,
so the long tail of small keys stays exact and cheap while a hot key costs one bounded sketch
per map task. Sketches are merged on the map side of the shuffle like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import _cut, clean_edges
from quarry.session import cut_lineage


def approx_distinct(df: DataFrame, key: str, value: str, lg_k: int = 14, name: str = "estimate",
                    exact_up_to: int = 100) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``key``.

    With ``lg_k=14`` the relative standard error is about 0.8%. Keys whose estimate is near or below
    ``exact_up_to`` are counted exactly, since two of few values can share a hash in the sketch.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    estimates = cut_lineage(rows.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias(name)))
    small = F.col(name) <= 1.5 * exact_up_to
    exact = rows.join(estimates.where(small).select(key), key, "left_semi").select(key, value).distinct().groupBy(key).agg(
        F.count(value).cast("double").alias(name))
    return estimates.where(~small).unionByName(exact)


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float], accuracy: int = 10000,
                     count_name: str = "n") -> DataFrame:
    """Per ``group``: row count and approximate quantiles of ``value``.

    ``probs`` maps output names to probabilities. ``percentile_approx`` keeps a Greenwald-Khanna
    summary whose rank error is at most n / ``accuracy``.
    """
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "count") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows with a non-NULL key, with their row counts.

    One aggregation pass counts rows per key (partially on the map side, so a hot key is not a
    hot task); the total is a scalar over those counts. The counts are exact.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = counts.select(F.sum(name)).scalar()
    return counts.where(F.col(name) >= total * F.lit(min_share))


def approx_reach(edges: DataFrame, src: str, dst: str, hops: int = 4, lg_k: int = 12,
                 exact_up_to: int = 128) -> DataFrame:
    """Estimated number of distinct nodes within 1 to ``hops`` steps ``src`` -> ``dst`` of every ``src``.

    Each round merges, per node, the sketches of its out-neighbours (each joined with the
    neighbour itself), as in neighbourhood-function estimators over HLL counters. Alongside, the
    exact reach set is carried for nodes whose reach holds at most ``exact_up_to`` nodes. Such a
    node has at most that many out-neighbours, each of smaller reach, so its set is a union of at
    most ``exact_up_to`` sets of at most ``exact_up_to + 1`` ids: no group collects more than
    that, however hot a node is. Where the exact set exists the count is exact and excludes the
    node itself; elsewhere it is the sketch estimate. Columns: ``node``, ``estimate``.
    """
    e = _cut(clean_edges(edges, src, dst).select(F.col(src).alias("s"), F.col(dst).alias("f")))
    narrow = e.groupBy("s").agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") <= exact_up_to)
    e_small = _cut(e.join(narrow.select("s"), "s", "left_semi"))
    nodes = e.select(F.col("f").alias("n")).unionByName(e.select(F.col("s").alias("n"))).distinct()
    own = _cut(nodes.groupBy("n").agg(F.hll_sketch_agg("n", lg_k).alias("own")))
    # After round 0 each node carries its own sketch and the exact set holding only itself.
    carry = own.select("n", F.col("own").alias("t"), F.array("n").alias("x"))
    reach = None
    for _ in range(hops):
        sketches = e.join(carry.select(F.col("n").alias("f"), "t"), "f").groupBy("s").agg(
            F.hll_union_agg("t").alias("sk"))
        sets = e_small.join(carry.select(F.col("n").alias("f"), "x"), "f").groupBy("s").agg(
            F.count_if(F.col("x").isNull()).alias("_lost"), F.array_distinct(F.flatten(F.collect_list("x"))).alias("_xs"))
        exact = F.when((F.col("_lost") == 0) & (F.size("_xs") <= exact_up_to), F.col("_xs"))
        reach = _cut(sketches.join(sets, "s", "left").select(F.col("s").alias("n"), "sk", exact.alias("x")))
        carry = _cut(own.join(reach, "n", "left").select(
            "n",
            F.when(F.col("sk").isNull(), F.col("own")).otherwise(F.hll_union("own", "sk")).alias("t"),
            F.when(F.col("sk").isNull(), F.array("n")).when(F.col("x").isNotNull(), F.array_union(F.array("n"), "x"))
            .alias("x"),
        ))
    return reach.select(
        F.col("n").alias("node"),
        F.when(F.col("x").isNotNull(), F.size(F.array_remove("x", F.col("n"))))
        .otherwise(F.hll_sketch_estimate("sk")).cast("double").alias("estimate"),
    )
