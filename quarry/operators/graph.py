"""Graph operators over edge lists: co-like recommendation, bounded and unbounded reach,
connected components, PageRank and mutual pairs.

Iterative operators loop on the Spark driver over DataFrame rounds, as breadth-first search and
power iteration need; every round is a distributed join and aggregate. Lineage is cut with
reliable checkpoints (``DataFrame.checkpoint``) in the session's checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import split_hot_keys
from quarry.session import cut_lineage


def clean_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct (``src``, ``dst``) pairs without NULLs and without self-loops."""
    return edges.select(src, dst).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))
    ).distinct()


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def co_like_recommend(likes: DataFrame, user: str, item: str, targets, min_overlap: int = 2,
                      k: int = 3, popularity: str = "peers", exclude_unknown: bool = False) -> DataFrame:
    """Recommend items to each target from the likes of its peers.

    ``targets`` is a one-column DataFrame of user ids, or a list of ids (pushed to the scan as an
    ``IN`` filter). For a target t, T(t) is the set of items t
    liked; a peer is any user (t included) with at least ``min_overlap`` like rows on T(t). The
    candidates are items outside T(t) liked by peers, scored by the peers' like rows
    (``popularity="peers"``) or by all like rows of the item (``"global"``). The ``k`` best per
    target are returned, ties broken by the larger item id.

    Likes with a NULL user or item are ignored. With ``exclude_unknown`` a target that has a like
    with a NULL item gets no recommendations, since no candidate can be shown to lie outside T(t).

    The work is semi joins and aggregates keyed by target: like rows are reduced to (target, peer)
    overlap counts before the second join, and no pairs of likers of one item are ever formed.
    Columns: ``target``, ``rank``, ``item``, ``score``.
    """
    clean = likes.select(F.col(user).alias("_u"), F.col(item).alias("_i")).where(
        F.col("_u").isNotNull() & F.col("_i").isNotNull()
    )
    if isinstance(targets, DataFrame):
        tgt = targets.select(F.col(targets.columns[0]).alias("target")).where(F.col("target").isNotNull()).distinct()
        seen = clean.join(tgt, clean["_u"] == tgt["target"]).select("target", "_i").distinct()
    else:
        seen = clean.where(F.col("_u").isin(list(targets))).select(F.col("_u").alias("target"), "_i").distinct()
    overlap = clean.join(seen, "_i").groupBy("target", "_u").agg(F.count(F.lit(1)).alias("_shared"))
    peers = overlap.where(F.col("_shared") >= min_overlap).select("target", "_u")
    peer_likes = clean.join(peers, "_u").select("target", "_i")
    candidates = peer_likes.join(seen, ["target", "_i"], "left_anti").groupBy("target", "_i").agg(
        F.count(F.lit(1)).alias("score")
    )
    if popularity == "global":
        totals = clean.groupBy("_i").agg(F.count(F.lit(1)).alias("_total"))
        candidates = candidates.join(totals, "_i").select("target", "_i", F.col("_total").alias("score"))
    elif popularity != "peers":
        raise ValueError(f"popularity must be 'peers' or 'global', not {popularity!r}")
    if exclude_unknown:
        lost = likes.where(F.col(user).isNotNull() & F.col(item).isNull()).select(F.col(user).alias("target"))
        if not isinstance(targets, DataFrame):
            lost = lost.where(F.col("target").isin(list(targets)))
        candidates = candidates.join(lost, "target", "left_anti")
    w = Window.partitionBy("target").orderBy(F.desc("score"), F.desc("_i"))
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "target", "rank", F.col("_i").alias("item"), F.col("score").cast("long").alias("score")
    )


def k_hop_reach(edges: DataFrame, src: str, dst: str, seeds: DataFrame, hops: int | None = 4,
                checkpoint_every: int = 8) -> DataFrame:
    """Nodes reached from each seed by walking ``src`` -> ``dst`` for 1 to ``hops`` steps.

    Breadth-first with a de-duplicated frontier: each round joins only the newly reached nodes to
    the edges and drops nodes already reached, so work grows with the reached nodes, not with the
    number of walks. Each round's new nodes are persisted, so no round recomputes earlier ones.
    With a fixed ``hops`` the rounds are planned lazily and run by one final checkpoint; with
    ``hops=None`` the walk continues until a round finds nothing new, and the reached set is
    checkpointed every ``checkpoint_every`` rounds to keep the lineage short. The seed itself is
    never reported, even when a cycle leads back to it. Columns: ``seed``, ``node``, ``hops``.
    """
    e = clean_edges(edges, src, dst).select(F.col(src).alias("_s"), F.col(dst).alias("_d")).persist()
    seed = seeds.select(F.col(seeds.columns[0]).alias("seed")).where(F.col("seed").isNotNull()).distinct().persist()
    reached = seed.select("seed", F.col("seed").alias("node"))
    frontier = reached
    cached, found = [e, seed], []
    level = 0
    while hops is None or level < hops:
        level += 1
        step = (frontier.withColumnRenamed("node", "_s").join(e, "_s").select("seed", F.col("_d").alias("node"))
                .distinct().join(reached, ["seed", "node"], "left_anti")).persist()
        cached.append(step)
        if hops is None and step.isEmpty():
            break
        found.append(step.withColumn("hops", F.lit(level)))
        reached = reached.unionByName(step)
        if hops is None and level % checkpoint_every == 0:
            reached, step = _cut(reached), _cut(step)
        frontier = step
    out = reduce(DataFrame.unionByName, found) if found else seed.select(
        "seed", F.col("seed").alias("node"), F.lit(0).alias("hops")).limit(0)
    out = _cut(out)
    for df in cached:
        df.unpersist()
    return out


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Weakly connected components: each node is labelled with the smallest node id of its component.

    Alternates two star steps until the edges no longer change. The large step links every larger
    neighbour of a node to the smallest node around it; the small step does so for the smaller
    neighbours. Neither step joins or splits components nor adds edges, long chains shrink by a
    factor each round, and at the end every node is linked to its component's smallest id only.
    Columns: ``node``, ``component``.
    """
    links = _cut(clean_edges(edges, a, b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = _cut(small.where("u <> v").distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def pagerank(edges: DataFrame, src: str, dst: str, damping: float = 0.85, rel_error: float = 1e-3,
             max_iter: int = 600, check_every: int = 5) -> DataFrame:
    """PageRank where each ``src`` -> ``dst`` edge passes rank to ``dst``.

    Nodes are all ids in an edge; the mass of nodes without out-edges is spread evenly, so the
    scores always sum to 1 and that mass is 1 minus the mass passed along edges. Each round
    joins the previous scores to the edges, adds up what arrives and joins that to the scores. These
    joins are merge joins: a broadcast would send all scores through the Spark driver in every round.

    Scores are checkpointed every ``check_every`` rounds. ``c`` rounds of power iteration are a
    contraction with factor ``damping ** c`` in L1, so when two checkpoints differ by ``delta``
    every score is within ``delta * d**c / (1 - d**c)`` of the fixed point; iteration stops when
    that bound is below ``rel_error`` times the smallest possible score ``(1 - damping) / N``.
    Rounds between checkpoints are persisted, so each is computed once. Raises an error if
    ``max_iter`` rounds are not enough. Columns: ``node``, ``score``.
    """
    e = clean_edges(edges, src, dst)
    out_deg = e.groupBy(src).agg(F.count(F.lit(1)).alias("_out"))
    nodes = e.select(F.col(src).alias("node")).unionByName(e.select(F.col(dst).alias("node"))).distinct()
    nodes = _cut(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    links = _cut(e.join(out_deg.hint("merge"), src).select(F.col(src).alias("node"), F.col(dst).alias("_to"), "_out"))
    factor = damping ** check_every
    tol = rel_error * (1.0 - damping) / n * (1.0 - factor) / factor
    base = (1.0 - damping) / n
    # ``_old`` is the score at the last checkpoint.
    ranks, pending = nodes.select("node", F.lit(1.0 / n).alias("score"), F.lit(1.0 / n).alias("_old")), []
    for i in range(1, max_iter + 1):
        contrib = links.join(ranks.select("node", "score").hint("merge"), "node").groupBy(F.col("_to").alias("node")).agg(
            F.sum(F.col("score") / F.col("_out")).alias("_in")).persist()
        dangling = F.lit(1.0) - contrib.select(F.sum("_in")).scalar()
        score = F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))
        ranks = ranks.join(contrib.hint("merge"), "node", "left").select(
            "node", score.alias("score"), "_old").persist()
        pending += [contrib, ranks]
        if i % check_every == 0 or i == max_iter:
            ranks = _cut(ranks)
            for df in pending:
                df.unpersist()
            pending = []
            if ranks.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0] <= tol:
                return ranks.select("node", "score")
            ranks = ranks.withColumn("_old", F.col("score"))
    raise RuntimeError(f"PageRank did not come within {rel_error} of its fixed point in {max_iter} rounds")


def mutual_pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Unordered pairs of distinct nodes with edges in both directions. Columns: ``low``, ``high``."""
    e = clean_edges(edges, a, b)
    keyed = e.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"),
                     (F.col(a) < F.col(b)).alias("_up"))
    return keyed.groupBy("low", "high").agg(F.countDistinct("_up").alias("_dirs")).where(
        F.col("_dirs") == 2
    ).select("low", "high")


def suggest_by_shared(edges: DataFrame, src: str, dst: str, k: int = 3, part_rows: int = 50_000) -> DataFrame:
    """For every ``src`` node, the ``k`` nodes that most of its direct successors also point to.

    This counts all paths of two steps exactly. A middle node with many edges on both sides lies on
    their product of paths, so its incoming edges are dealt to as many tasks as ``part_rows`` paths
    each require. The edges a node already has join the same count as marked rows, which leaves
    them out without another join. Ties go to the smaller node; a node never suggests itself and
    nodes without candidates are absent. Columns: ``node``, ``rank``, ``suggested``, ``shared``.
    """
    e = _cut(clean_edges(edges, src, dst).select(F.col(src).alias("node"), F.col(dst).alias("via")))
    onward = e.select(F.col("node").alias("via"), F.col("via").alias("suggested"))
    fans, follows = e.groupBy("via").agg(F.count("*").alias("_in")), onward.groupBy("via").agg(F.count("*").alias("_out"))
    paths = _cut(fans.join(follows, "via").select("via", (F.col("_in") * F.col("_out")).alias("rows")))
    first, second = split_hot_keys(e, onward, "via", paths, part_rows)
    steps = first.join(second, ["via", "_piece"]).where("node <> suggested").select("node", "suggested", F.lit(False).alias("known"))
    known = e.select("node", F.col("via").alias("suggested"), F.lit(True).alias("known"))
    shared = steps.unionByName(known).groupBy("node", "suggested").agg(
        F.count_if(~F.col("known")).alias("shared"), F.bool_or("known").alias("known"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("shared"), "suggested"))
    return shared.where("not known").withColumn("rank", best).where(F.col("rank") <= k).select(
        "node", "rank", "suggested", "shared")
