"""Mix sources to target weights by fitting word budgets with subset sums.

Every source gets a share of the mix by its weight, up to a number of repeats of all its documents.
Whole copies of a source are taken first. The budget that remains is spread over the source's
document sizes in proportion, and what is still open after that, less than one document, is closed
by a bounded knapsack over the sizes left. Only counts per size enter the fit; which documents of a
size are taken follows a seeded pseudo-random order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import closest_total, numbered, read, settle, with_rank

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def fit_counts(sizes: list[int], counts: list[int], budget: float) -> list[int]:
    """How many documents of each size to take so that their words come close to ``budget``, never above it."""
    total = sum(s * c for s, c in zip(sizes, counts))
    share, owed = (min(budget / total, 1.0) if total else 0.0), 0.0
    taken = {}
    for size, count in sorted(zip(sizes, counts)):
        owed += share * size * count if size else 0
        taken[size] = min(count, int(owed // size)) if size else 0
        owed -= taken[size] * size
    gap = max(0, int(budget - sum(s * n for s, n in taken.items())))
    left = {s: c - taken[s] for s, c in zip(sizes, counts) if 0 < s <= gap and c > taken[s]}
    for size, extra in closest_total(left, gap).items():
        taken[size] += extra
    return [taken[s] for s in sizes]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Target words per source: by weight, capped at ``repeats`` times its size, the excess shared among the others.

    Sources are taken in the order of the size they have for their weight. The ones that reach their
    cap come first in that order, and from the first that does not, the level would only fall; so the
    largest level among those below their cap is the one at which they share. The windows run over
    one row per source.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("_source").isNull(), "_source")
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("_source").isNull(), "_source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    later = by_need.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(repeats))
    level = (F.col("_total") * share - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(cap > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything))
        .select("_source", "source_size", F.least(cap, F.col("_level") * F.col("_weight")).alias("target"))
    )


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the number of words between white space (null text: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))


def mix(
    docs: DataFrame, id_col: str = "doc_id", source: str = "source",
    weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document of ``docs``, which carry their ``size``.

    Sources, in code-point order with null last, weigh ``weights`` in turn. The mix holds ``share``
    times the words of all documents; no document is taken more than ``repeats`` times. Adds
    ``source_size``, ``target`` (words, of its source) and ``copies``; columns of these names are
    replaced. Documents without words are taken as often as whole copies of their source are. Rows
    that repeat an id are separate documents. Every run gives the same result. An empty table gives
    an empty result.
    """
    columns = docs.drop("source_size", "target", "copies").columns
    docs = numbered(docs.select(columns), "sizes")
    row = F.col("row")
    keys = docs.select("at", row[id_col].alias("id"), row[source].alias("source"), row["size"].alias("size"))
    counts = settle(keys.groupBy(F.col("source").alias("_source"), F.col("size").alias("_size")).agg(F.count("*").alias("_n")), "size-counts")
    sizes = counts.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(repeats, int(target // size)) if size else 0
        extra = fit_counts(rows["_size"].tolist(), rows["_n"].tolist(), target - whole * size) if whole < repeats else 0
        return rows.assign(_whole=whole, _extra=extra)[["_source", "_size", "source_size", "target", "_whole", "_extra"]]

    # One group holds one row per document size of a source, not its documents.
    fitted = counts.join(targets, counts["_source"].eqNullSafe(targets["_source"])).drop(targets["_source"]).groupBy("_source").applyInPandas(
        fit, "_source string, _size long, source_size long, target double, _whole long, _extra long"
    )
    ranked = with_rank(keys, ["source", "size"], [F.xxhash64(F.lit(seed), "id"), F.col("id")])
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    decided = ranked.join(fitted, same).select(
        "at", "source_size", "target", (F.col("_whole") + (F.col("_rank") < F.col("_extra")).cast("long")).alias("copies")
    )
    return docs.join(decided, "at").select(*(row[c].alias(c) for c in columns), "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, with its source's size and target."""
    mixed = mix(with_size(read(spark, folder)).select("doc_id", "source", "size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
