"""Quality rules: fixed limits, and robust multivariate outliers within a language and source.

Each text is described by a few shares, transformed so that their spread is even. Within a language and
source the minimum-covariance-determinant estimate finds the centre and covariance of the most compact
half of the documents, which junk can't shift while it is the smaller part. Concentration steps start from medians and
lower the determinant by refitting to the closest documents. Documents far away by Mahalanobis
distance are rejected. Every step is an aggregate over all documents; only one row of estimates per
language and source is inverted outside Spark's expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import read, settle, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
UPPER = re.compile(r"[A-Z]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
FEATURES = ["word_length", "symbols", "dup_lines", "repeats", "upper"]
# Spread below which differences of a feature don't matter.
LEAST_SPREAD = [0.05, 0.03, 0.08, 0.08, 0.05]
# Just over half: a larger core takes in junk that makes up more than the rest.
CORE_SHARE = 0.51
STEPS = 6
# Sources with fewer documents of a language are judged together.
LEAST_GROUP = 100
# Distance in standard deviations that one in a billion documents of a normal population passes.
CUTOFF = 7.5


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated three-word windows, and capitals."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        until = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, len(UPPER.findall(text)),
    )


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by the counts of ``text_counts``."""
    kept = [c for c in docs.columns if c not in (text, *COUNTS)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 4 << 20):
            columns = zip(*map(text_counts, batch[text].to_pylist()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c, pa.int64()) for c in columns)], schema.names)

    return docs.select(*kept, text).mapInArrow(count, schema)


def fitted(estimates: pd.DataFrame) -> pd.DataFrame:
    """Inverse covariance per group, with the least spread added so that a constant feature can't make it singular."""
    floor = np.diag(np.square(LEAST_SPREAD))
    size = len(FEATURES)
    inverse = []
    for row in estimates.itertuples():
        mean = np.array(row.mean)
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = row.products
        products = np.triu(products) + np.triu(products, 1).T
        inverse.append(np.linalg.inv(products - np.outer(mean, mean) + floor).ravel().tolist())
    return estimates[["_lang", "_group"]].assign(centre=estimates["mean"], inverse=inverse)


def robust_distance(docs: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance``, from the robust centre of the document's language and source, in standard deviations.

    ``docs`` carries the counts of ``with_counts``. Null is a language and a source of its own; sources
    with few documents of a language are taken together.
    """
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))
    features = F.array(
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_words"), share("n_repeat_words", "n_words"), share("n_upper", "word_chars"),
    )
    sizes = docs.groupBy(lang, source).count().select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), (F.col("count") >= LEAST_GROUP).alias("_own")
    )
    rows = docs.withColumn("_x", features).join(sizes, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")))
    group = F.when(F.col("_own"), F.concat(F.lit("="), F.coalesce(source, F.lit("")), F.col(source).isNull().cast("string"))).otherwise("rest")
    rows = settle(rows.withColumn("_lang", F.coalesce(F.concat(F.lit("="), "_lang"), F.lit(""))).withColumn("_group", group).drop("_source", "_own"), "features")

    keys, size = ["_lang", "_group"], len(FEATURES)
    x = [F.col("_x")[i] for i in range(size)]
    # Start: distance from the medians, each feature in its own spread.
    start = rows.groupBy(keys).agg(F.array(*(F.percentile_approx(v, 0.5) for v in x)).alias("centre"))
    spread = rows.join(start, keys).groupBy(keys).agg(
        F.first("centre").alias("centre"),
        F.array(*(F.percentile_approx(F.abs(v - F.col("centre")[i]), 0.5) for i, v in enumerate(x))).alias("spread"),
    )
    scaled = [F.pow((v - F.col("centre")[i]) / (1.4826 * F.col("spread")[i] + LEAST_SPREAD[i]), F.lit(2.0)) for i, v in enumerate(x)]
    near = rows.join(settle(spread, "start"), keys).withColumn("_d", sum(scaled[1:], scaled[0]))
    apart = [v - F.col("centre")[i] for i, v in enumerate(x)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    for _ in range(STEPS):
        core = near.groupBy(keys).agg(F.percentile_approx("_d", CORE_SHARE).alias("_most"))
        inside = near.select(*keys, "_x", "_d").join(core, keys).where("_d <= _most")
        estimates = inside.groupBy(keys).agg(
            F.array(*map(F.avg, x)).alias("mean"),
            F.array(*(F.avg(x[i] * x[j]) for i in range(size) for j in range(i, size))).alias("products"),
        )
        schema = "_lang string, _group string, centre array<double>, inverse array<double>"
        fit = settle(estimates.mapInPandas(lambda frames: map(fitted, frames), schema), "estimates")
        near = rows.join(fit, keys).withColumn("_d", sum(terms[1:], terms[0]))
    # The core is tighter than the whole: the median distance is set to that of a normal population.
    normal = size * (1 - 2 / (9 * size)) ** 3
    scale = near.groupBy(keys).agg(F.greatest(F.percentile_approx("_d", 0.5) / normal, F.lit(1.0)).alias("_scale"))
    return near.join(scale, keys).withColumn("distance", F.sqrt(F.greatest(F.col("_d"), F.lit(0.0)) / F.col("_scale"))).select(*docs.columns, "distance")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Judge every document: the counts, ``base_failed``, ``distance`` and ``kept`` replace ``text``.

    ``base_failed`` marks texts under 50 words or with more than half their words in repeated windows;
    null and empty texts are among them. Others are kept unless they lie beyond ``CUTOFF`` from the
    centre of their language and source. Equal rows get equal results; an empty table gives none.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = robust_distance(with_counts(docs.drop("distance", "base_failed", "kept"), text), lang, source)
    return far.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind the fixed limits."""
    judged = judge(read(spark, folder).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
