"""Find credentials in texts: known forms by pattern, and tokens that look random by a battery of tests.

Positions come from the gaps between matches, so everything runs as Spark SQL expressions. Long tokens
are tested against a uniform draw from the alphabet of their encoding: chi-squared uniformity, runs
above and below the middle of the alphabet, and serial correlation. Most tokens in a text are not
random and fail clearly. False-discovery control, per encoding and length, decides which failures
count, since a short random token can look uneven by chance; tokens that are not rejected are secrets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, settle

# Kind, pattern, and the group and number of characters that a match must have.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("random", r"[A-Za-z0-9+/_-]{20,}", 0, 20),
]
# An encoding's name, the tokens written in it, and its alphabet in order.
ENCODINGS = [
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
FALSE_REJECTIONS = 0.01


def matches(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per match: ``doc``, ``text_hash``, ``kind`` (its place in ``KINDS``), ``start``, ``end`` and ``token``."""

    def of_kind(number: int, pattern: str, group: int) -> Column:
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        parts = F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), value.alias("value")
        )
        rows = F.transform(parts, lambda p, i: F.struct(
            F.lit(number).alias("kind"), i.alias("n"), F.length(p["gap"]).alias("gap"), F.length(p["all"]).alias("size"),
            p["value"].alias("token"),
        ))
        return F.when(F.col(text).rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,n:int,gap:int,size:int,token:string>>"))

    found = F.concat(*(of_kind(i, pattern, group) for i, (_, pattern, group, _) in enumerate(KINDS)))
    rows = (
        docs.where(reduce(Column.__or__, (F.col(text).rlike(pattern) for _, pattern, _, _ in KINDS)))
        .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_hash"), F.explode(found).alias("m"))
        .select("doc", "text_hash", "m.*").where("size is not null").distinct()
    )
    before = Window.partitionBy("doc", "text_hash", "kind").orderBy("n")
    least = F.element_at(F.array(*(F.lit(n) for *_, n in KINDS)), F.col("kind") + 1)
    return (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .where(F.length("token") >= least)
        .select("doc", "text_hash", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "token")
    )


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to within a few percent for z >= 0, and at least a half below."""
    return F.when(z <= 0, F.lit(0.5)).otherwise(0.5 * F.exp(-0.717 * z - 0.416 * z * z))


def tested(tokens: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``p``: how likely a random token of that encoding looks at least as uneven.

    Words are no encoding: a token needs a digit, and letters of both cases or few letters only.
    """
    encoding = F.coalesce(*(F.when(F.col("token").rlike(p), F.lit(i)) for i, (_, p, _) in enumerate(ENCODINGS)))
    alphabet = F.element_at(F.array(*(F.lit(a) for *_, a in ENCODINGS)), F.col("encoding") + 1)
    mixed_case = F.col("encoding") == len(ENCODINGS) - 1
    folded = F.when(F.col("encoding") == 1, F.col("token")).when(mixed_case, F.translate("token", "_-", "/+")).otherwise(F.lower("token"))
    places = F.transform(F.split("folded", ""), lambda c: (F.instr("alphabet", c) - 1).cast("double"))
    base = (
        tokens.where(F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]"))
        .withColumn("encoding", encoding).withColumn("alphabet", alphabet).withColumn("folded", folded)
        .withColumn("x", places).withColumn("n", F.size("x").cast("double")).withColumn("k", F.length("alphabet").cast("double"))
    )
    total = lambda xs, f: F.aggregate(xs, F.lit(0.0), lambda a, x: a + f(x))
    counts = total(F.array_distinct("x"), lambda v: F.pow(total(F.col("x"), lambda y: (y == v).cast("double")), F.lit(2.0)))
    middle = (F.col("k") - 1) / 2
    variance = (F.col("k") * F.col("k") - 1) / 12
    neighbours = F.arrays_zip(F.expr("slice(x, 1, size(x) - 1)").alias("a"), F.expr("slice(x, 2, size(x) - 1)").alias("b"))
    serial = total(neighbours, lambda p: (p["a"] - middle) * (p["b"] - middle)) / (variance * F.sqrt(F.col("n") - 1))
    changes = total(neighbours, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double"))
    uniform = (F.col("k") / F.col("n") * counts - F.col("n") - (F.col("k") - 1)) / F.sqrt(2 * (F.col("k") - 1) * (F.col("n") - 1) / F.col("n"))
    runs = (changes - (F.col("n") - 1) / 2) / (F.sqrt(F.col("n") - 1) / 2)
    p = F.least(F.lit(1.0), 3 * F.least(tail(uniform), 2 * tail(F.abs(serial)), 2 * tail(F.abs(runs))))
    return base.withColumn("p", p).drop("alphabet", "folded", "x", "k")


def random_tokens(tokens: DataFrame, false_rejections: float = FALSE_REJECTIONS) -> DataFrame:
    """The rows of ``tokens`` that pass as random.

    Within each encoding and doubling of length, tokens are rejected as uneven by the step-up rule
    that keeps the expected share of random ones among the rejected under ``false_rejections``. The
    rule only needs how many tokens lie below a level, so it runs over counts per level.
    """
    rows = settle(
        tested(tokens).withColumn("band", F.floor(F.log2("n"))).withColumn("level", F.floor(-10 * F.log("p"))), "tested"
    )
    group = Window.partitionBy("encoding", "band")
    below = group.orderBy(F.desc("level"))
    cut = (
        rows.groupBy("encoding", "band", "level").count()
        .withColumn("lower", F.sum("count").over(below)).withColumn("all", F.sum("count").over(group))
        .where(F.exp(-F.col("level") / 10) <= false_rejections * F.col("lower") / F.col("all"))
        .groupBy("encoding", "band").agg(F.min("level").alias("cut"))
    )
    return rows.join(cut, ["encoding", "band"], "left").where(F.col("cut").isNull() | (F.col("level") < F.col("cut")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per secret: ``doc``, ``text_hash``, ``kind``, ``start``, ``end`` (code points, end exclusive) and ``token``.

    ``kind`` counts through ``KINDS``. Matches of a kind don't overlap. A random token inside a match of
    another kind is not repeated. Null and empty texts have none; rows with the same id and text are
    one document.
    """
    found = settle(matches(docs, id_col, text), "matches")
    columns = ["doc", "text_hash", "kind", "start", "end", "token"]
    known = F.max(F.when(F.col("kind") < 3, F.col("end"))).over(Window.partitionBy("doc", "text_hash").orderBy("start"))
    outside = found.withColumn("known", known).where("kind = 3 and (known is null or known < end)").select(columns)
    return found.where("kind < 3").unionByName(random_tokens(outside).select(columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = read(spark, folder).select("doc_id", "text")
    names = F.element_at(F.array(*(F.lit(name) for name, *_ in KINDS)), F.col("kind") + 1)
    span = F.struct("start", "kind", F.concat_ws(":", names, "start", "end").alias("span"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
    found = find_secrets(docs).groupBy(F.col("doc").alias("doc_id"), "text_hash").agg(
        *(F.count_if(F.col("kind") == i).alias(f"n_{KINDS[i][0]}") for i in range(3)),
        listed(F.collect_list(F.when(F.col("kind") < 3, span))).alias("base"), listed(F.collect_list(span)).alias("spans"),
    )
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return keyed.join(found, ["doc_id", "text_hash"], "left").select(
        "doc_id", *(F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name, *_ in KINDS[:3]),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
