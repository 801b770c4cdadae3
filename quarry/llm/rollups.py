"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes is committed as signed sums: inserts add, deletes subtract, and a revised document
adds the difference between its counts. Every commit writes a new folder and then adds one line to the
list of commits; the newest line of a batch counts. Committing a batch again, after a failure or by
mistake, so replaces its sums and counts nothing twice, and readers see each batch whole, as it was or
as it is. Totals are the sums over all batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read
from quarry.llm.tokens import tokenizer_path, with_token_ids
from quarry.session import job_folder

KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens"]


def token_counts(docs: DataFrame, tokenizer: str, version: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the number of tokens in ``text``, and the ``tokenizer`` version that counted them."""
    counted = with_token_ids(docs, tokenizer, text)
    return counted.withColumn("tokens", (F.octet_length("ids") / 4).cast("long")).withColumn("tokenizer", F.lit(version)).drop("ids")


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Sums per key in which counts of ``inserted`` documents add and those of ``deleted`` ones subtract.

    Both have the columns of ``KEYS`` and ``tokens``. A revised document is in both: in ``deleted`` as it
    was counted before and in ``inserted`` as it counts now, also when its source, language or tokenizer
    version changed. Null is a key of its own and null tokens count as none. Keys whose sums are all
    zero are left out.
    """
    parts = [
        df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.coalesce("tokens", F.lit(0)) * sign).cast("long").alias("tokens"))
        for df, sign in ((inserted, 1), (deleted, -1)) if df is not None
    ]
    if not parts:
        raise ValueError("a batch needs inserted or deleted documents")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("documents <> 0 or tokens <> 0")


def commit(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add a batch of signed sums to the rollup; the same ``batch`` replaces what it committed before.

    A run that fails leaves a folder that no line names, and nothing reads it.
    """
    version = f"version-{uuid.uuid4().hex}"
    changes.select(KEYS + MEASURES).write.parquet(f"{rollup.rstrip('/')}/sums/version={version}")
    line = changes.sparkSession.createDataFrame([(batch, version, time.time_ns())], "batch string, version string, written_ns long")
    line.coalesce(1).write.mode("append").parquet(f"{rollup.rstrip('/')}/commits")


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current documents and tokens per source, language and tokenizer version; keys that fell to zero are left out."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long, version string"
    newest = spark.read.parquet(f"{rollup.rstrip('/')}/commits").groupBy("batch").agg(F.max_by("version", F.struct("written_ns", "version")).alias("version"))
    rows = spark.read.schema(schema).parquet(f"{rollup.rstrip('/')}/sums").join(newest, "version", "left_semi")
    return rows.groupBy(KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("documents <> 0 or tokens <> 0")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of the corpus per source, language and tokenizer version, from a new rollup."""
    rollup = job_folder(spark, "llm", f"token-totals-{uuid.uuid4().hex}")
    docs = read(spark, folder).select("source", "lang", "text")
    commit(signed_changes(token_counts(docs, tokenizer_path("word_bpe_49k.json"), "word_bpe_49k")), rollup, "documents")
    return totals(spark, rollup)
