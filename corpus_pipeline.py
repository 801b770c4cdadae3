"""Prepare a text corpus for training: from raw documents to packed windows of tokens.

Each stage takes all documents that the one before it kept and returns what it keeps, so a stage can
be run, checked and repeated on its own. ``run`` writes every stage's result as a Parquet table in
the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, read, settled
from quarry.llm.languages import identify_languages
from quarry.llm.lines import remove_repeated_lines
from quarry.llm.mixing import mix, with_size
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.packing import END_ID, cut, pack, sequences
from quarry.llm.tokens import tokenizer_path, with_token_ids
from quarry.session import job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this mean word probability no language stands out, and the text is taken for none.
LEAST_LANGUAGE_SCORE = 0.35
# Bytes of rows that go to a Python worker at once. Every task holds such a batch several times over.
BATCH_BYTES = 4 << 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a known language; a missing label is filled in."""
    found = identify_languages(docs, docs).where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    left = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs).select(COLUMNS)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it: not at all, once or twice."""
    return mix(with_size(docs)).withColumn("_copy", F.explode(F.expr("array_repeat(0, int(copies))"))).select(COLUMNS)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in windows of 2048, ready for training."""
    tokens = with_token_ids(docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"), end_id=END_ID)
    return sequences(pack(cut(tokens)))


def stage(step: Stage) -> Stage:
    """``step``, which first removes what the stage before it wrote for its own use: its result has been written since."""

    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _leftovers)
        # Set for the session, since a stage's result is computed only when it is written.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        before = set(settled)
        found = step(spark, docs, sf_dir)
        _leftovers[:] = [path for path in settled if path not in before]
        return found

    return run_step


_leftovers: list[str] = []
STAGES = [
    ("language", stage(known_language)),
    ("lines", stage(first_passages)),
    ("near_duplicates", stage(one_of_each)),
    ("mix", stage(weighted_sources)),
    ("pack", stage(packed_windows)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir)
    base = job_folder(spark, "llm", f"pipeline-{uuid.uuid4().hex}")
    for name, step in STAGES:
        step(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
