"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import job_folder


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings at ``values`` for as long as the block runs."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# Nothing reads the shuffles of a finished write, so their files go at once and not when the driver next collects its garbage.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Folders that settle() wrote since the process began and discard() hasn't removed.
settled: list[str] = []


def settle(df: DataFrame, name: str, used: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return it read back.

    Several later steps then read it, with only the columns they need, and a lost executor repeats
    nothing that came before. Every call writes to a new folder, whose path is added to ``used``, so that
    the caller can ``discard`` it.
    """
    path = job_folder(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    settled.append(path)
    if used is not None:
        used.append(path)
    with settings(df.sparkSession, _FREE_SHUFFLES):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle_by(df: DataFrame, name: str, columns: list[str], buckets: int, used: list[str] | None = None) -> DataFrame:
    """Like ``settle``, with rows of one value of the first column in one of ``buckets`` groups of files, sorted by ``columns``.

    Steps that group by that column then read these files as they are, so long texts aren't shuffled again.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    path = job_folder(spark, "llm", table)
    settled.append(path)
    if used is not None:
        used.append(path)
    with settings(spark, _FREE_SHUFFLES):
        df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, columns[0]).sortBy(*columns).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name; the files stay
    return found


def numbered(df: DataFrame, name: str, in_groups: bool = False) -> DataFrame:
    """``df`` written to files: all its columns in a struct ``row``, and ``at``, a number of its own for every row.

    Steps that order or rank rows then shuffle ``at`` and a few keys, and texts or token ids meet the
    outcome in one join. Columns of ``df`` can have any names. With ``in_groups`` the files are grouped
    by ``at``, so that this join reads them as they are; what comes after it can then shuffle the rows
    without a second copy of them on disk.
    """
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.monotonically_increasing_id().alias("at"))
    if not in_groups:
        return settle(rows, name)
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return settle_by(rows.repartition(groups, "at"), name, ["at"], groups)


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Remove those of ``paths`` that ``settle`` wrote in this process; nothing may read them any more."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path in [p for p in paths if p in settled]:
        folder = hadoop(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        settled.remove(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes of text at most in each piece.

    A single longer text makes a piece of its own, so memory follows the longest text, not the batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > limit or i - start >= rows):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
    # The Python worker waits for its next task, maybe of another step, and would keep this memory meanwhile.
    return_memory()


def return_memory() -> None:
    """Give memory that Arrow, NumPy and the tokenizers have freed back to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps so much, and only it has this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def closest_total(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies per length, at most ``counts``, whose total comes closest to ``capacity`` without passing it.

    Bounded knapsack over bitsets: bit ``t`` says that some choice adds up to ``t``. The copies of a
    length enter in binary parts, so every number of copies can be reached, and the bitset before
    each part is kept to trace the best total back. It stops as soon as the capacity itself is reached.
    """
    mask = (1 << (capacity + 1)) - 1
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        copies, part = min(counts[length], capacity // length), 1
        while copies > 0 and not reachable >> capacity & 1:
            take = min(part, copies)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & mask
            copies -= take
            part *= 2
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def with_rank(df: DataFrame, keys: list[str], order: list[Column], part_rows: int = 20_000) -> DataFrame:
    """Add ``_rank``, counted from 0 among rows with equal ``keys``, in a fixed pseudo-random order.

    Rows of one key are dealt to parts by a hash of ``order`` and ranked there; the rows in earlier
    parts are then added. A key with a third of all rows is so ranked by many tasks. Null is a key.
    """
    parts = 1 + df.count() // part_rows
    df = df.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), *order), F.lit(parts)))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys, "_part").count().select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_part").alias("_at"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    nth = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return (
        df.withColumn("_nth", nth).join(before, same)
        .withColumn("_rank", F.col("_before") + F.col("_nth"))
        .drop("_part", "_nth", "_before", "_at", *(f"_{k}" for k in keys))
    )
