"""Exact top-k inner-product search that skips blocks of vectors which cannot hold a result.

Vectors are packed in blocks of consecutive rows. A block keeps the largest and smallest value of each
component, which bound the score that any of its vectors can have with a query. A query visits blocks
from the highest bound down and stops when the next bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, settle

BLOCK_ROWS = 512
QUERY_ROWS = 1024
# Blocks that one task searches for one group of queries.
TASK_BLOCKS = 64


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: ``block``, ``dim``, ``ids`` and ``values`` (packed 64-bit integers)."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    ids = part["id"].to_numpy(np.int64)
                    values = np.stack(part["vector"].to_list()).astype(np.int64)
                    yield pd.DataFrame({"dim": [dim], "ids": [ids.tobytes()], "values": [values.tobytes()]})

    packed = vectors.mapInPandas(pack, "dim int, ids binary, values binary")
    return packed.withColumn("block", F.xxhash64("ids", "values"))


def best_in_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` best vectors in ``blocks``; vectors with its own id are left out."""
    high = np.stack([values.max(axis=0) for _, values in blocks])
    low = np.stack([values.min(axis=0) for _, values in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for i, (query, mine) in enumerate(zip(queries, own)):
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in np.argsort(-bounds[i], kind="stable"):
            if len(scores) == k and bounds[i, b] < scores[-1]:
                break
            other = blocks[b][0] != mine
            ids = np.concatenate([ids, blocks[b][0][other]])
            scores = np.concatenate([scores, (blocks[b][1] @ query)[other]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        yield mine, ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); ``is_query`` says which rows are
    queries. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``. Rows with the query's own id
    are no candidates, and a query given by several rows is answered once for each different vector.
    Vectors of different lengths never meet. Fewer candidates than ``k`` are all returned.
    """
    vectors = vectors.where("size(vector) > 0")
    blocks = settle(pack_blocks(vectors, BLOCK_ROWS), "blocks")
    queries = settle(pack_blocks(vectors.where(is_query).distinct().coalesce(1 + vectors.where(is_query).count() // QUERY_ROWS), QUERY_ROWS), "queries")
    shards = 1 + blocks.count() // TASK_BLOCKS
    # Every group of queries goes once to each shard of blocks.
    asked = queries.select("dim", F.col("block").alias("group"), "ids", "values", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    offered = blocks.withColumn("shard", F.pmod("block", F.lit(shards)).cast("int")).join(
        queries.select("dim", F.col("block").alias("group")), "dim"
    )

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(offered):
            read_block = lambda r: (np.frombuffer(r.ids, np.int64), np.frombuffer(r.values_, np.int64).reshape(-1, r.dim))
            blocks = [read_block(r) for r in offered.rename(columns={"values": "values_"}).itertuples()]
            own, queries = read_block(next(asked.rename(columns={"values": "values_"}).itertuples()))
            for query, (mine, ids, scores) in enumerate(best_in_blocks(queries, own, blocks, k)):
                rows += [(mine, query, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(rows, columns=["query_id", "row", "id", "score"]).astype("int64").assign(group=asked["group"].iloc[0] if len(asked) else 0)

    keys = ["dim", "group", "shard"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id long, row long, id long, score long, group long")
    rank = F.row_number().over(Window.partitionBy("group", "row", "query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, with components in steps of 1/256."""
    rows = read(spark, folder, "embeddings").where("vec_id is not null and embedding is not null")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.forall("embedding", number))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = usable.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
