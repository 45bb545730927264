"""Searches of a set of query vectors against all vectors, block by block.

Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks is one unit of work with its own best results; the best of those are the
answer.  No task ever holds more than one block of each side.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4_096
VECTOR_BLOCK = 8_192
# Queries scored together inside a task, which bounds the matrix of scores.
QUERIES_TOGETHER = 256


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of rows whose vector is not null or empty and has only finite components.  Repeated rows count once."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)\
        .select(F.col(key).cast("long").alias("id"), values.alias("vector")).distinct()


def best_by_blocks(queries: DataFrame, vectors: DataFrame, count: int, score_type: str,
                   search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The ``count`` highest scores of each query: query_id, rank, vec_id, score.

    ``search`` gets a block of each side and returns query_id, vec_id and score
    of the best results between them.  Ties go to the smaller vec_id.  Vectors
    are only compared with vectors of the same length.
    """
    sizes = [max(1, ceil(side.count() / most)) for side, most in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK))]
    length = F.size("vector").alias("length")

    def dealt(side: DataFrame, own: str, other: str, blocks: int, others: int) -> DataFrame:
        return side.select("*", length, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(queries, "query_block", "vector_block", sizes[0], sizes[1])
    right = dealt(vectors, "vector_block", "query_block", sizes[1], sizes[0])
    block = ["length", "query_block", "vector_block"]

    def searched(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(q, v)

    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(
        searched, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)
