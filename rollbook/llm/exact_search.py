"""Exact top-k search by inner product, reading sorted lists from their ends.

For every dimension, the vectors' values form a sorted list.  A query reads a
list from the top where its own component is positive and from the bottom where
it is negative, so the largest contributions come first.  What has been read is
known; everything else in a list contributes at most what was read last and at
least what stands at the list's far end.  So each vector's score has a lower
and an upper bound after every step.  Once the upper bound of a vector is below
the k-th best lower bound it cannot be an answer; when few are left, their
scores are resolved in full.

Bounds of a whole block come from matrix products: reading to a value is the
same as clipping the components there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.tables import embeddings
from rollbook.llm.vector_blocks import QUERIES_TOGETHER, best_by_blocks, matrix, usable_vectors

NEIGHBOURS = 20
SCALE = 64
# Shares of each list that are read before bounds are compared.
DEPTHS = (0.25, 0.5)


def exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which all inner products of these whole numbers are exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def score_bounds(queries: np.ndarray, vectors: np.ndarray, ranked: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after reading a share of every list.  ``ranked``: each dimension sorted."""
    read = max(0, int(len(ranked) * depth) - 1)
    top, bottom = ranked[-1 - read], ranked[read]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    upper = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, bottom).T
    lower = up @ np.where(vectors >= top, vectors, ranked[0]).T + down @ np.where(vectors <= bottom, vectors, ranked[-1]).T
    return lower, upper


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` best other vectors of each query; ties go to smaller ids."""
    kind = exact_type(queries, vectors)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(kind)
    ranked = np.sort(vectors, axis=0)
    out = []
    for start in range(0, len(queries), QUERIES_TOGETHER):
        part = queries[start:start + QUERIES_TOGETHER].astype(kind)
        own = query_ids[start:start + QUERIES_TOGETHER]
        alive = own[:, None] != ids[None, :]
        for depth in DEPTHS if kind is not object and len(ids) > count + 1 else ():
            lower, upper = score_bounds(part, vectors, ranked, depth)
            lower[~alive] = -np.inf
            least = np.partition(lower, len(ids) - count, axis=1)[:, len(ids) - count]
            alive &= upper >= least[:, None]
        for query, number, left in zip(part, own, alive):
            rows = np.flatnonzero(left)
            scores = (vectors[rows] @ query).astype(np.int64)
            if len(rows) > count:  # all that tie with the last place, then the smallest ids of those
                least = np.partition(scores, len(rows) - count)[len(rows) - count]
                rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.argsort(-scores, kind="stable")[:count]
            out.append(pd.DataFrame({"query_id": number, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out)


def exact_neighbours(queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id, score: each query's highest inner products of floor(SCALE * x).

    Both inputs have (id, vector) as ``usable_vectors`` returns them; a vector is
    never its own neighbour.  Queries with no other vector have no rows.
    """
    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        return top_scores(q["id"].to_numpy(), np.floor(SCALE * matrix(q["vector"])),
                          v["id"].to_numpy(), np.floor(SCALE * matrix(v["vector"])), count)

    return best_by_blocks(queries, vectors, count, "long", search)


def embedding_exact_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact neighbours of every twentieth vector among all embeddings."""
    vectors = usable_vectors(embeddings(spark, base_dir), "vec_id", "embedding")
    return exact_neighbours(vectors.where("id % 20 = 0"), vectors)
