"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits space by the plane between the centres of two groups of a
random sample.  Every vector belongs to one leaf of each tree.  A query walks
down all trees at once: one priority queue holds the branches not taken, the
one whose plane is nearest first, until the leaves it has reached hold
``SHARE`` times as many rows as the table.  The candidates in these leaves are
then ranked by their exact inner products.

The trees are learned from a bounded sample; every row is indexed.  Vectors
whose neighbours are scarcely nearer than the rest, as in random data, need a
large share; clustered ones a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from rollbook.llm.tables import embeddings
from rollbook.llm.vector_blocks import QUERIES_TOGETHER, best_by_blocks, matrix, usable_vectors

NEIGHBOURS = 20
TREES = 12
DEPTH = 7
SHARE = 0.9
SAMPLE_ROWS = 20_000
SMALLEST_SPLIT = 32


class Node(NamedTuple):
    """A split with its two children, or a leaf with the share of the sample that it holds."""

    normal: np.ndarray | None
    offset: float
    above: int
    below: int
    share: float


class Forest:
    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.nodes: list[Node] = []
        self.random = np.random.default_rng(seed)
        self.roots = [self._grow(sample, DEPTH, len(sample)) for _ in range(TREES)]

    def _grow(self, rows: np.ndarray, depth: int, total: int) -> int:
        at = len(self.nodes)
        self.nodes.append(Node(None, 0.0, -1, -1, len(rows) / max(1, total)))
        if depth and len(rows) >= SMALLEST_SPLIT:
            centres = rows[self.random.choice(len(rows), 2, replace=False)]
            for _ in range(4):
                normal, offset = centres[0] - centres[1], ((centres[0] ** 2).sum() - (centres[1] ** 2).sum()) / 2
                side = rows @ normal > offset
                if side.all() or not side.any():
                    break
                centres = np.stack([rows[side].mean(0), rows[~side].mean(0)])
            if not side.all() and side.any():
                length = np.linalg.norm(normal)
                above, below = self._grow(rows[side], depth - 1, total), self._grow(rows[~side], depth - 1, total)
                self.nodes[at] = Node(normal / length, offset / length, above, below, 0.0)
        return at

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), dtype=np.int32)
        for tree, root in enumerate(self.roots):
            open_nodes = [(root, np.arange(len(vectors)))]
            while open_nodes:
                at, rows = open_nodes.pop()
                node = self.nodes[at]
                if node.normal is None:
                    out[rows, tree] = at
                elif len(rows):
                    side = vectors[rows] @ node.normal > node.offset
                    open_nodes += [(node.above, rows[side]), (node.below, rows[~side])]
        return out

    def probes(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves that each query looks into, nearest first over all trees."""
        splits = [i for i, n in enumerate(self.nodes) if n.normal is not None]
        distances = np.zeros((len(vectors), len(self.nodes)))
        if splits:
            distances[:, splits] = vectors @ np.stack([self.nodes[i].normal for i in splits]).T - [self.nodes[i].offset for i in splits]
        return [self._probe(d.tolist()) for d in distances]

    def _probe(self, distance: list[float]) -> list[int]:
        queue = [(0.0, root) for root in self.roots]
        heapify(queue)
        found, share = [], 0.0
        while queue and share < SHARE:
            far, at = heappop(queue)
            node = self.nodes[at]
            while node.normal is not None:
                d = distance[at]
                at, other = (node.above, node.below) if d > 0 else (node.below, node.above)
                heappush(queue, (max(far, abs(d)), other))
                node = self.nodes[at]
            found.append(at)
            share += node.share
        return found


def learn_forest(vectors: DataFrame) -> Forest | None:
    """A forest from at most SAMPLE_ROWS vectors, chosen by a hash of their ids; None for an empty table.

    Vectors of another length than the first one sampled are left out of the sample.
    """
    rows = [r[0] for r in vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()]
    return Forest(np.array([r for r in rows if len(r) == len(rows[0])])) if rows else None


def leaf_scores(q: pd.DataFrame, v: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best candidates of each query in a block, by exact inner product; ties go to smaller ids."""
    v = v.sort_values("id", kind="stable")
    ids, vectors, queries = v["id"].to_numpy(), matrix(v["vector"]), matrix(q["vector"])
    leaves = np.stack(v["leaves"].to_numpy())
    order = np.argsort(leaves.ravel(), kind="stable")
    names, first = np.unique(leaves.ravel()[order], return_index=True)
    rows_of = dict(zip(names.tolist(), np.split(order // leaves.shape[1], first[1:])))
    out = []
    for start in range(0, len(q), QUERIES_TOGETHER):
        part = queries[start:start + QUERIES_TOGETHER]
        scores = np.full((len(part), len(ids)), -np.inf)
        askers: dict[int, list[int]] = {}
        for i, probes in enumerate(q["probes"].iloc[start:start + QUERIES_TOGETHER]):
            for leaf in probes.tolist():
                askers.setdefault(leaf, []).append(i)
        for leaf, asking in askers.items():
            if (rows := rows_of.get(leaf)) is not None:
                scores[np.ix_(asking, rows)] = part[asking] @ vectors[rows].T
        own = q["id"].to_numpy()[start:start + QUERIES_TOGETHER]
        scores[own[:, None] == ids[None, :]] = -np.inf
        for query, number, row in zip(part, own, scores):
            least = np.partition(row, len(row) - count)[len(row) - count] if len(row) > count else -np.inf
            # Products of whole blocks may differ in the last bit; equal vectors get equal scores here.
            near = np.flatnonzero((row >= least - 1e-9 * abs(least) if least > -np.inf else row > least) & (row > -np.inf))
            exact = (vectors[near] * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:count]
            out.append(pd.DataFrame({"query_id": number, "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(out)


def approximate_neighbours(queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id, score: each query's nearest vectors found, by inner product.

    Both inputs have (id, vector) as ``usable_vectors`` returns them.  Vectors of
    the length that most of the sample has are searched; a vector is never its
    own neighbour.
    """
    forest = learn_forest(vectors)
    size = len(forest.nodes[forest.roots[0]].normal) if forest and forest.nodes[forest.roots[0]].normal is not None else None

    @F.pandas_udf(ArrayType(IntegerType()))
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series(list(forest.leaves(matrix(column))) if len(column) else [], dtype=object)

    @F.pandas_udf(ArrayType(IntegerType()))
    def probes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series(forest.probes(matrix(column)) if len(column) else [], dtype=object)

    fitting = F.lit(True) if size is None else F.size("vector") == size
    return best_by_blocks(queries.where(fitting).withColumn("probes", probes("vector")),
                          vectors.where(fitting).withColumn("leaves", leaves("vector")), count, "double",
                          lambda q, v: leaf_scores(q, v, count))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours found for every twentieth vector among all embeddings; zero vectors take no part."""
    vectors = usable_vectors(embeddings(spark, base_dir), "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    return approximate_neighbours(vectors.where("id % 20 = 0"), vectors)
