"""Approximate nearest neighbours by stable projections in a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights. Such projections are 2-stable:
the squared distance between two projected vectors, divided by their true squared distance, has a
chi-square distribution. Each block of vectors is kept in a kd-tree over the projected points. A
query opens the tree's leaves from the nearest on and verifies the exact scores of the points it
meets. It stops when a point as near as the k-th best found would, with the wanted confidence,
have been met already.

The score is the inner product. One added component gives all vectors of a block the same length,
after which the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.blocks import best_first, best_rows, usable

#: Projected dimensions; even, which gives the chi-square distribution a closed form.
DIMENSIONS = 8
#: Chance that a neighbour has been met when the search stops.
CONFIDENCE = 0.95
_LEAF = 64
#: Leaves opened between two stopping tests.
_LEAVES = 8


def chi_square_quantile(chance: float, degrees: int) -> float:
    """The value that a chi-square variable with even ``degrees`` stays below with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < chance else (low, x)
    return high


class ProjectedTree:
    """A kd-tree whose leaves are ranges of points, each with its bounding box."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.starts: list[int] = []
        self._split(points, 0, len(points))
        self.points = points[self.order]
        self.ends = [*self.starts[1:], len(points)]
        self.low = np.minimum.reduceat(self.points, self.starts)
        self.high = np.maximum.reduceat(self.points, self.starts)

    def _split(self, points: np.ndarray, start: int, end: int) -> None:
        if end - start <= _LEAF:
            self.starts.append(start)
            return
        own = self.order[start:end]
        axis = np.ptp(points[own], axis=0).argmax()
        middle = (end - start) // 2
        self.order[start:end] = own[np.argpartition(points[own, axis], middle)]
        self._split(points, start, start + middle)
        self._split(points, start + middle, end)

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Least squared distance from a point to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def projected_search(
    rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, confidence: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query ``k`` rows with nearly the largest inner products, without rows of its id."""
    rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    squares = (rows**2).sum(axis=1)
    radius = math.sqrt(squares.max())
    weights = np.random.default_rng(len(rows.T)).normal(size=(rows.shape[1] + 1, DIMENSIONS))
    lifted = np.sqrt(np.maximum(0, radius**2 - squares))
    tree = ProjectedTree(rows @ weights[:-1] + lifted[:, None] * weights[-1])
    rows, ids = rows[tree.order], ids[tree.order]
    bound = chi_square_quantile(confidence, DIMENSIONS)
    scaled = queries * (radius / np.linalg.norm(queries, axis=1))[:, None]
    results = []
    for query, length, point, own in zip(queries, np.linalg.norm(queries, axis=1), scaled @ weights[:-1], query_ids, strict=True):
        to_leaf = tree.leaf_distances(point)
        leaves = np.argsort(to_leaf)
        at, scores, reach = np.empty(0, np.int64), np.empty(0), np.inf
        for i in range(0, len(leaves), _LEAVES):
            if to_leaf[leaves[i]] > reach:
                break
            met = np.concatenate([np.arange(tree.starts[x], tree.ends[x]) for x in leaves[i : i + _LEAVES]])
            if reach < np.inf:
                met = met[((tree.points[met] - point) ** 2).sum(axis=1) <= reach]
            met = met[ids[met] != own]
            at, scores = np.append(at, met), np.append(scores, rows[met] @ query)
            best = best_first(scores, ids[at], k)
            at, scores = at[best], scores[best]
            if len(at) == k:
                reach = bound * 2 * radius * max(0.0, radius - scores[-1] / length)
        results.append((tree.order[at], scores))
    return results


def nearest(
    vectors: DataFrame, is_query: Column, k: int, confidence: float = CONFIDENCE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """About the ``k`` rows with the largest inner product with each query, of all other rows.

    Every row is indexed. Scores are exact, in double precision. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, ties by the smaller id. Rows with a null id, a null, empty
    or zero vector, or a null or non-finite component take no part. Rows with a query's id are its
    own, so they are no candidates; if several rows have the id of a query, the least vector
    asks. Other repeated rows are all candidates.
    """
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.expr(f"{usable(f'`{vector_col}`')} and exists(`{vector_col}`, x -> x != 0)"))
        .withColumn("__asks", F.coalesce(is_query, F.lit(False)))
        .select("__asks", F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    )
    queries = rows.where("__asks").groupBy("id").agg(F.min("vector").alias("vector"))
    return best_rows(rows, queries, k, lambda *block: projected_search(*block, k, confidence), "double")
