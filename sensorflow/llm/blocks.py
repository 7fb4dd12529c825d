"""Search blocks: a set of queries against all rows, each block of both in one task.

Rows and queries are dealt into blocks of bounded size, and every pair of a row block and a query
block meets in one task, whatever the numbers of both. A task returns the best rows of its block
for each query; these are merged by a ranked window, of which Spark keeps only the first ranks
before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096

#: Finds, for query vectors against the vectors of one block, the positions and scores of the
#: best rows. Arguments: rows, row ids, queries, query ids. Result: for each query, both arrays.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable(vector: str) -> str:
    """SQL condition: the vector and all its components are there and finite."""
    return f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"


def vectors_of(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def best_rows(vectors: DataFrame, queries: DataFrame, k: int, search: BlockSearch, score_type: str) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``.

    Both have ``id`` (a number) and ``vector``; query ids are distinct. Vectors are compared with
    those of equal length only. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    ties by the smaller id.
    """
    row_blocks = max(1, math.ceil(vectors.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # The block is drawn before the row is copied, so that all its copies are in one block.
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias(own)
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        placed = df.select("id", "vector", F.size("vector").alias("length"), block)
        return placed.withColumn(other, copies).groupBy("length", "rows", "queries")

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        parts: list = []
        if len(rows) and len(asked):
            ids, asked_ids = (t["id"].to_numpy() for t in (rows, asked))
            found = search(vectors_of(rows["vector"]), ids, vectors_of(asked["vector"]), asked_ids)
            parts = [(np.full(len(at), q), ids[at], score) for q, (at, score) in zip(asked_ids, found, strict=True)]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, out_types, strict=True)], ["query_id", "vec_id", "score"])

    out_types = [pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()]
    found = (
        dealt(vectors, "rows", row_blocks, "queries", query_blocks)
        .cogroup(dealt(queries, "queries", query_blocks, "rows", row_blocks))
        .applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]
