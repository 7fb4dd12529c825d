"""Exact top-k search over weighted terms with MaxScore.

Vectors are read as documents with one integer weight for each term (dimension). Postings are
kept term by term, with the range of weights in the block, which bounds what a term can add to
any score. For each query the terms are ordered by that bound. With the k-th best score so far as
threshold, the last terms whose bounds together cannot lift a document over it are non-essential:
the essential terms are traversed for all documents, and the others are probed, a few at a time,
only for documents that can still reach the threshold.

Negative weights need no special case: a term counts from the least it can add to a score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.blocks import best_first, best_rows, usable

#: Documents scored in full to get a first threshold.
_FIRST = 512
#: Non-essential terms probed before the remaining documents are weighed again.
_PROBES = 8


def _number_type(rows: np.ndarray, queries: np.ndarray) -> type:
    """The fastest type in which all scores and partial sums are exact integers."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def max_score(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` rows with the largest inner product for each query, without rows of its id."""
    exact = _number_type(rows, queries)
    postings = np.ascontiguousarray(rows.T, exact)
    least, most = postings.min(axis=1), postings.max(axis=1)
    results = []
    for query, own in zip(queries.astype(exact), query_ids, strict=True):
        low = np.minimum(query * least, query * most)
        gain = np.maximum(query * least, query * most) - low
        terms = np.argsort(-gain, kind="stable")
        # What the terms from each position on can add at most.
        rest = np.append(np.cumsum((gain + low)[terms][::-1])[::-1], 0)
        at = np.arange(min(_FIRST, len(ids)))
        scores = query @ postings[:, : len(at)]
        at, scores = at[ids[at] != own], scores[ids[at] != own]
        first = best_first(scores, ids[at], k)
        at, scores = at[first], scores[first]
        if len(ids) > _FIRST:
            threshold = scores[-1] if len(scores) == k else None
            more, more_scores = _competitive(postings, query, terms, gain, rest, threshold)
            other = ids[more] != own
            at, scores = np.append(at, more[other]), np.append(scores, more_scores[other])
            first = best_first(scores, ids[at], k)
            at, scores = at[first], scores[first]
        results.append((at, scores.astype(np.int64)))
    return results


def _competitive(postings: np.ndarray, query: np.ndarray, terms: np.ndarray, gain: np.ndarray, rest: np.ndarray, threshold: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Documents after the first ones whose score reaches the threshold, with their scores."""
    if threshold is None:
        at = np.arange(_FIRST, postings.shape[1])
        return at, query @ postings[:, _FIRST:]
    # Essential terms: without a gain in any of them, no document reaches the threshold.
    floor = rest[0] - np.cumsum(gain[terms])
    split = min(len(terms), int(np.searchsorted(-floor, -threshold, side="right")) + 1)
    essential = terms[:split]
    scores = query[essential] @ postings[essential, _FIRST:]
    at = np.flatnonzero(scores + rest[split] >= threshold)
    scores, at = scores[at], at + _FIRST
    for start in range(split, len(terms), _PROBES):
        probed = terms[start : start + _PROBES]
        scores = scores + query[probed] @ postings[np.ix_(probed, at)]
        still = scores + rest[min(start + _PROBES, len(terms))] >= threshold
        at, scores = at[still], scores[still]
    return at, scores


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer scores of each query against all other rows.

    Components become ``floor(scale * x)``; the score is the inner product of these integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by the smaller id.
    Rows with a null id, a null or empty vector, or a null or non-finite component take no part.
    Rows with a query's id are its own, so they are no candidates; if several rows have the id of
    a query, the least vector asks. Other repeated rows are all candidates.
    """
    terms = (
        vectors.where(F.col(id_col).isNotNull() & F.expr(usable(f"`{vector_col}`")))
        .withColumn("__asks", F.coalesce(is_query, F.lit(False)))
        .select("__asks", F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("exact"))
        .select("__asks", "id", F.expr(f"transform(exact, x -> floor({int(scale)} * double(x)))").alias("vector"))
    )
    queries = terms.where("__asks").groupBy("id").agg(F.min("vector").alias("vector"))
    return best_rows(terms, queries, k, lambda *block: max_score(*block, k), "long")
