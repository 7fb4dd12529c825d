import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import blocks, neighbours, topk


def table(spark, seed, extra=()):
    """Clustered made-up vectors, with odd rows at the end."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 900)] + 0.5 * rng.normal(size=(900, 16))).round(2)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900 + i, vectors[5].tolist(), 1) for i in range(40)]
    return rows, spark.createDataFrame(rows + list(extra), "vec_id long, embedding array<double>, score int")


ODD = [(2000, None, 0), (2020, [float("nan")] * 16, 0), (2040, [None] * 16, 0), (2060, [float("inf")] * 16, 0), (2080, [], 0), (None, [1.0] * 16, 0), (2100, [1.0, 2.0], 0)]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(blocks, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(topk, "_FIRST", 64)


def plain_best(rows, k, score):
    """The best rows of each query by comparing all, ties by the smaller id."""
    found = []
    for q, a, _ in rows:
        if q % 20 == 0:
            best = sorted((-score(a, b), i) for i, b, _ in rows if i != q)[:k]
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(found)


def test_integer_top_k_matches_all_scores(spark):
    rows, vectors = table(spark, 1, ODD)

    def score(a, b):
        return int((np.floor(64 * np.array(a)).astype(int) * np.floor(64 * np.array(b)).astype(int)).sum())

    got = sorted(map(tuple, topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20).collect()))
    assert got == plain_best(rows, 20, score)
    assert topk.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_large_weights_stay_exact():
    rows = np.array([[2**40, 1], [2**40, 2], [0, -5]])
    (at, scores), = topk.max_score(rows, np.arange(3), np.array([[3, 1]]), np.array([9]), 2)
    assert at.tolist() == [1, 0] and scores.tolist() == [3 * 2**40 + 2, 3 * 2**40 + 1]


def test_neighbours_are_exactly_scored_and_mostly_found(spark):
    rows, vectors = table(spark, 2, [*ODD, (2120, [0.0] * 16, 0)])
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    expected = {(q, i): s for q, _, i, s in plain_best(rows, 20, lambda a, b: float(np.dot(a, b)))}
    by_id = {i: np.array(v) for i, v, _ in rows}
    assert all(abs(r.score - by_id[r.query_id] @ by_id[r.vec_id]) < 1e-9 for r in got)
    assert len(got) == len(expected)
    assert sum((r.query_id, r.vec_id) in expected for r in got) >= 0.9 * len(expected)


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-3)
