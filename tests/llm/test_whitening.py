import math
import random
from fractions import Fraction

import numpy as np
import pytest

from sensorflow.llm import queries, whitening


def plain_whitening(vectors):
    """Distinct rounded vectors, their exact sums, and the covariance matrix."""
    usable = [v for v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(math.floor(256 * np.float64(c)) for c in v) for v in usable})
    sums = [sum(column) for column in zip(*distinct, strict=True)]
    centred = np.array([[float(Fraction(len(distinct) * x - s, len(distinct))) for x, s in zip(v, sums, strict=True)] for v in distinct])
    return len(distinct), sums, centred.T @ centred / len(distinct)


def embeddings(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def made_up_vectors(count=400, width=7):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) * [1, 2, 3, 1, 1, 0.1, 5] + 3
    vectors = [[float(np.float32(c)) for c in v] for v in mixed]
    odd = [None, [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width, [-0.0] * width, [0.0] * width]
    return vectors + vectors[:50] + [vectors[0]] * 300 + odd


def test_query_equals_an_eigendecomposition_on_one_machine(spark, scratch):
    vectors = made_up_vectors()
    embeddings(spark, vectors).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, scratch).collect()
    n, sums, covariance = plain_whitening(vectors)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == 4 * (len(vectors) - 4)
    signs = {}
    for r in rows:
        x = [math.floor(256 * np.float64(c)) for c in vectors[r.vec_id]]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        k = r.component - 1
        expected = (np.array(x) - np.array(sums) / n) @ directions[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, 1 if abs(r.whitened - expected) < 1e-6 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_small_components_beside_large_ones_stay_exact(spark):
    rng = random.Random(6)
    large, small = 3_000_000, 5
    vectors = [[rng.randrange(-large, large) / 256, rng.randrange(-small, small) / 256, 1.0] for _ in range(500)]
    vectors = [[a, b, c] for a, b, c in vectors if np.float32(a) == a]
    model = whitening.fit(embeddings(spark, vectors), 4)
    values = np.linalg.eigvalsh(plain_whitening(vectors)[2][:2, :2])[::-1]
    assert model.components.shape == (3, 2)
    assert model.variances == pytest.approx(values, rel=1e-4)
    assert model.identity_error < 1e-6


def test_fewer_vectors_than_dimensions(spark):
    vectors = [[float(i == j) for j in range(9)] for i in range(3)]
    model = whitening.fit(embeddings(spark, vectors), 4)
    assert model.components.shape == (9, 2)
    assert model.identity_error < 1e-9


def test_odd_tables_have_defined_results(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3, [[]]):
        df = embeddings(spark, vectors)
        model = whitening.fit(df, 4)
        assert len(model.variances) == 0
        assert whitening.whiten(df, model).count() == len([v for v in vectors if v is not None])
    uneven = embeddings(spark, [[1.0], [1.0, 0.0], [0.0, 3.0], [2.0]])
    assert whitening.fit(uneven, 4).rows == 3


def test_other_columns_stay(spark):
    df = spark.createDataFrame([([1.0, 0.0], "a", 1), ([0.0, 1e30], "b", 2)], "embedding array<float>, whitened string, label int")
    got = whitening.whiten(df, whitening.fit(df, 1))
    assert got.columns == ["embedding", "label", "whitened", "deviation"]
    assert [r.deviation for r in got.collect()] == [None, None]
