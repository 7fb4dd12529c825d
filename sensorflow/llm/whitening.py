"""Whiten embeddings: uncorrelated components of variance one, by shifted Cholesky QR.

The centred rows A are never gathered. A pass over them gives their Gram matrix, which has one
row and column per dimension. Its Cholesky factor R turns them into rows Q = A / R that are closer
to orthonormal. Further passes repeat this on Q, each row being solved again from the stored ones,
until Q is orthonormal. Where a Gram matrix is nearly singular, a small shift of its diagonal keeps
the factor stable. The composed factors have the singular values and right singular vectors of A,
without squaring its condition number as a covariance matrix does.

Vectors are rounded down to multiples of ``1 / SCALE`` and every distinct rounded vector counts
once, so that copies do not pull the components towards them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.stored import stored

SCALE = 256
MOST_PASSES = 6
_NEAR = 1e-12
#: A Gram matrix whose smallest eigenvalue is below this part of the largest is shifted.
_SINGULAR, _SHIFT = 1e-9, 1e-13
_ROUNDING = 64 * np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know: counts over distinct vectors, and components by variance.

    ``components`` has one column of length one per component, ``variances`` their variances in
    squared steps of ``1 / SCALE``. ``identity_error`` is the largest difference between the
    measured covariance of the whitened vectors and the identity matrix.
    """

    rows: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


def finite(vector: str) -> str:
    """SQL condition: the vector is there, and so are all its entries, none of them infinite."""
    return f"{vector} is not null and forall({vector}, c -> c is not null and not isnan(c) and abs(c) < double('inf'))"


def _rounded(vector: str) -> Column:
    return F.expr(f"transform({vector}, c -> floor(cast(c as double) * {SCALE}))")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(values) == width * len(column):
        return values.reshape(len(column), width)
    filled = np.zeros((len(column), width), np.int64)
    for row, part in enumerate(np.split(values, ends[:-1])):
        filled[row, : len(part)] = part[:width]
    return filled


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows / R`` for every upper triangular factor R in turn."""
    for r in factors:
        solved = np.empty_like(rows)
        for j in range(len(r)):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
        rows = solved
    return rows


def _gram(vectors: DataFrame, means: np.ndarray, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all centred vectors after ``change``. Each task sends one matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = change(_matrix(batch.column(0), len(means)) - means)
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            cells = [pa.array(np.arange(total.size)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(cells, ["cell", "value"])

    sums = vectors.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r.value for r in sorted(sums.collect(), key=lambda r: r.cell)])
    return values.reshape(int(len(values) ** 0.5), -1)


def _triangular_factor(vectors: DataFrame, means: np.ndarray) -> np.ndarray:
    """A matrix with the singular values and right singular vectors of the centred rows."""
    factors: list[np.ndarray] = []
    composed = np.eye(len(means))
    for _ in range(MOST_PASSES):
        gram = _gram(vectors, means, lambda rows, factors=tuple(factors): _solved(rows, factors))
        values, directions = np.linalg.eigh(gram)
        # Dimensions without variance stay zero in every pass; the others become orthonormal.
        if values[-1] <= 0 or np.all((np.abs(values - 1) < _NEAR * len(means)) | (values < _NEAR**2)):
            break
        shift = _SHIFT * len(means) * values[-1] if values[0] < _SINGULAR * values[-1] else 0.0
        factors.append(np.linalg.cholesky(gram + shift * np.eye(len(means))).T)
        composed = factors[-1] @ composed
    # What the last pass left short of orthonormal belongs to the factor.
    return np.sqrt(np.maximum(values, 0))[:, None] * directions.T @ composed


def fit(vectors: DataFrame, most_components: int, vector_col: str = "embedding") -> Whitening:
    """Find up to ``most_components`` components of the distinct vectors, by falling variance.

    Rows whose vector is null or holds null, NaN or infinite entries are left out. Vectors shorter
    than the longest count as filled up with zeros. Directions without variance are no components,
    so fewer than asked may be found, and none in an empty table. Only matrices with one row and
    column per dimension reach the driver.
    """
    rounded = vectors.where(finite(vector_col)).select(_rounded(vector_col).alias("x"))
    width = rounded.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    distinct = stored(rounded.select(filled.alias("x")).distinct(), "distinct-vectors")
    rows = distinct.count()
    entries = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19, 0)")).alias("sum"))
    sums = tuple(int(r["sum"]) for r in sorted(entries.collect(), key=lambda r: r.pos))
    model = Whitening(rows, sums, np.empty((width, 0)), np.empty(0), 0.0, 0.0)
    if not width:
        return model
    _, singular, directions = np.linalg.svd(_triangular_factor(distinct, model.means))
    count = min(most_components, int((singular > _ROUNDING * width * singular[0]).sum()))
    components, variances = directions[:count].T, singular[:count] ** 2 / rows
    if not count:
        return model
    scaled = components / np.sqrt(variances)
    moments = _gram(distinct, model.means, lambda centred: np.c_[centred @ scaled, np.ones(len(centred))]) / rows
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    error = float(np.abs(covariance - np.eye(count)).max())
    return Whitening(rows, sums, components, variances, float((singular**2).sum()) / rows, error)


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Per row the sum of ``(rows * x - sums) ** 2``, exactly; null if it exceeds a long."""
    bound = model.rows * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
    exact = np.int64 if x.size == 0 or bound * bound * x.shape[1] < 1 << 63 else object
    apart = x.astype(exact) * model.rows - np.array(model.sums, exact)
    return pa.array([int(s) if s < 1 << 63 else None for s in (apart * apart).sum(axis=1)], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``, one double per component, and ``deviation`` to every usable row.

    ``deviation`` is the squared distance from the mean in steps of ``1 / (SCALE * rows)``, an
    exact integer, or null beyond the range of a long. The same rows as in ``fit`` are left out.
    Repeated rows stay. Input columns named like a result are replaced.
    """
    kept = vectors.drop("whitened", "deviation")
    names = [*kept.columns, "whitened", "deviation"]
    means, scaled = model.means, model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(batch.num_columns - 1), len(means))
            whitened = (x - means) @ scaled
            ends = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, _deviations(x, model)], names)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    schema = f"{columns}, whitened array<double>, deviation long"
    return kept.where(finite(vector_col)).select("*", _rounded(vector_col).alias("__x")).mapInArrow(project, schema)
