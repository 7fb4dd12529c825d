"""Skew-safe running aggregates in a given order, per key.

A running aggregate in order (``sum(x) OVER (PARTITION BY key ORDER BY seq)``) puts every row of
a key into one task. When one key holds a large share of the rows, that task holds it too. This
module computes the same result as a two-level parallel prefix scan:

1. Rows are cut into buckets by ranges of the order column, so one (key, bucket) holds at most
   ``width`` rows whatever the key's share of the table.
2. A window over (key, bucket) gives each row its running value inside its bucket.
3. One row per (key, bucket) holds the bucket's total; a window over this small table gives each
   bucket the total of all earlier buckets of its key (the carry).
4. The carry is joined back on (key, bucket) and combined with the in-bucket value.

The big input is shuffled once, by (key, bucket). The bucket totals are a grouped aggregate that
Spark combines partially before its shuffle, and only the small carry table moves again.
Aggregates must be associative: sum, count, max and min (max and min also work on structs,
which gives running arg-max and arg-min).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default number of order-column units per bucket. With a unique order column this bounds the
#: rows of one (key, bucket) and hence the rows one window task sorts.
DEFAULT_BUCKET_WIDTH = 1 << 20

#: Bounds of the rows per bucket chosen by :func:`bucket_width_for`.
MAX_BUCKET_ROWS = 1 << 20
MIN_BUCKET_ROWS = 1 << 12

_BUCKET = "__bucket"
_KEY = "__key"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` in order, named ``name``.

    ``inclusive`` counts the current row; otherwise only rows strictly before it count. With
    ``whole``, every row gets the aggregate over all rows of its key.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True
    whole: bool = False


def _aggregate(kind: str, expr: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"unsupported running aggregate: {kind}")


def _merge(kind: str, expr: Column) -> Column:
    return F.sum(expr) if kind in ("sum", "count") else _aggregate(kind, expr)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return (
            F.when(carry.isNull(), local)
            .when(local.isNull(), carry)
            .otherwise(carry + local)
        )
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def bucket_by_width(order_col: str, width: int) -> Column:
    """Bucket number of a numeric order column: ``floor(order / width)``."""
    return F.floor(F.col(order_col) / F.lit(int(width)))


def bucket_width_for(
    df: DataFrame, order_col: str, rows_per_bucket: int = MAX_BUCKET_ROWS, spread: bool = False
) -> int:
    """A bucket width giving about ``rows_per_bucket`` rows per bucket on average.

    Keyed scans keep buckets large, so the carry table (one row per key and bucket) stays small.
    A scan without keys has one bucket per task; with ``spread`` its buckets shrink until there
    are at least four per core of the cluster (never below 2^12 rows), so it runs on every core.
    Widths follow the middle 98% of the values, so a few values far off leave the buckets of all
    others as they are. Reads the order column once, in a small aggregate job.
    """
    row = df.agg(
        F.percentile_approx(order_col, [0.01, 0.99], 1000).alias("ends"), F.count(order_col).alias("n")
    ).first()
    if row is None or row["n"] == 0:
        return DEFAULT_BUCKET_WIDTH
    rows = int(row["n"])
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_bucket = min(rows_per_bucket, max(MIN_BUCKET_ROWS, rows // (4 * cores)))
    low, high = row["ends"]
    span = int(high) - int(low) + 1
    buckets = max(1, -(-rows // rows_per_bucket))
    return max(1, -(-span // buckets))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    specs: list[Running],
) -> DataFrame:
    """Add one column per spec holding its running aggregate per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for instance a range of the first
    order column). The keys travel as one struct column, which is never null and compares null
    fields as equal, so rows with null keys are kept and the carry joins back on plain columns:
    the windowed rows keep their (key, bucket) partitioning and only the carry table moves. The
    result has every input row once, with the input columns and the new ones.
    """
    base_cols = df.columns
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    data = df.withColumn(_KEY, key).withColumn(_BUCKET, bucket)
    part = [_KEY, _BUCKET]
    order_cols = [F.col(c) for c in order]

    in_bucket = Window.partitionBy(*part).orderBy(*order_cols)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = []
    total_cols = []
    for i, spec in enumerate(specs):
        frame = upto if spec.inclusive else before
        if not spec.whole:
            local_cols.append(_aggregate(spec.kind, spec.expr).over(frame).alias(f"__loc{i}"))
        total_cols.append(_aggregate(spec.kind, spec.expr).alias(f"__tot{i}"))
    local = data.select("*", *local_cols)

    # Bucket totals: one row per (key, bucket), aggregated partially before their shuffle.
    totals = data.groupBy(*part).agg(*total_cols)
    buckets = Window.partitionBy(_KEY).orderBy(F.col(_BUCKET))
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    every = buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = totals.select(
        *part,
        *[
            _merge(spec.kind, F.col(f"__tot{i}")).over(every if spec.whole else earlier).alias(f"__carry{i}")
            for i, spec in enumerate(specs)
        ],
    )
    joined = local.join(carry, part, "inner")
    out = []
    for i, spec in enumerate(specs):
        carried = F.col(f"__carry{i}")
        value = carried if spec.whole else _combine(spec.kind, carried, F.col(f"__loc{i}"))
        out.append(value.alias(spec.name))
    # Keys come back out of their struct, so that the shuffle doesn't carry them twice.
    columns = [F.col(f"{_KEY}.{c}").alias(c) if c in keys else F.col(c) for c in base_cols]
    return joined.select(*columns, *out)
