"""Exact medians of weighted values, for groups of any size.

Spark's exact percentile gathers all distinct values of a group in one task. Here the values of a
group are cut into ranges, a running count over the ranges finds which values hold the middle
places, and only those are aggregated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.prefix import MAX_BUCKET_ROWS, Running, running


def equal_ranges(
    low: float | None, high: float | None, rows: int, rows_per_range: int = MAX_BUCKET_ROWS
) -> Callable[[str], Column]:
    """Cut the numbers from ``low`` to ``high`` into ranges that hold ``rows_per_range`` of ``rows``
    on average. Returns a function that gives the range of a column's value; numbers beyond the
    ends have a range of their own on each side."""
    parts = -(-rows // rows_per_range)
    if parts < 2 or low == high:
        return lambda value: F.lit(0)
    # Without a null range, joins on it add no filter, and plans that share an input read it once.
    return lambda value: F.coalesce(
        F.width_bucket(F.col(value), F.lit(float(low)), F.lit(float(high)), F.lit(parts)), F.lit(0)
    )


def medians(counts: DataFrame, keys: list[str], value: str, weight: str, bucket: Column, name: str) -> DataFrame:
    """``(*keys, name)``: the median of each group's values, each counted ``weight`` times.

    With an even number of values it is the mean of the middle two. ``bucket`` must not decrease
    along ``value``; the values of one group and bucket are sorted by one task. Groups with a null
    key have no median.
    """
    upto, total = Running("__upto", "sum", F.col(weight)), Running("__total", "sum", F.col(weight), whole=True)
    complete = counts.where(" and ".join(f"`{key}` is not null" for key in keys))
    placed = running(complete, keys, [value], bucket, [upto, total])
    lower, upper = [F.min(F.when(F.col("__upto") > F.expr(place), F.col(value))) for place in ("(__total - 1) div 2", "__total div 2")]
    return placed.groupBy(*keys).agg((lower * 0.5 + upper * 0.5).alias(name))
