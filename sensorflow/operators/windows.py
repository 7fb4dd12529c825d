"""Keyed time windows over tables: tumbling event-time and processing-time windows.

Windows are epoch-aligned and half-open, ``[k * size, (k + 1) * size)``. Event times are epoch
seconds in a ``long`` column; window starts are computed with integer arithmetic, which keeps the
grouping key a plain ``long`` inside whole-stage code generation. Aggregates are built-ins, so
Spark aggregates partially before the shuffle and a key with many rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start_seconds(ts: Column, size_seconds: int) -> Column:
    """Start, in epoch seconds, of the tumbling window holding instant ``ts`` seconds."""
    return ts - F.pmod(ts, F.lit(int(size_seconds)))


def tumbling_counts(
    readings: DataFrame, size_seconds: int = 15, key: str = "id", ts: str = "ts"
) -> DataFrame:
    """Rows per key and event-time window: ``(key, window_start, window_end, n)``.

    Rows without an event time belong to no window and are left out. Late rows count like any
    other; lateness is handled by :mod:`sensorflow.operators.lateness`.
    """
    start = window_start_seconds(F.col(ts), size_seconds)
    grouped = (
        readings.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), start.alias("__start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grouped.select(
        F.col(key),
        F.timestamp_seconds("__start").alias("window_start"),
        F.timestamp_seconds(F.col("__start") + F.lit(int(size_seconds))).alias("window_end"),
        F.col("n"),
    )


def tumbling_end_counts(
    readings: DataFrame, size_seconds: int = 15, key: str = "id", ts: str = "ts"
) -> DataFrame:
    """Rows per key and event-time window, with the window end in epoch milliseconds."""
    start = window_start_seconds(F.col(ts), size_seconds)
    grouped = (
        readings.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), ((start + F.lit(int(size_seconds))) * 1000).alias("window_end_ms"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grouped.select(key, "window_end_ms", "n")


def processing_time_counts(
    readings: DataFrame, size: str = "15 seconds", key: str = "id", clock: str = "arrival_time"
) -> DataFrame:
    """Rows per key and window of processing time (the time each row reached the system).

    Every row counts, whether or not it carries an event time.
    """
    grouped = readings.groupBy(F.col(key), F.window(F.col(clock), size).alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grouped.select(
        F.col(key),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("n"),
    )


def window_sums_first_ts(
    readings: DataFrame,
    size_seconds: int = 15,
    key: str = "id",
    ts: str = "ts",
    value: str = "temperature",
    order: str = "seq",
) -> DataFrame:
    """Per key and window: the value sum, and the event time of the first arrived row.

    The sum skips nulls (null when all are null) and is NaN when any value is NaN.
    """
    start = window_start_seconds(F.col(ts), size_seconds)
    grouped = (
        readings.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), start.alias("__start"))
        .agg(
            F.min_by(F.col(ts), F.col(order)).alias("first_ts"),
            F.sum(F.col(value)).alias(value),
        )
    )
    return grouped.select(
        F.col(key),
        F.timestamp_seconds("__start").alias("window_start"),
        F.col("first_ts"),
        F.col(value),
    )
