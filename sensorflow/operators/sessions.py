"""Event-time session windows per key: rows at most ``gap`` apart form one session.

Sessions are found as gaps and islands over intervals ``[first, last]`` sorted by start. An
interval opens a session when no earlier interval of its key exists or it starts more than
``gap`` after the largest earlier end; a running count of openings numbers the sessions, and a
grouped aggregate gives each session's start, end and size.

Work is spread so a key with a large share of rows does not load one task:

1. Intervals are cut into ranges of their start, and merged inside each (key, range) with one
   window: this is the only pass over all input rows, with one shuffle.
2. The local sessions, far fewer than the rows, are merged across ranges with the skew-safe
   prefix scan of :mod:`sensorflow.operators.prefix`.

A row is the interval ``[ts, ts]``; an open session carried by a stream is a longer one, so new
rows merge into it and may bridge two sessions. Rows exactly ``gap`` apart belong to one
session. A unique tie-break column makes the order total, so both scans see the same order.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running


def merge_intervals(
    intervals: DataFrame, gap: int, key: str = "id", first: str = "first", last: str = "last",
    count: str = "n", tie: str = "tie", bucket_width: int | None = None, held: ExitStack | None = None,
) -> DataFrame:
    """Merge intervals of each key closer than ``gap`` into sessions ``(key, first, last, n)``.

    ``tie`` must make (first, last, tie) unique within a key. Intervals are first merged inside
    each (key, range of ``first``) with one window and a grouped aggregate; only the resulting
    local sessions, far fewer than the input rows, go through the cross-range merge.

    That merge reads the local sessions four times. With ``held`` they are computed once, and kept
    until it is closed.
    """
    width = bucket_width or bucket_width_for(intervals, first)
    bucket = bucket_by_width(first, width)
    local = _merge_within_buckets(intervals, gap, key, first, last, count, tie, bucket)
    if held is not None:
        local = local.persist()
        held.callback(local.unpersist)
    return _merge_across(local, gap, key, first, last, count, bucket)


def _opens(prev: Column, start: Column, gap: int) -> Column:
    return F.when(prev.isNull() | (start - prev > F.lit(int(gap))), 1).otherwise(0)


def _merge_within_buckets(
    intervals: DataFrame, gap: int, key: str, first: str, last: str, count: str, tie: str,
    bucket: Column,
) -> DataFrame:
    ordered = Window.partitionBy(key, "__b").orderBy(first, last, tie)
    prev = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("__b", bucket).withColumn("__opens", _opens(prev, F.col(first), gap))
    numbered = marked.withColumn(
        "__local", F.sum("__opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "__b", "__local").agg(
        F.min(first).alias(first), F.max(last).alias(last), F.sum(count).alias(count)
    ).drop("__b", "__local")


def _merge_across(
    local: DataFrame, gap: int, key: str, first: str, last: str, count: str, bucket: Column,
) -> DataFrame:
    # Local sessions of one key do not overlap, so (first) is unique per key and orders them.
    prev = running(local, [key], [first], bucket, [Running("__prev", "max", F.col(last), False)])
    marked = prev.withColumn("__opens", _opens(F.col("__prev"), F.col(first), gap))
    numbered = running(marked, [key], [first], bucket, [Running("__session", "sum", F.col("__opens"))])
    return numbered.groupBy(key, "__session").agg(
        F.min(first).alias(first), F.max(last).alias(last), F.sum(count).alias(count)
    ).drop("__session")


def rows_as_intervals(
    readings: DataFrame, key: str = "id", ts: str = "ts", order: str = "seq"
) -> DataFrame:
    """Readings with an event time as one-row intervals ``(key, first, last, n, tie)``."""
    return readings.where(F.col(ts).isNotNull()).select(
        key,
        F.col(ts).alias("first"),
        F.col(ts).alias("last"),
        F.lit(1).cast("long").alias("n"),
        F.struct(F.lit(1).alias("kind"), F.col(order).alias("at")).alias("tie"),
    )


def session_frame(sessions: DataFrame, gap_seconds: int, key: str = "id") -> DataFrame:
    """Sessions as ``(key, session_start, session_end, n)``; the end is last time + gap."""
    return sessions.select(
        key,
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds(F.col("last") + F.lit(int(gap_seconds))).alias("session_end"),
        F.col("n").cast("long").alias("n"),
    )


def session_counts(
    readings: DataFrame, gap_seconds: int = 10, key: str = "id", ts: str = "ts",
    order: str = "seq", bucket_width: int | None = None,
) -> DataFrame:
    """``(key, session_start, session_end, n)`` per session of readings with an event time."""
    intervals = rows_as_intervals(readings, key, ts, order)
    merged = merge_intervals(intervals, gap_seconds, key, bucket_width=bucket_width)
    return session_frame(merged, gap_seconds, key)
