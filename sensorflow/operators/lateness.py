"""Late data against a global event-time watermark, per row, in arrival order.

For a row, the watermark is the largest event time among all earlier arrivals (of every key),
minus ``delay``. A row whose window ends at ``end`` is

* ``dropped`` when the watermark is at or past ``end - 1 + lateness``: its window has been
  closed for good and the row goes to the side output;
* ``late`` when the watermark is at or past ``end - 1``: the window has fired but still accepts
  updates;
* ``on_time`` otherwise, and for the first row, which has no watermark.

The watermark is a running maximum over the whole table in arrival order. A plain window over
the whole table would run in a single task; the prefix scan instead takes the maximum per range
of arrival order in parallel and carries the maxima of earlier ranges forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def window_end_ms(event_ms: Column, size_ms: int) -> Column:
    """End of the epoch-aligned window of ``size_ms`` holding ``event_ms``."""
    return event_ms - F.pmod(event_ms, F.lit(int(size_ms))) + F.lit(int(size_ms))


def status_for(watermark: Column, end: Column, lateness_ms: int) -> Column:
    return (
        F.when(watermark.isNull(), F.lit(ON_TIME))
        .when(watermark >= end - 1 + F.lit(int(lateness_ms)), F.lit(DROPPED))
        .when(watermark >= end - 1, F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def tag_lateness(
    readings: DataFrame, size_ms: int = 15000, delay_ms: int = 0, lateness_ms: int = 60000,
    order: str = "seq", ts: str = "ts", ts_unit_ms: int = 1000,
    bucket_width: int | None = None, carried_max_ms: Column | None = None,
) -> DataFrame:
    """Readings with an event time, plus ``event_ms``, ``window_end_ms`` and ``status``.

    ``ts`` is multiplied by ``ts_unit_ms`` to give milliseconds. ``carried_max_ms`` is the
    largest event time seen before this input (for a stream, from earlier micro-batches).
    """
    rows = readings.where(F.col(ts).isNotNull()).withColumn(
        "event_ms", F.col(ts) * F.lit(int(ts_unit_ms))
    )
    width = bucket_width or bucket_width_for(rows, order, spread=True)
    seen = running(
        rows, [], [order], bucket_by_width(order, width),
        [Running("__seen", "max", F.col("event_ms"), inclusive=False)],
    )
    if carried_max_ms is not None:
        seen = seen.withColumn("__seen", F.greatest(F.col("__seen"), carried_max_ms))
    end = window_end_ms(F.col("event_ms"), size_ms)
    watermark = F.col("__seen") - F.lit(int(delay_ms))
    return seen.select(
        *rows.columns,
        end.alias("window_end_ms"),
        status_for(watermark, end, lateness_ms).alias("status"),
    )


def lateness_window_sums(
    tagged: DataFrame, key: str = "id", value: str = "temperature"
) -> DataFrame:
    """Per key and window, ``n`` and the ``value`` sum of the rows that were not dropped."""
    return (
        tagged.where(F.col("status") != DROPPED)
        .groupBy(key, "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias(value))
    )
