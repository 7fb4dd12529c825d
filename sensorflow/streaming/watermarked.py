"""Streaming windows and late data against an exact per-row event-time watermark.

For each row, the watermark is the largest event time among all rows that arrived before it
(of every key), minus a delay. Spark's built-in watermark advances once per micro-batch, so a
row's fate would depend on where the batch boundaries fall. These jobs instead run per
micro-batch in ``foreachBatch`` and carry their state in a :class:`BatchStore`:

* ``max_event``: the largest event time seen so far;
* ``open``: windows or sessions that can still change (bounded by the lateness horizon).

Inside a micro-batch the per-row watermark is the carried maximum combined with a running
maximum in arrival order, computed by the skew-safe prefix scan, so the result does not depend
on batch boundaries.

A window or session is written to ``emitted`` once, when it can no longer change. Those still
open when the available input is processed stay in the ``open`` table, where a resumed job goes on
with them; :func:`emitted_and_open` reads both.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators import folds, lateness, sessions
from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running
from sensorflow.streaming.store import BatchStore, latest_rows

Handler = Callable[[DataFrame, BatchStore], None]


def with_seen(
    batch: DataFrame, event: Column, order: str, carried: int | None,
    bucket_width: int | None = None,
) -> DataFrame:
    """Add ``event`` as ``__event`` and ``__seen``: the largest event time of all earlier rows,
    including those of earlier micro-batches (null for the very first row)."""
    rows = batch.withColumn("__event", event).where(F.col("__event").isNotNull())
    width = bucket_width or bucket_width_for(rows, order, spread=True)
    seen = running(
        rows, [], [order], bucket_by_width(order, width),
        [Running("__seen", "max", F.col("__event"), inclusive=False)],
    )
    if carried is not None:
        seen = seen.withColumn("__seen", F.greatest(F.col("__seen"), F.lit(int(carried))))
    return seen


def new_max(batch_rows: DataFrame, carried: int | None) -> int | None:
    """The largest event time after this batch."""
    top = batch_rows.agg(F.max("__event")).first()[0]
    values = [v for v in (carried, top) if v is not None]
    return max(values) if values else None


def _sum_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# Late data tagging and lateness-aware window sums --------------------------------------------


def lateness_handler(
    size_ms: int = 15000, delay_ms: int = 0, lateness_ms: int = 60000,
    key: str = "id", order: str = "seq", ts: str = "ts", value: str = "temperature",
    tags: bool = True, sums: bool = True, side: bool = True, counts: bool = False,
) -> Handler:
    """Tag rows on_time, late or dropped; keep per-window sums of accepted rows, updated as late
    rows arrive; send dropped rows to ``late``. With ``counts``, also log per-batch row counts
    per window of every row with an event time (no lateness applies to those)."""

    def handle(batch: DataFrame, store: BatchStore) -> None:
        carried = store.value("max_event")
        seen = with_seen(batch, F.col(ts) * F.lit(1000), order, carried).persist()
        try:
            end = lateness.window_end_ms(F.col("__event"), size_ms)
            watermark = F.col("__seen") - F.lit(int(delay_ms))
            tagged = seen.withColumn("window_end_ms", end).withColumn(
                "status", lateness.status_for(watermark, end, lateness_ms)
            )
            if tags:
                store.write(tagged.select(order, key, "window_end_ms", "status"), "tags")
            if side:
                dropped = tagged.where(F.col("status") == lateness.DROPPED)
                store.write(dropped.select(*batch.columns), "late")
            if counts:
                partial = tagged.groupBy(key, "window_end_ms").agg(F.count(F.lit(1)).alias("n"))
                store.write(partial, "counts")
            top = new_max(seen, carried)
            if sums:
                _update_sums(tagged, store, key, value, top, delay_ms, lateness_ms)
            store.keep_value("max_event", top)
        finally:
            seen.unpersist()

    return handle


def _update_sums(
    tagged: DataFrame, store: BatchStore, key: str, value: str,
    top: int | None, delay_ms: int, lateness_ms: int,
) -> None:
    partial = (
        tagged.where(F.col("status") != lateness.DROPPED)
        .groupBy(key, "window_end_ms")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__v"))
    )
    previous = store.state("open")
    if previous is None:
        merged = partial.select(
            key, "window_end_ms", F.col("__n").alias("n"), F.col("__v").alias(value),
            F.lit(True).alias("__touched"),
        )
    else:
        merged = previous.join(partial, [key, "window_end_ms"], "full").select(
            key, "window_end_ms",
            (F.coalesce("n", F.lit(0)) + F.coalesce("__n", F.lit(0))).alias("n"),
            _sum_nullable(F.col(value), F.col("__v")).alias(value),
            F.col("__n").isNotNull().alias("__touched"),
        )
    merged = merged.persist()
    try:
        store.write(merged.where("__touched").drop("__touched"), "sums")
        watermark = None if top is None else top - delay_ms
        still_open = merged.drop("__touched")
        if watermark is not None:
            still_open = still_open.where(
                F.lit(watermark) < F.col("window_end_ms") - 1 + F.lit(int(lateness_ms))
            )
        store.keep(still_open, "open")
    finally:
        merged.unpersist()


def final_sums(store: BatchStore, key: str = "id") -> DataFrame:
    """The latest emitted sum per key and window."""
    return latest_rows(key, "window_end_ms")(store.read_all("sums")).drop("batch_id")


# Windows emitted once, when the watermark passes their end ---------------------------------


def closing_windows_handler(
    event: Callable[[], Column], size: int, delay: int, key: str = "id", order: str = "seq",
    discard_late: bool = True,
) -> Handler:
    """Count rows per key and tumbling window of ``size`` (in the units of ``event``).

    A row is discarded when the watermark (largest earlier event minus ``delay``) is at or past
    its window's end. A window is emitted once, in the batch after which the watermark has
    passed its end; windows still open stay in the ``open`` table.

    Without ``discard_late``, as suits processing time, no row is discarded. If the clock steps
    back over the end of an emitted window, its late rows are emitted as a further part.
    """

    def handle(batch: DataFrame, store: BatchStore) -> None:
        carried = store.value("max_event")
        seen = with_seen(batch, event(), order, carried).persist()
        try:
            windows = _in_windows(seen, size)
            if discard_late:
                windows = _in_time(windows, delay)
            partial = windows.groupBy(key, "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("__n")
            )
            previous = store.state("open")
            if previous is None:
                merged = partial.withColumnRenamed("__n", "n")
            else:
                merged = previous.join(partial, [key, "window_start", "window_end"], "full").select(
                    key, "window_start", "window_end",
                    (F.coalesce("n", F.lit(0)) + F.coalesce("__n", F.lit(0))).alias("n"),
                )
            top = new_max(seen, carried)
            merged = merged.persist()
            try:
                if top is None:
                    closed = F.lit(False)
                else:
                    closed = F.col("window_end") <= F.lit(int(top) - int(delay))
                store.write(merged.where(closed), "emitted")
                store.keep(merged.where(~closed), "open")
            finally:
                merged.unpersist()
            store.keep_value("max_event", top)
        finally:
            seen.unpersist()

    return handle


def _in_windows(seen: DataFrame, size: int) -> DataFrame:
    start = F.col("__event") - F.pmod(F.col("__event"), F.lit(int(size)))
    return seen.withColumn("window_start", start).withColumn("window_end", start + F.lit(int(size)))


def _in_time(windows: DataFrame, delay: int) -> DataFrame:
    """Rows that arrive before the watermark reaches their window's end."""
    watermark = F.col("__seen") - F.lit(int(delay))
    return windows.where(F.col("__seen").isNull() | (watermark < F.col("window_end")))


def emitted_and_open(store: BatchStore) -> DataFrame:
    """What was emitted, and as it stands now what is still open."""
    emitted = store.read_output("emitted")
    still_open = store.latest("open")
    return emitted if still_open is None else emitted.unionByName(still_open)


# A function of whole windows ------------------------------------------------------------------


WindowFunction = Callable[[list[dict]], list[dict]]


def _applied(rows: DataFrame, fn: WindowFunction, output: str, key: str, order: str, ts: str) -> DataFrame:
    return folds.apply_to_groups(rows, [key, "window_end"], [ts, order], fn, output)


def window_function_handler(
    fn: WindowFunction, output: str, size: int, delay: int, key: str = "id", order: str = "seq", ts: str = "ts",
) -> Handler:
    """Call ``fn`` once for each key and window, with all its rows, after the window has closed.

    The rows are dicts of the columns, ``window_start`` and ``window_end``, in order of event time;
    ``fn`` returns rows of ``output``. Rows are discarded and windows close as in
    :func:`closing_windows_handler`. The rows of open windows are carried between micro-batches.
    One window of one key is held in memory at a time.
    """

    def handle(batch: DataFrame, store: BatchStore) -> None:
        carried = store.value("max_event")
        seen = with_seen(batch, F.col(ts), order, carried).persist()
        try:
            rows = _in_time(_in_windows(seen, size), delay).drop("__event", "__seen")
            previous = store.state("open")
            if previous is not None:
                rows = previous.unionByName(rows)
            top = new_max(seen, carried)
            closed = F.lit(False) if top is None else F.col("window_end") <= F.lit(int(top) - int(delay))
            store.write(_applied(rows.where(closed), fn, output, key, order, ts), "emitted")
            store.keep(rows.where(~closed), "open")
            store.keep_value("max_event", top)
        finally:
            seen.unpersist()

    return handle


def window_results(
    store: BatchStore, fn: WindowFunction, output: str, key: str = "id", order: str = "seq", ts: str = "ts"
) -> DataFrame:
    """What ``fn`` gave for closed windows, and what it gives for the open ones as they stand."""
    emitted, still_open = store.read_output("emitted"), store.latest("open")
    return emitted if still_open is None else emitted.unionByName(_applied(still_open, fn, output, key, order, ts))


# Sessions ------------------------------------------------------------------------------------


def sessions_handler(
    gap: int, delay: int, key: str = "id", order: str = "seq", ts: str = "ts",
) -> Handler:
    """Sessions with a ``gap`` over rows whose event time is not below the watermark.

    Open sessions are carried as intervals; new rows merge into them and may join two. A session
    is emitted once the watermark is past its last event plus ``gap``: no row accepted later can
    reach it.
    """

    def handle(batch: DataFrame, store: BatchStore) -> None:
        carried = store.value("max_event")
        seen = with_seen(batch, F.col(ts), order, carried).persist()
        try:
            kept = seen.where(
                F.col("__seen").isNull() | (F.col(ts) >= F.col("__seen") - F.lit(int(delay)))
            )
            intervals = sessions.rows_as_intervals(kept, key, ts, order)
            previous = store.state("open")
            if previous is not None:
                carried_sessions = previous.select(
                    key, "first", "last", "n",
                    F.struct(F.lit(0).alias("kind"), F.col("first").alias("at")).alias("tie"),
                )
                intervals = carried_sessions.unionByName(intervals)
            with ExitStack() as held:
                merged = sessions.merge_intervals(intervals, gap, key, held=held).persist()
                held.callback(merged.unpersist)
                top = new_max(seen, carried)
                if top is None:
                    closed = F.lit(False)
                else:
                    closed = F.lit(int(top) - int(delay)) > F.col("last") + F.lit(int(gap))
                store.write(merged.where(closed), "emitted")
                store.keep(merged.where(~closed), "open")
            store.keep_value("max_event", top)
        finally:
            seen.unpersist()

    return handle
