"""Keyed running aggregates over a stream, with per-key totals carried between micro-batches.

Each micro-batch runs the skew-safe prefix scan of :mod:`sensorflow.operators.prefix` on its
own rows, JVM-side, so a key with a large share of a batch is still spread over many tasks.
The totals of every key seen before are state of the job's :class:`BatchStore`; they are joined to
the batch's rows and combined with the in-batch running values. A batch writes the new totals of
its own keys only.

This suits keys with many distinct values, such as words or sensors, where a Python function
per key and micro-batch would cost more than the work itself. Sliding count windows carry, in
addition, the last rows of every key as context for the next batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators import countwindows, folds
from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running
from sensorflow.streaming.store import BatchStore, latest_rows, run_batches


def _merge(kind: str, carry: Column, batch: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), batch).when(batch.isNull(), carry).otherwise(carry + batch)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(batch, F.lit(0))
    if kind == "max":
        return F.greatest(carry, batch)
    return F.least(carry, batch)


def _total(kind: str, expr: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](expr)


def running_with_carry(
    batch: DataFrame, store: BatchStore, keys: list[str], order: list[str],
    specs: list[Running], bucket_order: str | None = None, bucket_width: int | None = None,
    state: str = "carry",
) -> DataFrame:
    """The batch's rows with each spec's running value per key over the whole stream so far.

    Writes the new totals of the batch's keys to table ``state`` of the job's state.
    """
    first = bucket_order or order[0]
    width = bucket_width or bucket_width_for(batch, first)
    local = running(batch, keys, order, bucket_by_width(first, width), specs)
    totals = batch.groupBy(*keys).agg(
        *[_total(s.kind, s.expr).alias(f"__t_{s.name}") for s in specs]
    )
    latest = latest_rows(*keys)
    previous = store.state(state, latest)
    if previous is None:
        changed = totals.select(*keys, *[F.col(f"__t_{s.name}").alias(s.name) for s in specs])
        result = local
    else:
        carried = previous.select(*keys, *[F.col(s.name).alias(f"__c_{s.name}") for s in specs])
        result = local.join(carried, keys, "left").select(
            *[c for c in local.columns if c not in {s.name for s in specs}],
            *[_merge(s.kind, F.col(f"__c_{s.name}"), F.col(s.name)).alias(s.name) for s in specs],
        )
        changed = totals.join(carried, keys, "left").select(
            *keys,
            *[_merge(s.kind, F.col(f"__c_{s.name}"), F.col(f"__t_{s.name}")).alias(s.name)
              for s in specs],
        )
    store.change(changed, state, latest)
    return result


def run_running_stream(
    stream: DataFrame, work_dir: str, keys: list[str], order: list[str], specs: list[Running],
    project, bucket_order: str | None = None, processing_time: str | None = None,
) -> BatchStore:
    """Run the stream; every batch writes ``project(rows_with_running_values)`` to ``output``.

    The stream stops when the available input is processed, or keeps running on a
    ``processing_time`` trigger when one is given.
    """

    def handle(batch: DataFrame, store: BatchStore) -> None:
        store.write(project(running_with_carry(batch, store, keys, order, specs, bucket_order)), "output")

    return run_batches(stream, work_dir, handle, processing_time)


def count_window_means_stream(
    stream: DataFrame, work_dir: str, size: int = 10, slide: int = 2, key: str = "id",
    order: str = "seq", value: str = "temperature",
    chunk_rows: int = countwindows.DEFAULT_CHUNK_ROWS, processing_time: str | None = None,
) -> BatchStore:
    """Sliding count-window means per key over a stream, written to ``output`` per batch.

    Row numbers continue across micro-batches through the carried running count. The last
    ``size - 1`` rows of every key are carried in a ``tail`` table and join the key's next rows as
    context, so frames that start in an earlier batch are complete. Each batch then runs
    the same chunked frames as the table form. Rows without a value are left out.
    """
    keep = max(size - 1, 0)

    def handle(batch: DataFrame, store: BatchStore) -> None:
        rows = batch.where(F.col(value).isNotNull()).select(key, order, value)
        numbered = running_with_carry(rows, store, [key], [order], [Running("n", "count", F.lit(1))])
        both = numbered.select(key, order, value, "n", F.lit(False).alias("halo"))
        tail = store.state("tail", latest_rows(key))
        if tail is not None:
            earlier = tail.join(rows.select(key).distinct(), key, "left_semi")
            both = both.unionByName(earlier.select(key, order, value, "n", F.lit(True).alias("halo")))
        both = both.persist()
        try:
            placed, frame = countwindows.place_in_chunks(both, size, key, chunk_rows)
            store.write(countwindows.means_of_frames(placed, frame, slide, key, value), "output")
            last = both.groupBy(key).agg(F.max("n").alias("__last"))
            kept = both.join(last, key).where(F.col("n") > F.col("__last") - F.lit(keep))
            store.change(kept.select(key, order, value, "n"), "tail", latest_rows(key))
        finally:
            both.unpersist()

    return run_batches(stream, work_dir, handle, processing_time)


def run_fold_stream(
    stream: DataFrame, work_dir: str, keys: list[str], order: list[str], rule: folds.Rule,
    output: str, state: str, processing_time: str | None = None,
) -> BatchStore:
    """Fold the rows of each key in order, as :func:`folds.fold_in_order` does, over a stream.

    Each batch takes up the states of its own keys and writes its output rows to ``output``.
    """
    latest = latest_rows(*keys)

    def handle(batch: DataFrame, store: BatchStore) -> None:
        carried = store.state("folds", latest)
        if carried is not None:
            carried = carried.join(batch.select(*keys).distinct(), keys, "left_semi")
        folded = folds.fold_in_order(batch, keys, order, rule, output, state, carried).persist()
        try:
            store.write(folds.outputs(folded), "output")
            store.change(folded.where("last").select(*keys, "state"), "folds", latest)
        finally:
            folded.unpersist()

    return run_batches(stream, work_dir, handle, processing_time)
