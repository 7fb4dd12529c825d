"""A caller's own Python logic over the rows of each key, in order.

* :func:`fold_in_order` takes a rule from a key's state and its next row to a new state and any
  number of output rows. It suits logic where each step depends on the one before, such as alarms
  with separate limits for on and off.
* :func:`apply_to_groups` takes a function that sees all rows of a small group, such as a window.
* :func:`merge_in_order` takes an aggregate whose partial results can be merged, earlier with later.
  Any stretch of rows can then be worked on by itself, so a busy key is spread over many tasks.

All read sorted rows as they arrive from Spark. Folds and aggregates keep one state for the current
key and never gather its rows. Running sums, maxima and counts need no Python: see
:mod:`sensorflow.operators.prefix`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Rule = Callable[[dict | None, dict], tuple[dict | None, list[dict]]]

#: So many partial results of a key are merged by one task at a time.
MERGED_PARTS = 16


def _struct_type(like: DataFrame, columns: str | StructType) -> pa.DataType:
    """The Arrow type of a struct with these columns."""
    return pa.struct(list(like.sparkSession.createDataFrame([], columns).toArrow().schema))


def fold_in_order(
    rows: DataFrame, keys: list[str], order: list[str], rule: Rule, output: str, state: str,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Fold the rows of each key in ``order``: ``rule(state, row)`` gives a new state and output rows.

    Rows, states and output rows are dicts; ``output`` and ``state`` name their columns and types.
    The first state of a key is ``None``, or what ``carried`` holds in its columns ``keys`` and
    ``state``. Returns ``keys`` and either an ``output`` row or, with ``last`` true, a key's final
    ``state``. One task folds all rows of a key, since each step needs the one before.
    """
    key = F.struct(*keys)
    steps = rows.select(key.alias("key"), F.struct(*rows.columns).alias("row"), F.lit(None).cast(f"struct<{state}>").alias("state"))
    if carried is not None:
        steps = steps.unionByName(carried.select(key.alias("key"), "state"), allowMissingColumns=True)
    steps = steps.repartition("key").sortWithinPartitions("key", F.col("row").isNotNull(), *[f"row.{o}" for o in order])
    key_type = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    types = [_struct_type(rows, rows.select(*keys).schema), _struct_type(rows, output), _struct_type(rows, state), pa.bool_()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, now = None, None
        for batch in batches:
            found: list[tuple] = []
            for key, row, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != at:
                    if at is not None:
                        found.append((at, None, now, True))
                    at, now = key, before
                if row is not None:
                    now, outputs = rule(now, row)
                    found += [(key, o, None, False) for o in outputs]
            yield folded(found)
        if at is not None:
            yield folded([(at, None, now, True)])

    def folded(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "output", "state", "last"])

    schema = f"key struct<{key_type}>, output struct<{output}>, state struct<{state}>, last boolean"
    return steps.mapInArrow(scan, schema).select("key.*", "output", "state", "last")


def outputs(folded: DataFrame) -> DataFrame:
    """The output rows of a fold."""
    return folded.where("not last").select("output.*")


def apply_to_groups(
    rows: DataFrame, keys: list[str], order: list[str], fn: Callable[[list[dict]], list[dict]], output: str
) -> DataFrame:
    """``fn`` sees all rows of each group at once, sorted by ``order``, and returns rows of ``output``.

    The rows of one group are held in memory, so groups should be small, such as short windows.
    """
    row_type = _struct_type(rows, output)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group = None, []
        for batch in batches:
            found: list[dict] = []
            for row in batch.to_pylist():
                key = [row[k] for k in keys]
                if key != at and group:
                    found += fn(group)
                    group = []
                at = key
                group.append(row)
            yield pa.RecordBatch.from_struct_array(pa.array(found, row_type))
        if group:
            yield pa.RecordBatch.from_struct_array(pa.array(fn(group), row_type))

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(scan, output)


def _key_runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal ``keys``."""
    ends = {e for column in batch.select(keys).columns for e in pc.run_end_encode(column).run_ends.to_pylist()}
    start = 0
    for end in sorted(ends):
        yield start, end
        start = end


def merge_in_order(
    rows: DataFrame, keys: list[str], order: list[str], partial: Callable[[pd.DataFrame], dict],
    merge: Callable[[dict, dict], dict], result: str,
) -> DataFrame:
    """Aggregate the rows of each key in ``order`` by a caller's own mergeable aggregate.

    ``partial(rows)`` sums up successive rows of one key; ``merge(earlier, later)`` joins the results
    of two adjoining stretches. Both return a dict with the columns of ``result``, which are returned
    beside ``keys``. ``order`` must be unique within a key.

    Rows are dealt over tasks by key and order, so a busy key's rows lie in several tasks, each of
    which sends one partial result. These are merged by a tree, at most ``MERGED_PARTS`` at a time.
    """
    part_type = _struct_type(rows, result)
    values = [c for c in rows.columns if c not in keys]

    def merged(parts: DataFrame, by: list[str], each: Callable[[pa.RecordBatch], Callable[[int, int], list[dict]]]) -> DataFrame:
        """Merge the parts of equal ``by`` in order of ``place``; ``each`` gives those of a run of rows."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            head, now = None, None
            for batch in batches:
                parts_of, done = each(batch), []
                for start, end in _key_runs(batch, by):
                    here, found = batch.select([*by, "place"]).slice(start, 1), parts_of(start, end)
                    if head is None or not head.select(by).equals(here.select(by)):
                        done += [(head, now)] if head else []
                        head, now = here, found.pop(0)
                    for part in found:
                        now = merge(now, part)
                yield from rows_of(done)
            yield from rows_of([(head, now)] if head else [])

        def rows_of(done: list[tuple[pa.RecordBatch, dict]]) -> Iterator[pa.RecordBatch]:
            if done:
                heads = pa.Table.from_batches([head for head, _ in done])
                yield from heads.append_column("part", pa.array([now for _, now in done], part_type)).combine_chunks().to_batches()

        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.select(*by, "place").schema)
        return parts.sortWithinPartitions(*by, "place").mapInArrow(scan, f"{kept}, part struct<{result}>")

    def summed_up(batch: pa.RecordBatch) -> Callable[[int, int], list[dict]]:
        frame = batch.drop_columns(["place"]).to_pandas()
        return lambda start, end: [partial(frame.iloc[start:end])]

    placed = rows.select(*keys, F.struct(*order).alias("place"), *values)
    parts = merged(placed.repartitionByRange(*keys, "place"), keys, summed_up)
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("place")) - 1
    parts, most = parts.withColumn("group", number), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while most > 1:
        most = -(-most // MERGED_PARTS)
        grouped = parts.withColumn("group", F.floor(F.col("group") / MERGED_PARTS)).repartition(*keys, "group")
        parts = merged(grouped, [*keys, "group"], lambda batch: lambda start, end: batch["part"].slice(start, end - start).to_pylist())
    return parts.select(*keys, "part.*")
