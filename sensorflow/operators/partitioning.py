"""Partitioning operators and per-task functions with setup, teardown and task context."""

from __future__ import annotations

import codecs
import logging
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running

_LOG = logging.getLogger(__name__)

#: Rows of a part that one task holds on average.
ROWS_PER_TASK = 1 << 20


def shuffle_rows(df: DataFrame, partitions: int, seed: int = 42, order: str = "seq") -> DataFrame:
    """Spread rows pseudo-randomly over ``partitions`` without changing them.

    The target partition is a seeded hash of ``order``, not ``rand()``, so a retried task sends
    every row to the same place again.
    """
    return df.repartition(int(partitions), F.xxhash64(F.col(order), F.lit(int(seed))))


def partition_by_key(
    df: DataFrame, partitions: int, key: str = "id", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition by ``key`` into ``partitions`` and add ``part``, the partition of each row.

    Each part lies in one task, or in equally many tasks if the parts have more than
    ``rows_per_task`` rows on average. A task holds rows of one part only, and each key whole.
    """
    parts = int(partitions)
    tasks = max(1, -(-df.count() // (parts * rows_per_task)))
    # The hash modulo a multiple of ``parts`` gives, modulo ``parts``, the part.
    return df.repartition(parts * tasks, F.col(key)).withColumn("part", F.spark_partition_id() % parts)


def _dealt(sizes: list[tuple[int, int]], parts: int) -> list[tuple[int, list[int], list[int]]]:
    """Deal keys to ``parts``, largest first, each to the part that has the fewest rows by then.

    ``sizes`` holds numbers of rows and how many keys have them. Keys of one size are dealt
    together: they take the lowest of the levels that the parts reach in steps of that size.
    Returns, for each size, the parts that receive keys and the number of the first key of each.
    """
    loads, dealt = [0] * parts, []
    for size, keys in sorted(sizes, reverse=True):
        low, high = min(loads), max(loads) + size * keys
        while low < high:  # the highest level below which no more than all keys find a place
            level = (low + high + 1) // 2
            low, high = (level, high) if sum(max(0, -((load - level) // size)) for load in loads) <= keys else (low, level - 1)
        taken = [max(0, -((load - low) // size)) for load in loads]
        for part in [p for p in range(parts) if loads[p] + taken[p] * size == low][: keys - sum(taken)]:
            taken[part] += 1
        used = [p for p in range(parts) if taken[p]]
        dealt.append((size, used, list(accumulate((taken[p] for p in used[:-1]), initial=0))))
        loads = [load + n * size for load, n in zip(loads, taken, strict=True)]
    return dealt


def balance_by_key(df: DataFrame, partitions: int, key: str = "id") -> DataFrame:
    """Deal keys over ``partitions`` so that these have nearly equal numbers of rows, each key whole.

    Adds ``part``, the partition of each row. A part without its smallest key has no more rows than
    any other part. Only the numbers of keys of each size reach the driver; for n rows there are
    fewer than the square root of 2n different sizes, however many keys there are.
    """
    place = F.shiftright(F.xxhash64(key), 2)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("size")).withColumn("place", place)
    sizes = [tuple(r) for r in counts.groupBy("size").agg(F.count(F.lit(1))).collect()]
    dealt = df.sparkSession.createDataFrame(_dealt(sizes, int(partitions)), "size long, parts array<int>, firsts array<long>")
    width = bucket_width_for(counts, "place")
    number = Running("number", "count", F.lit(1), inclusive=False)
    numbered = running(counts, ["size"], ["place", key], bucket_by_width("place", width), [number])
    part = F.expr("parts[size(filter(firsts, f -> f <= number)) - 1]")
    parts = numbered.join(dealt, "size").select(key, part.alias("part"))
    return df.join(parts, key).select(*df.columns, "part").repartitionById(int(partitions), "part")


def map_with_lifecycle(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, int, Any], pd.DataFrame],
    schema: str,
    setup: Callable[[int], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``fn(batch, task_index, resource)`` to Arrow batches of each task.

    ``setup(task_index)`` runs once per task before the first batch and its result is passed to
    every call; ``teardown(resource)`` runs after the last batch, also when the task fails. The
    task index is the partition being processed, in ``[0, number of partitions)``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield fn(batch, task, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


def utf16_units(values: pd.Series, encode=None) -> pd.Series:
    """UTF-16 code units of each string in a pandas Series."""
    encode = encode or codecs.getencoder("utf-16-le")
    return values.map(lambda s: None if s is None else len(encode(s)[0]) // 2)


def _open_measure(task: int) -> dict:
    """Per-task setup: the encoder every batch of the task reuses, and a row counter."""
    return {"task": task, "rows": 0, "encode": codecs.getencoder("utf-16-le")}


def _close_measure(resource: dict) -> None:
    """Per-task teardown: report what the task measured and release the encoder."""
    _LOG.debug("task %d measured %d ids", resource["task"], resource["rows"])
    resource.pop("encode", None)


def id_lengths_by_task(
    readings: DataFrame, parallelism: int = 4, key: str = "id", order: str = "seq"
) -> DataFrame:
    """``(seq, id, len, task)``: the id's UTF-16 length, computed by ``parallelism`` tasks that
    each tag their rows with their own index. Each task sets up its encoder once before its
    first row and reports its row count after its last."""

    def measure(batch: pd.DataFrame, task: int, resource: dict) -> pd.DataFrame:
        resource["rows"] += len(batch)
        return pd.DataFrame(
            {
                order: batch[order].to_numpy(),
                key: batch[key].to_numpy(),
                "len": utf16_units(batch[key], resource["encode"]).to_numpy(dtype="int32"),
                "task": np.full(len(batch), task, dtype="int32"),
            }
        )

    spread = readings.select(order, key).repartition(
        int(parallelism), F.xxhash64(F.col(order))
    )
    return map_with_lifecycle(
        spread, measure, f"{order} long, {key} string, len int, task int",
        setup=_open_measure, teardown=_close_measure,
    )
