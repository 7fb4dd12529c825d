"""Writers with per-task setup and teardown, for external systems without a Spark connector.

``open(task_index)`` runs once per task before its first row and returns a handle (a
connection, a client); ``write(handle, rows)`` receives the task's rows in chunks; ``close``
runs after the last chunk, also when the task fails. On a stream, the same writer runs per
micro-batch through ``foreachBatch``; writes must be idempotent, since Spark retries tasks and
replays batches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame


def write_partitions(
    df: DataFrame,
    open_fn: Callable[[int], Any],
    write_fn: Callable[[Any, list], None],
    close_fn: Callable[[Any], None] | None = None,
    chunk: int = 1000,
) -> None:
    """Write ``df`` with one handle per task, in chunks of at most ``chunk`` rows."""

    def run(rows) -> None:
        handle = open_fn(TaskContext.get().partitionId())
        try:
            pending = []
            for row in rows:
                pending.append(row)
                if len(pending) >= chunk:
                    write_fn(handle, pending)
                    pending = []
            if pending:
                write_fn(handle, pending)
        finally:
            if close_fn:
                close_fn(handle)

    df.foreachPartition(run)
