"""A custom streaming source over a Parquet table ordered by a long column.

Offsets are values of the order column: a micro-batch covers ``(previous offset, new offset]``
and Spark checkpoints both ends, so a restarted query resumes after the last committed value
without loss or repeats. Each micro-batch is cut into ranges of the order column that
executors read in parallel with PyArrow, each range in order, so rows of a key are delivered in
order within a partition and from one micro-batch to the next. A range has a bounded number of
rows, estimated from the Parquet row groups' statistics, so a large micro-batch has more ranges
and not larger ones.

Register once per session with ``spark.dataSource.register(OrderedParquetSource)``, then read
with ``spark.readStream.format("ordered_parquet").schema(...).option("path", ...)``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

#: Rows that a task sorts in memory, about 50 bytes each.
ROWS_PER_RANGE = 1 << 20
#: Rows that leave a task at once.
_BATCH_ROWS = 1 << 16


@dataclass
class OrderRange(InputPartition):
    """Rows with ``low < order <= high``."""

    low: int
    high: int


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        found = []
        for root, _dirs, names in os.walk(path):
            found += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
        return sorted(found)
    return [path]


def row_groups(path: str, order: str) -> list[tuple[int, int, int]]:
    """Smallest and largest order value and number of rows of each Parquet row group."""
    found = []
    for file in _files(path):
        parquet = pq.ParquetFile(file)
        index = parquet.schema_arrow.get_field_index(order)
        for g in range(parquet.metadata.num_row_groups):
            group = parquet.metadata.row_group(g)
            stats = group.column(index).statistics
            if stats is None or not stats.has_min_max:
                ends = pc.min_max(parquet.read_row_group(g, columns=[order]).column(0)).as_py()
                low, high = ends["min"], ends["max"]
            else:
                low, high = stats.min, stats.max
            if low is not None:
                found.append((int(low), int(high), group.num_rows))
    return found


def order_bounds(path: str, order: str) -> tuple[int, int] | None:
    """Smallest and largest order value."""
    groups = row_groups(path, order)
    return (min(g[0] for g in groups), max(g[1] for g in groups)) if groups else None


def equal_cuts(groups: list[tuple[int, int, int]], low: int, high: int, least: int, most_rows: int) -> list[int]:
    """Ends of at least ``least`` ranges of ``(low, high]`` with about equally many rows each, at
    most ``most_rows``. Values count as evenly spread within a row group."""
    lows, highs, rows = (np.array(x, float) for x in zip(*groups, strict=True))
    density = rows / (highs - lows + 1)
    at, change = np.concatenate([lows - 1, highs]), np.concatenate([density, -density])
    by_value = np.argsort(at, kind="stable")
    at, change = at[by_value], change[by_value]
    counts = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1].clip(0) * np.diff(at))])
    first, last = np.interp([low, high], at, counts)
    parts = max(least, int(np.ceil((last - first) / most_rows)))
    inner = np.interp(np.linspace(first, last, parts + 1)[1:-1], counts, at)
    return sorted({int(x) for x in inner if low < int(x) < high} | {high})


class OrderedParquetReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.order = options.get("order", "seq")
        self.partitions_per_batch = int(options.get("partitions", "4"))
        self.columns = [f.name for f in schema.fields]
        self.stopped = False

    def initialOffset(self) -> dict:
        bounds = order_bounds(self.path, self.order)
        return {"after": (bounds[0] - 1) if bounds else -1}

    def latestOffset(self) -> dict:
        bounds = order_bounds(self.path, self.order)
        return {"after": bounds[1] if bounds else -1}

    def partitions(self, start: dict, end: dict) -> list[OrderRange]:
        low, high = int(start["after"]), int(end["after"])
        if high <= low:
            return []
        ends = equal_cuts(row_groups(self.path, self.order), low, high, self.partitions_per_batch, ROWS_PER_RANGE)
        return [OrderRange(a, b) for a, b in zip([low, *ends], ends, strict=False)]

    def read(self, partition: OrderRange):
        field = ds.field(self.order)
        # Row groups are decoded piece by piece, so only the rows of the range are held.
        table = ds.dataset(_files(self.path), format="parquet").to_table(
            columns=self.columns,
            filter=(field > partition.low) & (field <= partition.high),
            batch_size=_BATCH_ROWS,
            batch_readahead=1,
            fragment_readahead=1,
            fragment_scan_options=ds.ParquetFragmentScanOptions(use_buffered_stream=True, pre_buffer=False),
        )
        yield from table.sort_by(self.order).to_batches(max_chunksize=_BATCH_ROWS)

    def commit(self, end: dict) -> None:
        """Offsets are checkpointed by Spark; nothing is held here."""

    def stop(self) -> None:
        self.stopped = True


class OrderedParquetSource(DataSource):
    """Streaming source ``ordered_parquet``: options ``path``, ``order`` and ``partitions``, the
    least number of ranges in a micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "ordered_parquet"

    def schema(self):
        raise ValueError("give the schema with .schema(...)")

    def streamReader(self, schema: StructType) -> OrderedParquetReader:
        return OrderedParquetReader(self.options, schema)


def read_ordered_stream(
    spark: SparkSession, path: str, schema: StructType, order: str = "seq", partitions: int = 4
) -> DataFrame:
    """Stream the table at ``path`` in ``order`` through :class:`OrderedParquetSource`."""
    spark.dataSource.register(OrderedParquetSource)
    return (
        spark.readStream.format(OrderedParquetSource.name())
        .schema(schema)
        .option("path", path)
        .option("order", order)
        .option("partitions", str(partitions))
        .load()
    )
