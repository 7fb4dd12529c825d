"""Records and values written as literal lists inside a job, in list order.

The list index becomes ``seq``, the order column every ordered operator takes. These lists are
small by nature (they are part of the job's code); tables and streams come from the other
sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def readings_from_list(
    spark: SparkSession, rows: Sequence[tuple[str, int | None, float | None]]
) -> DataFrame:
    """``(seq, id, ts, temperature)`` from ``(id, ts, temperature)`` tuples, ``seq`` = index."""
    return spark.createDataFrame(
        [(i, sensor, ts, temperature) for i, (sensor, ts, temperature) in enumerate(rows)],
        "seq long, id string, ts long, temperature double",
    )


def values_from_list(spark: SparkSession, values: Sequence, value_type: str = "int") -> DataFrame:
    """``(seq, value)`` from literal values, ``seq`` = index."""
    return spark.createDataFrame(
        [(i, v) for i, v in enumerate(values)], f"seq long, value {value_type}"
    )
