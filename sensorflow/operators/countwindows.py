"""Sliding count windows per key: on every ``slide``-th row, the last ``size`` rows or fewer.

Rows are numbered per key in order with the skew-safe running count of
:mod:`sensorflow.operators.prefix`. The numbered rows are then cut into chunks of ``chunk_rows``
consecutive numbers; the last ``size - 1`` rows of each chunk are copied into the next chunk as a
read-only halo, so a frame that starts in one chunk and ends in the next is still complete. A
row frame ``ROWS BETWEEN size-1 PRECEDING AND CURRENT ROW`` over (key, chunk) then gives every
frame, and no window partition holds more than ``chunk_rows + size - 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running

DEFAULT_CHUNK_ROWS = 1 << 20


def number_rows(
    df: DataFrame, key: str = "id", order: str = "seq", bucket_width: int | None = None,
    name: str = "n",
) -> DataFrame:
    """Add ``name``, the 1-based number of each row within its key in ``order``."""
    width = bucket_width or bucket_width_for(df, order)
    return running(
        df, [key], [order], bucket_by_width(order, width), [Running(name, "count", F.lit(1))]
    )


def place_in_chunks(
    numbered: DataFrame, size: int, key: str = "id", chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, Window]:
    """Rows numbered ``n`` per key, with a boolean ``halo`` marking context-only rows, placed in
    chunks of ``chunk_rows`` numbers; the last ``size - 1`` rows of each chunk are copied into
    the next chunk as halo. Returns the placed rows and the frame of ``size`` rows."""
    chunk_rows = max(int(chunk_rows), size)
    chunk = F.floor((F.col("n") - 1) / F.lit(chunk_rows))
    in_tail = F.pmod(F.col("n") - 1, F.lit(chunk_rows)) >= F.lit(chunk_rows - (size - 1))
    own = F.struct(chunk.alias("chunk"), F.col("halo").alias("halo"))
    copies = F.when(
        in_tail & F.lit(size > 1),
        F.array(own, F.struct((chunk + 1).alias("chunk"), F.lit(True).alias("halo"))),
    ).otherwise(F.array(own))
    placed = numbered.select(*[c for c in numbered.columns if c != "halo"], F.inline(copies))
    frame = (
        Window.partitionBy(key, "chunk").orderBy("n").rowsBetween(-(size - 1), Window.currentRow)
    )
    return placed, frame


def _framed(
    df: DataFrame, size: int, slide: int, key: str, order: str,
    bucket_width: int | None, chunk_rows: int,
) -> tuple[DataFrame, Window]:
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    numbered = number_rows(df, key, order, bucket_width).withColumn("halo", F.lit(False))
    return place_in_chunks(numbered, size, key, chunk_rows)


def means_of_frames(
    placed: DataFrame, frame: Window, slide: int, key: str = "id", value: str = "temperature",
) -> DataFrame:
    """``(key, n, mean)`` for every firing row that is not a halo copy."""
    framed = placed.select(key, "n", "halo", F.avg(value).over(frame).alias("mean"))
    return framed.where(~F.col("halo") & (F.col("n") % slide == 0)).select(key, "n", "mean")


def count_window_frames(
    df: DataFrame, size: int = 10, slide: int = 2, key: str = "id", order: str = "seq",
    bucket_width: int | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Every firing as ``(key, n, first_seq, last_seq, rows)``.

    A frame fires at each row number ``n`` divisible by ``slide`` and covers rows
    ``max(1, n - size + 1) .. n``; trailing rows after the last firing fire nothing.
    """
    placed, frame = _framed(df, size, slide, key, order, bucket_width, chunk_rows)
    framed = placed.select(
        key, "n", "halo",
        F.min(order).over(frame).alias("first_seq"),
        F.col(order).alias("last_seq"),
        F.count(F.lit(1)).over(frame).alias("rows"),
    )
    return framed.where(~F.col("halo") & (F.col("n") % slide == 0)).select(
        key, "n", "first_seq", "last_seq", "rows"
    )


def count_window_means(
    df: DataFrame, size: int = 10, slide: int = 2, key: str = "id", order: str = "seq",
    value: str = "temperature", bucket_width: int | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Mean of ``value`` over every count-window firing: ``(key, n, mean)``.

    A NaN in the frame makes the mean NaN.
    """
    placed, frame = _framed(df, size, slide, key, order, bucket_width, chunk_rows)
    return means_of_frames(placed, frame, slide, key, value)
