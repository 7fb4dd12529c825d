"""Per-line operators on tables of raw text lines: length, fields, prefix filter, branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import split_dropping_trailing, utf16_length

_BRANCH_ROWS = "array<struct<branch:string,pos:int,len:int,text:string>>"


def line_lengths(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``(key, len)``: each line's length in UTF-16 code units, nothing trimmed."""
    return lines.select(key, utf16_length(F.col(line)).alias("len"))


def line_fields(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``(key, pos, field)``: one row per comma-separated field, trailing empty fields dropped."""
    return lines.select(
        key, F.posexplode(split_dropping_trailing(F.col(line), ",")).alias("pos", "field")
    )


def prefix_lines(lines: DataFrame, prefix: str = "sensor_1", line: str = "line") -> DataFrame:
    """Lines that begin with exactly ``prefix``; the filter reaches the Parquet scan."""
    return lines.where(F.col(line).startswith(prefix))


def line_branches(
    lines: DataFrame, prefix: str = "sensor_1", key: str = "line_id", line: str = "line"
) -> DataFrame:
    """The three per-line branches in one pass: ``(branch, line_id, pos, len, text)``.

    Every line yields its ``len`` row, one ``fields`` row per field, and a ``prefix`` row when it
    starts with ``prefix``. The rows come from a single scan and a generator, not a union of
    three scans, so a job can write all branches in one pass partitioned by ``branch``.
    """
    fields = split_dropping_trailing(F.col(line), ",")
    length_row = F.array(
        F.struct(
            F.lit("len").alias("branch"),
            F.lit(None).cast("int").alias("pos"),
            utf16_length(F.col(line)).alias("len"),
            F.lit(None).cast("string").alias("text"),
        )
    )
    field_rows = F.transform(
        fields,
        lambda f, i: F.struct(
            F.lit("fields").alias("branch"),
            i.cast("int").alias("pos"),
            F.lit(None).cast("int").alias("len"),
            f.alias("text"),
        ),
    )
    prefix_row = F.when(
        F.col(line).startswith(prefix),
        F.array(
            F.struct(
                F.lit("prefix").alias("branch"),
                F.lit(None).cast("int").alias("pos"),
                F.lit(None).cast("int").alias("len"),
                F.col(line).alias("text"),
            )
        ),
    ).otherwise(F.array().cast(_BRANCH_ROWS))
    rows = F.concat(length_row, field_rows, prefix_row)
    return lines.select(F.col(key), F.inline(rows)).select(
        "branch", key, "pos", "len", "text"
    )
