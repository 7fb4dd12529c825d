"""Raw sensor text lines to typed readings, with a reason for every line that fails.

A line is ``id,epoch_seconds,temperature``. It is split at commas with trailing empty fields
dropped; fields after the third are ignored. The checks run in order and the first failure is
the reason: fewer than three fields, a time field that is not a signed 64-bit integer, or a
temperature field that is not a decimal, NaN or Infinity. Everything is a built-in expression,
so parsing stays inside whole-stage code generation and never fails a task on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import (
    parse_long,
    parse_temperature,
    seconds_to_timestamp,
    split_dropping_trailing,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def with_parse(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``ts``, ``temperature`` and ``reason`` columns to a table of lines.

    The fields are split once in their own projection and the checks read them from there;
    the typed values are computed once and the reason refers to them.
    """
    split = lines.withColumn("__fields", split_dropping_trailing(F.col(line), ","))
    fields = F.col("__fields")
    typed = split.select(
        "*",
        F.get(fields, 0).alias("__id"),
        parse_long(F.get(fields, 1)).alias("__ts"),
        parse_temperature(F.get(fields, 2)).alias("__t"),
        (F.size(fields) >= 3).alias("__enough"),
    )
    reason = (
        F.when(~F.col("__enough"), F.lit(TOO_FEW_FIELDS))
        .when(F.col("__ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("__t").isNull(), F.lit(BAD_TEMPERATURE))
    )
    ok = reason.isNull()
    return typed.select(
        *lines.columns,
        F.when(ok, F.col("__id")).alias("id"),
        F.when(ok, F.col("__ts")).alias("ts"),
        F.when(ok, F.col("__t")).alias("temperature"),
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """One row per line: ``key``, ``ok`` and the typed fields (null when ``ok`` is false)."""
    parsed = with_parse(lines.select(key, line), line)
    return parsed.select(
        key, F.col("reason").isNull().alias("ok"), "id", "ts", "temperature"
    )


def bad_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines that fail, unchanged, with the first failing check as ``reason``."""
    parsed = with_parse(lines, line)
    return parsed.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def typed_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines that parse as readings, with ``event_time`` from the epoch seconds."""
    parsed = with_parse(lines, line)
    keep = [c for c in lines.columns if c != line]
    return parsed.where(F.col("reason").isNull()).select(
        *keep, "id", "ts", "temperature",
        seconds_to_timestamp(F.col("ts")).alias("event_time"),
    )
