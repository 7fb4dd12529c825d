"""Per-sensor rolling aggregates, levels from increments, and final per-sensor values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import rolling
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

_RUN = "WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"

ROLLING_TEMPERATURE_SUM_SQL = f"""
SELECT seq, id, sum(temperature) OVER w AS total FROM sensor_readings {_RUN}
"""

ROLLING_HOTTEST_READING_SQL = f"""
WITH best AS (
  SELECT seq, id,
         max(CASE WHEN temperature IS NOT NULL
                  THEN struct_pack(v := temperature, n := -seq, t := ts) END) OVER w AS b
  FROM sensor_readings {_RUN})
SELECT seq, id, -b.n AS max_seq, b.t AS max_ts, b.v AS max_temperature FROM best
"""

ROLLING_MAX_LATEST_TS_SQL = f"""
SELECT seq, id, ts, max(temperature) OVER w AS temperature FROM sensor_readings {_RUN}
"""

HOTTEST_READING_PER_SENSOR_SQL = """
WITH best AS (
  SELECT id, max(struct_pack(v := temperature, n := -seq, t := ts)) AS b
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT id, -b.n AS seq, b.t AS ts, b.v AS temperature FROM best
"""

LATEST_TEMP_PER_SENSOR_SQL = """
SELECT id, arg_max(temperature, seq) AS temp FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY id
"""

SENSOR_LEVEL_SQL = """
SELECT i.seq, i.id, i.ts_ms,
       b.base + coalesce(sum(i.delta) OVER (PARTITION BY i.id ORDER BY i.seq
                                            ROWS UNBOUNDED PRECEDING), 0) AS level
FROM sensor_increments i LEFT JOIN sensor_baselines b ON i.id = b.id
"""

CURRENT_SENSOR_LEVEL_SQL = """
SELECT i.id, arg_max(i.ts_ms, i.seq) AS last_ts_ms,
       any_value(b.base) + coalesce(sum(i.delta), 0) AS level
FROM sensor_increments i LEFT JOIN sensor_baselines b ON i.id = b.id
GROUP BY i.id
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_readings")


def rolling_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of each sensor's temperatures in arrival order, one row per reading."""
    readings = _readings(spark, folder).select("seq", "id", "temperature")
    return rolling.running_sum(readings).select("seq", "id", "total")


def rolling_hottest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """For each reading, the hottest reading of its sensor so far."""
    readings = _readings(spark, folder).select("seq", "id", "ts", "temperature")
    return rolling.running_hottest(readings).select(
        "seq", "id", "max_seq", "max_ts", "max_temperature"
    )


def rolling_max_latest_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's own time with the highest temperature of its sensor so far."""
    readings = _readings(spark, folder).select("seq", "id", "ts", "temperature")
    return rolling.running_max(readings, name="__max").select(
        "seq", "id", "ts", F.col("__max").alias("temperature")
    )


def hottest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The hottest reading of each sensor over all its readings."""
    return rolling.hottest_per_key(_readings(spark, folder))


def latest_temp_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reported temperature of each sensor by arrival order."""
    return rolling.latest_per_key(_readings(spark, folder))


def _increments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return (
        read_table(spark, folder, "sensor_increments"),
        read_table(spark, folder, "sensor_baselines"),
    )


def sensor_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's level after every increment: baseline plus all deltas so far."""
    increments, baselines = _increments(spark, folder)
    return rolling.levels(increments, baselines).select("seq", "id", "ts_ms", "level")


def current_sensor_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's level after all its increments, with the time of the last one."""
    increments, baselines = _increments(spark, folder)
    return rolling.current_levels(increments, baselines)
