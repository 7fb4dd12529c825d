"""Late-data reports over the readings table: status tags, side output, lateness-aware sums.

Windows of 15 seconds, no watermark delay and one minute of allowed lateness, all in
milliseconds; the watermark is global across sensors and advances in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import lateness
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

WINDOW_MS = 15000
DELAY_MS = 0
LATENESS_MS = 60000

_TAGS = """
WITH rows AS (SELECT *, ts * 1000 AS e FROM sensor_readings WHERE ts IS NOT NULL),
marks AS (
  SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         e - ((e % 15000) + 15000) % 15000 + 15000 AS window_end_ms
  FROM rows),
tags AS (
  SELECT *, CASE WHEN wm IS NULL THEN 'on_time'
                 WHEN wm >= window_end_ms - 1 + 60000 THEN 'dropped'
                 WHEN wm >= window_end_ms - 1 THEN 'late'
                 ELSE 'on_time' END AS status
  FROM marks)
"""

LATE_DATA_TAGS_SQL = _TAGS + "SELECT seq, id, window_end_ms, status FROM tags"

LATE_SIDE_OUTPUT_SQL = _TAGS + """
SELECT seq, id, ts, temperature, arrival_time FROM tags WHERE status = 'dropped'
"""

LATE_WINDOW_SUMS_SQL = _TAGS + """
SELECT id, window_end_ms, count(*) AS n, sum(temperature) AS temperature
FROM tags WHERE status <> 'dropped' GROUP BY id, window_end_ms
"""


def tagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    readings = read_table(spark, folder, "sensor_readings")
    return lateness.tag_lateness(readings, WINDOW_MS, DELAY_MS, LATENESS_MS)


def late_data_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading tagged on_time, late or dropped against the global watermark."""
    return tagged_readings(spark, folder).select("seq", "id", "window_end_ms", "status")


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their window, which a windowed job discards."""
    tagged = tagged_readings(spark, folder)
    return tagged.where(tagged.status == lateness.DROPPED).select(
        "seq", "id", "ts", "temperature", "arrival_time"
    )


def late_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and window, count and temperature sum of rows on time or up to a minute late."""
    return lateness.lateness_window_sums(tagged_readings(spark, folder))
