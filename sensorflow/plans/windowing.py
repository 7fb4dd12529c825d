"""Windowed reports over the sensor readings table.

Each function takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the tables as views; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import countwindows, sessions, windows
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

TUMBLING_WINDOW_COUNT_SQL = """
SELECT id,
       to_timestamp(ts - (ts % 15 + 15) % 15) AS window_start,
       to_timestamp(ts - (ts % 15 + 15) % 15 + 15) AS window_end,
       count(*) AS n
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

TUMBLING_WINDOW_END_COUNT_SQL = """
SELECT id, (ts - (ts % 15 + 15) % 15 + 15) * 1000 AS window_end_ms, count(*) AS n
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

PROCESSING_TIME_WINDOW_COUNT_SQL = """
SELECT id,
       to_timestamp(epoch_us(arrival_time) // 15000000 * 15) AS window_start,
       to_timestamp(epoch_us(arrival_time) // 15000000 * 15 + 15) AS window_end,
       count(*) AS n
FROM sensor_readings
GROUP BY 1, 2, 3
"""

WINDOW_TEMPERATURE_SUM_SQL = """
SELECT id,
       to_timestamp(ts - (ts % 15 + 15) % 15) AS window_start,
       arg_min(ts, seq) AS first_ts,
       sum(temperature) AS temperature
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

COUNT_WINDOW_FRAMES_SQL = """
WITH numbered AS (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, n,
       first_value(seq) OVER w AS first_seq,
       seq AS last_seq,
       count(*) OVER w AS "rows"
FROM numbered
WINDOW w AS (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
QUALIFY n % 2 = 0
"""

COUNT_WINDOW_MEAN_SQL = """
WITH numbered AS (
  SELECT id, seq, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, n, avg(temperature) OVER w AS mean
FROM numbered
WINDOW w AS (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
QUALIFY n % 2 = 0
"""

SESSION_WINDOW_COUNT_SQL = """
WITH marked AS (
  SELECT id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 10 THEN 0 ELSE 1 END AS opens
  FROM sensor_readings WHERE ts IS NOT NULL),
numbered AS (
  SELECT id, ts, sum(opens) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s
  FROM marked)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 10) AS session_end,
       count(*) AS n
FROM numbered GROUP BY id, s
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_readings")


def tumbling_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 15-second event-time window."""
    return windows.tumbling_counts(_readings(spark, folder), 15)


def tumbling_window_end_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 15-second window, keyed by the window end in milliseconds."""
    return windows.tumbling_end_counts(_readings(spark, folder), 15)


def processing_time_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in 15-second windows of arrival time."""
    return windows.processing_time_counts(_readings(spark, folder), "15 seconds")


def window_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature sum per sensor and 15-second window with the first arrived event time."""
    return windows.window_sums_first_ts(_readings(spark, folder), 15)


def count_window_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding count windows (size 10, slide 2) per sensor, described by their first and last seq."""
    readings = _readings(spark, folder).where("temperature IS NOT NULL")
    return countwindows.count_window_frames(readings, size=10, slide=2)


def count_window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature of each sliding count window (size 10, slide 2) per sensor."""
    readings = _readings(spark, folder).where("temperature IS NOT NULL")
    return countwindows.count_window_means(readings, size=10, slide=2)


def session_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and event-time session with a 10-second gap."""
    return sessions.session_counts(_readings(spark, folder), gap_seconds=10)
