"""Streaming window and late-data jobs over the readings table, with an exact watermark.

Each query streams the readings table until the available input is processed, writes its
outputs beneath a fresh folder of ``spark.checkpoint.dir`` and returns the final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import sessions
from sensorflow.plans.lateness import DELAY_MS, LATENESS_MS, WINDOW_MS
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import is_complete
from sensorflow.sources.tables import SENSOR_READINGS, read_table_stream
from sensorflow.streaming import watermarked as wm
from sensorflow.streaming.store import BatchStore, run_batches

_SEEN = """
WITH r AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM sensor_readings WHERE ts IS NOT NULL)
"""

TUMBLING_WINDOW_COUNT_STREAM_SQL = _SEEN + """
, w AS (SELECT *, ts - (ts % 15 + 15) % 15 + 15 AS wend FROM r)
SELECT id, wend * 1000 AS window_end_ms, count(*) AS n
FROM w WHERE seen IS NULL OR seen - 60 < wend GROUP BY id, wend
"""

SESSION_WINDOW_COUNT_STREAM_SQL = _SEEN + """
, kept AS (SELECT id, ts FROM r WHERE seen IS NULL OR ts >= seen - 3600),
marked AS (
  SELECT id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 10 THEN 0 ELSE 1 END AS opens
  FROM kept),
numbered AS (
  SELECT id, ts, sum(opens) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s
  FROM marked)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 10) AS session_end,
       count(*) AS n
FROM numbered GROUP BY id, s
"""


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table_stream(spark, folder, "sensor_readings")


def run_lateness_job(
    readings: DataFrame, work_dir: str, counts: bool = False, tags: bool = False,
    processing_time: str | None = None,
) -> BatchStore:
    """Keep lateness-aware window sums and a side output of dropped rows; with ``tags``, also
    write every row's lateness status, with ``counts`` per-window counts of all rows.

    With ``processing_time`` the job keeps running on that trigger until its ``query`` is stopped."""
    handler = wm.lateness_handler(WINDOW_MS, DELAY_MS, LATENESS_MS, tags=tags, counts=counts)
    return run_batches(readings, work_dir, handler, processing_time)


def late_data_tags_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming on_time / late / dropped tags of each arriving reading."""
    store = run_lateness_job(_stream(spark, folder), fresh_dir(spark, "late_data_tags_stream"), tags=True)
    return store.read_all("tags").select("seq", "id", "window_end_ms", "status")


def late_window_sums_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-window temperature sums, updated by late rows; dropped rows go aside."""
    store = run_lateness_job(_stream(spark, folder), fresh_dir(spark, "late_window_sums_stream"))
    return wm.final_sums(store).select("id", "window_end_ms", "n", "temperature")


def time_window_outputs(readings: DataFrame, output: str) -> str:
    """Run the windowed job over a stream and write each of its outputs as a plain table.

    One pass over the stream feeds the counts per window, by start and end and by end alone, the
    sums that late rows still change, and the rows too late for their window. State and
    checkpoints are kept under ``output``, so a later call with the same folder goes on where
    this one stopped. Returns the folder with the tables as they stand after the last batch; a
    table that an interrupted call left incomplete is written again.
    """
    store = run_lateness_job(readings, f"{output}/job", counts=True)
    tables = {
        "window_counts": window_counts(store),
        "window_end_counts": window_end_counts(store),
        "window_sums": wm.final_sums(store).select("id", "window_end_ms", "n", "temperature"),
        "late_readings": late_rows(store),
    }
    folder = f"{output}/tables/after-batch-{store.last_batch()}"
    for name, table in tables.items():
        if not is_complete(table.sparkSession, f"{folder}/{name}"):
            table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return folder


def run_time_window_job(spark: SparkSession, input_path: str, output: str) -> str:
    """The windowed job from a folder of Parquet readings to a folder of output tables."""
    prepare(spark)
    return time_window_outputs(spark.readStream.schema(SENSOR_READINGS).parquet(input_path), output)


def time_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed job with all its outputs; returns the counts per sensor and window end."""
    written = time_window_outputs(_stream(spark, folder), fresh_dir(spark, "time_window_job"))
    return spark.read.parquet(f"{written}/window_end_counts")


def window_end_counts(store: BatchStore) -> DataFrame:
    """Per sensor and window end, all rows counted over every batch of the job."""
    return store.read_all("counts").groupBy("id", "window_end_ms").agg(
        F.sum("n").cast("long").alias("n")
    )


def window_counts(store: BatchStore, size_ms: int = WINDOW_MS) -> DataFrame:
    """The job's window counts with window start and end as timestamps."""
    return window_end_counts(store).select(
        "id",
        F.timestamp_millis(F.col("window_end_ms") - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "n",
    )


def late_rows(store: BatchStore) -> DataFrame:
    """The job's side output: rows too late for their window."""
    return store.read_output("late")


def tumbling_window_count_stream(
    spark: SparkSession, folder: str, size_s: int = 15, delay_s: int = 60
) -> DataFrame:
    """Streaming 15-second window counts, each window emitted once after the watermark (one
    minute behind the latest event) passes its end."""
    handler = wm.closing_windows_handler(lambda: F.col("ts"), size_s, delay_s)
    store = run_batches(
        _stream(spark, folder), fresh_dir(spark, "tumbling_window_count_stream"), handler
    )
    return wm.emitted_and_open(store).select(
        "id", (F.col("window_end") * 1000).alias("window_end_ms"), F.col("n").cast("long")
    )


def processing_time_window_counts(
    readings: DataFrame, work_dir: str, clock: str | None = "arrival_time", size_s: int = 15
) -> DataFrame:
    """Stream readings; per sensor and window of processing time, the number of readings, each
    window emitted once after it has passed. No reading is lost if the clock steps back.

    ``clock`` names a column holding each row's processing time; with ``None`` every row is
    stamped with the time its micro-batch is processed.
    """
    size_us = size_s * 1000 * 1000
    stamp = (lambda: F.unix_micros(F.current_timestamp())) if clock is None else (
        lambda: F.unix_micros(F.col(clock))
    )
    handler = wm.closing_windows_handler(stamp, size_us, 0, discard_late=False)
    store = run_batches(readings, work_dir, handler)
    parts = wm.emitted_and_open(store).groupBy("id", "window_start", "window_end")
    return parts.agg(F.sum("n").alias("n")).select(
        "id",
        F.timestamp_micros("window_start").alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        F.col("n").cast("long"),
    )


def processing_time_window_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 15-second window counts by arrival time, each window emitted once."""
    return processing_time_window_counts(
        _stream(spark, folder), fresh_dir(spark, "processing_time_window_count_stream")
    )


def session_window_count_stream(
    spark: SparkSession, folder: str, gap_s: int = 10, delay_s: int = 3600
) -> DataFrame:
    """Streaming sessions with a 10-second gap, emitted once the watermark (an hour behind the
    latest event) has passed them."""
    handler = wm.sessions_handler(gap_s, delay_s)
    readings = _stream(spark, folder).select("seq", "id", "ts")
    store = run_batches(readings, fresh_dir(spark, "session_window_count_stream"), handler)
    return sessions.session_frame(wm.emitted_and_open(store), gap_s)
