"""Streaming jobs over tables read as streams, run until the available input is processed.

Each query reads its table with Spark's file source, runs the streaming job with a checkpoint
into a fresh folder beneath ``spark.checkpoint.dir`` and returns the rows the job delivered.
The same job functions run unchanged on folders that keep receiving files, or on any other
streaming DataFrame of the same shape. With ``processing_time`` (for example ``"1 minute"``) a job
keeps running on that trigger until its ``query`` is stopped; started again on the same folder, it
goes on after the last row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators import words
from sensorflow.operators.prefix import Running
from sensorflow.operators.routing import NORMAL, WARNING, is_high
from sensorflow.plans.analysis import FIRST_SECOND, LAST_SECOND
from sensorflow.session import fresh_dir, prepare, use_rocksdb_state
from sensorflow.sinks.files import run_query, write_parquet
from sensorflow.sources.ordered import read_ordered_stream
from sensorflow.sources.tables import SENSOR_INCREMENTS, read_table, read_table_stream, table_path
from sensorflow.sources.text import number_lines, watch_text_files
from sensorflow.streaming import carried
from sensorflow.streaming.store import BatchStore, run_batches

# NaN is recognised by its text, since DuckDB folds isnan() to false from Parquet statistics.
TEMPERATURE_ALERTS_SQL = """
WITH r AS (
  SELECT seq, id, ts, temperature,
         CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' AND temperature > 30
              THEN 'high temp warning' ELSE 'normal' END AS status
  FROM sensor_readings WHERE temperature IS NOT NULL),
p AS (SELECT *, lag(status, 1, 'normal') OVER (PARTITION BY id ORDER BY seq) AS before FROM r)
SELECT seq, id, ts, temperature, status FROM p WHERE status <> before
"""

DAILY_RECORD_HIGHS_SQL = f"""
WITH r AS (
  SELECT seq, id, CAST(to_timestamp(ts) AS DATE) AS day, temperature FROM sensor_readings
  WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan'
    AND ts BETWEEN {FIRST_SECOND} AND {LAST_SECOND}),
p AS (
  SELECT *, max(temperature) OVER (PARTITION BY id, day ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM r)
SELECT * FROM p WHERE previous IS NULL OR temperature > previous
"""

INCREMENTS_SOURCE_STREAM_SQL = "SELECT seq, id, ts_ms, delta FROM sensor_increments"


def run_to_parquet(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming DataFrame into a Parquet folder until its available input is done."""
    write_parquet(df, path, checkpoint=checkpoint)


def _delivered(spark: SparkSession, stream: DataFrame, label: str) -> DataFrame:
    out = fresh_dir(spark, label)
    run_to_parquet(stream, f"{out}/data", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/data")


def _readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table_stream(spark, folder, "sensor_readings")


def rolling_sums(readings: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream readings; per reading, the running sum of its sensor's temperatures."""
    return carried.run_running_stream(
        readings, work_dir, ["id"], ["seq"], [Running("total", "sum", F.col("temperature"))],
        lambda rows: rows.select("seq", "id", "total"), processing_time=processing_time,
    )


def rolling_maxima(readings: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream readings; per reading, its own time with its sensor's highest temperature so far."""
    return carried.run_running_stream(
        readings, work_dir, ["id"], ["seq"], [Running("__max", "max", F.col("temperature"))],
        lambda rows: rows.select("seq", "id", "ts", F.col("__max").alias("temperature")),
        processing_time=processing_time,
    )


def rolling_hottest(readings: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream readings; per reading, its sensor's hottest reading so far (earliest on ties)."""
    best = F.when(
        F.col("temperature").isNotNull(),
        F.struct(F.col("temperature").alias("v"), (-F.col("seq")).alias("neg_seq"),
                 F.col("ts").alias("ts")),
    )
    return carried.run_running_stream(
        readings, work_dir, ["id"], ["seq"], [Running("__best", "max", best)],
        lambda rows: rows.select(
            "seq", "id", (-F.col("__best.neg_seq")).alias("max_seq"),
            F.col("__best.ts").alias("max_ts"), F.col("__best.v").alias("max_temperature"),
        ),
        processing_time=processing_time,
    )


def temperature_alerts(
    readings: DataFrame, work_dir: str, processing_time: str | None = None
) -> BatchStore:
    """Stream readings; one row whenever a sensor becomes too hot or is normal again.

    Readings without a temperature change nothing.
    """
    high = is_high(F.col("temperature"))
    status = F.when(high, F.lit(WARNING)).otherwise(F.lit(NORMAL))
    before = Running("before", "max", F.struct("seq", "status"), inclusive=False)
    changed = F.col("status") != F.coalesce(F.col("before.status"), F.lit(NORMAL))
    return carried.run_running_stream(
        readings.where("temperature is not null").withColumn("status", status),
        work_dir, ["id"], ["seq"], [before],
        lambda rows: rows.where(changed).select("seq", "id", "ts", "temperature", "status"),
        processing_time=processing_time,
    )


def record_highs(
    readings: DataFrame, work_dir: str, keys: dict[str, Column], processing_time: str | None = None
) -> BatchStore:
    """Stream readings; those that are hotter than all earlier ones with the same ``keys``.

    ``keys`` names the columns or expressions that group the readings. ``previous`` is the record
    that a reading breaks, null for a group's first. Readings without a temperature are skipped.
    """
    valued = readings.where("temperature is not null and not isnan(temperature)").withColumns(keys)
    previous = Running("previous", "max", F.col("temperature"), inclusive=False)
    broken = F.col("previous").isNull() | (F.col("temperature") > F.col("previous"))
    return carried.run_running_stream(
        valued, work_dir, list(keys), ["seq"], [previous],
        lambda rows: rows.where(broken).select("seq", *keys, "temperature", "previous"), processing_time=processing_time,
    )


def daily_record_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are the hottest of their sensor so far on their day."""
    dated = _readings_stream(spark, folder).where(F.col("ts").between(FIRST_SECOND, LAST_SECOND))
    keys = {"id": F.col("id"), "day": F.timestamp_seconds("ts").cast("date")}
    return record_highs(dated, fresh_dir(spark, "daily_record_highs"), keys).read_output()


def stream_levels(
    increments: DataFrame, baselines: DataFrame, work_dir: str, processing_time: str | None = None
) -> BatchStore:
    """Stream increments; per increment, its sensor's base plus all non-null deltas so far."""
    return carried.run_running_stream(
        increments, work_dir, ["id"], ["seq"], [Running("__sum", "sum", F.col("delta"))],
        lambda rows: rows.join(baselines.select("id", "base"), "id", "left").select(
            "seq", "id", "ts_ms",
            (F.col("base") + F.coalesce(F.col("__sum"), F.lit(0.0))).alias("level"),
        ),
        processing_time=processing_time,
    )


def rolling_temperature_sum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming running temperature sum per sensor, one row per arriving reading."""
    return rolling_sums(_readings_stream(spark, folder), fresh_dir(spark, "rolling_temperature_sum_stream")).read_output()


def rolling_max_latest_ts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming running maximum temperature with each reading's own time."""
    return rolling_maxima(_readings_stream(spark, folder), fresh_dir(spark, "rolling_max_latest_ts_stream")).read_output()


def rolling_hottest_reading_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming hottest reading so far per sensor, one row per arriving reading."""
    return rolling_hottest(_readings_stream(spark, folder), fresh_dir(spark, "rolling_hottest_reading_stream")).read_output()


def temperature_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the readings table for sensors that become too hot or normal again."""
    return temperature_alerts(_readings_stream(spark, folder), fresh_dir(spark, "temperature_alerts_job")).read_output()


def count_window_mean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sliding count-window means (size 10, slide 2) per sensor."""
    readings = _readings_stream(spark, folder)
    return carried.count_window_means_stream(readings, fresh_dir(spark, "count_window_mean_stream")).read_output()


def sensor_level_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sensor levels from the increments feed and the fixed baselines table."""
    prepare(spark)
    increments = read_table_stream(spark, folder, "sensor_increments")
    baselines = read_table(spark, folder, "sensor_baselines")
    return stream_levels(increments, baselines, fresh_dir(spark, "sensor_level_stream")).read_output()


def running_word_counts(lines: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream text lines and write, per token, how often its word has occurred so far.

    Per-word totals carry between micro-batches in a table; inside a batch the running count is
    the skew-safe prefix scan, so the most frequent words are counted by many tasks.
    """
    return carried.run_running_stream(
        words.tokens(lines), work_dir, ["word"], ["line_id", "pos"], [Running("n", "count", F.lit(1))],
        lambda rows: rows.select("line_id", "pos", "word", "n"), bucket_order="line_id",
        processing_time=processing_time,
    )


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming running word count: one row per token with its word's count so far."""
    prepare(spark)
    lines = read_table_stream(spark, folder, "word_lines")
    return running_word_counts(lines, fresh_dir(spark, "running_word_count")).read_output()


def word_totals(
    lines: DataFrame, output_path: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Keep each word's total current as lines stream in.

    Totals live in the streaming aggregate's state; every micro-batch writes the totals it
    changed to ``output_path/batch_id=<id>``, replacing a failed attempt's output.
    """
    counts = words.word_counts(words.tokens(lines))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(each)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, processing_time)


def current_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Each word's latest total written by :func:`word_totals`."""
    log = spark.read.parquet(output_path)
    return log.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def word_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming word totals over the word lines table; returns the final totals."""
    prepare(spark)
    use_rocksdb_state(spark)
    out = fresh_dir(spark, "word_totals_stream")
    word_totals(read_table_stream(spark, folder, "word_lines"), f"{out}/totals", f"{out}/_checkpoint")
    return current_totals(spark, f"{out}/totals")


def stream_text_lines(raw: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Number the lines of each arriving file and write ``(file_name, line_no, line)``.

    ``raw`` comes from :func:`sensorflow.sources.text.watch_text_files`; each file arrives whole
    in one micro-batch, where its lines are numbered.
    """
    return run_batches(raw, work_dir, lambda batch, store: store.write(number_lines(batch), "output"), processing_time)


def text_lines_job(spark: SparkSession, input_folder: str, output_path: str) -> DataFrame:
    """Watch ``input_folder`` for text files, read what is there and return every line."""
    store = stream_text_lines(watch_text_files(prepare(spark), input_folder), output_path)
    if store.last_batch() < 0:  # no file has arrived yet
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    return store.read_output()


def increments_source_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the increments table through the offset-tracking custom source."""
    prepare(spark)
    stream = read_ordered_stream(spark, table_path(folder, "sensor_increments"), SENSOR_INCREMENTS)
    return _delivered(spark, stream, "increments_source_stream")
