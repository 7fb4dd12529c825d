"""Operational reports on the sensor feeds: silences, broken input files and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import parsing
from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running
from sensorflow.plans.lateness import LATE_SIDE_OUTPUT_SQL, tagged_readings
from sensorflow.plans.lines import BAD_SENSOR_LINES_SQL
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

#: A sensor silent for longer than this many seconds of event time is reported.
SILENCE_SECONDS = 600

SENSOR_SILENCES_SQL = f"""
WITH r AS (
  SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev
  FROM sensor_readings WHERE ts IS NOT NULL)
SELECT id, to_timestamp(prev) AS silent_from, to_timestamp(ts) AS silent_until, ts - prev AS seconds
FROM r WHERE ts - prev > {SILENCE_SECONDS}
"""

QUARANTINE_BY_FILE_SQL = BAD_SENSOR_LINES_SQL.replace(
    "SELECT line_id, file_name, line_no, line, reason FROM reasons WHERE reason IS NOT NULL",
    "SELECT file_name, reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL "
    "GROUP BY file_name, reason",
)

DROPPED_READINGS_PER_HOUR_SQL = LATE_SIDE_OUTPUT_SQL.replace(
    "SELECT seq, id, ts, temperature, arrival_time FROM tags WHERE status = 'dropped'",
    "SELECT id, to_timestamp(ts - (ts % 3600 + 3600) % 3600) AS hour_start, count(*) AS dropped "
    "FROM tags WHERE status = 'dropped' GROUP BY 1, 2",
)

TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM sensor_messages GROUP BY topic, "partition"
"""

SENSOR_TEMP_AUDIT_SQL = """
WITH latest AS (
  SELECT id, arg_max(temperature, seq) AS latest
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT coalesce(s.id, l.id) AS id, s.temp AS stored, l.latest,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN l.id IS NULL THEN 'no_readings'
            WHEN s.temp = l.latest THEN 'equal' ELSE 'differs' END AS status
FROM sensor_temp s FULL JOIN latest l ON s.id = l.id
"""


def sensor_silences(spark: SparkSession, folder: str, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Periods longer than ``seconds`` in which a sensor sent no reading, by event time.

    The previous reading of each reading comes from the skew-safe prefix scan (an exclusive
    running maximum of event time in event-time order), so a busy sensor is spread over tasks.
    """
    prepare(spark)
    rows = read_table(spark, folder, "sensor_readings").where(F.col("ts").isNotNull()).select(
        "id", "ts", "seq"
    )
    width = bucket_width_for(rows, "ts")
    prev = running(
        rows, ["id"], ["ts", "seq"], bucket_by_width("ts", width),
        [Running("prev", "max", F.col("ts"), inclusive=False)],
    )
    gaps = prev.where(F.col("ts") - F.col("prev") > F.lit(int(seconds)))
    return gaps.select(
        "id",
        F.timestamp_seconds("prev").alias("silent_from"),
        F.timestamp_seconds("ts").alias("silent_until"),
        (F.col("ts") - F.col("prev")).alias("seconds"),
    )


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor text lines that fail to parse, counted per source file and reason."""
    prepare(spark)
    bad = parsing.bad_lines(read_table(spark, folder, "sensor_lines"))
    return bad.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def dropped_readings_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their 15-second window, per sensor and hour of event time."""
    tagged = tagged_readings(spark, folder).where(F.col("status") == "dropped")
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
    return tagged.groupBy("id", F.timestamp_seconds(hour).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("dropped")
    )


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, how many records were read, read again, or never arrived.

    Offsets are counted one by one first, so a busy partition is spread over all tasks.
    """
    prepare(spark)
    offsets = read_table(spark, folder, "sensor_messages").groupBy("topic", "partition", "offset").count()
    return (
        offsets.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count("*").alias("records"),
            (F.sum("count") - F.count("*")).alias("copies"),
        )
        .withColumn("missing", F.expr("last_offset - first_offset + 1 - records"))
    )


def sensor_temp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The stored temperature of each sensor beside its latest reading, to find outdated rows."""
    prepare(spark)
    readings = read_table(spark, folder, "sensor_readings").where("temperature is not null")
    latest = readings.groupBy("id").agg(F.max_by("temperature", "seq").alias("latest"))
    stored = read_table(spark, folder, "sensor_temp").select("id", F.col("temp").alias("stored"), F.lit(True).alias("kept"))
    status = F.expr(
        "case when kept is null then 'missing' when latest is null then 'no_readings'"
        " when stored = latest then 'equal' else 'differs' end"
    )
    return stored.join(latest, "id", "full").select("id", "stored", "latest", status.alias("status"))
