"""Histories of the sensors: levels at each reading, temperatures over time, and one record of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.text import utf8_text
from sensorflow.operators.parsing import with_parse
from sensorflow.operators.prefix import Running
from sensorflow.operators.rolling import levels_at
from sensorflow.plans.analysis import clean_id
from sensorflow.plans.lines import SENSOR_LINES_INGEST_SQL
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import write_parquet
from sensorflow.sources.tables import read_table, read_table_stream, table_path
from sensorflow.sources.topics import drop_rereads
from sensorflow.streaming.carried import running_with_carry
from sensorflow.streaming.store import BatchStore, run_batches

#: So many versions of one sensor are sorted at once.
VERSIONS_PER_RANGE = 1 << 14

READINGS_WITH_LEVEL_SQL = """
SELECT r.seq, r.id, r.ts, r.temperature, any_value(b.base) + coalesce(sum(i.delta), 0) AS level
FROM sensor_readings r LEFT JOIN sensor_baselines b ON b.id = r.id
LEFT JOIN sensor_increments i ON i.id = r.id AND i.ts_ms <= CAST(r.ts AS HUGEINT) * 1000
WHERE r.ts IS NOT NULL GROUP BY r.seq, r.id, r.ts, r.temperature
"""

SENSOR_TEMP_HISTORY_SQL = """
WITH r AS (
  SELECT seq, id, temperature, arrival_time, row_number() OVER w AS place, lag(temperature) OVER w AS before
  FROM sensor_readings WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, row_number() OVER v AS version, temperature AS temp, arrival_time AS valid_from,
       lead(arrival_time) OVER v AS valid_to
FROM r WHERE place = 1 OR temperature IS DISTINCT FROM before WINDOW v AS (PARTITION BY id ORDER BY seq)
"""

# Full-width digits are the only characters of the tables' ids that the Unicode form changes, and
# only invalid bytes are decoded as question marks.
MERGED_HISTORY_SQL = f"""
WITH topic_lines AS (
  SELECT DISTINCT "partition" AS line_id, topic AS file_name, "offset" AS line_no, replace(decode(value, 'replace'), '?', '\ufffd') AS line
  FROM sensor_messages WHERE value IS NOT NULL),
feeds AS (
  SELECT 'table' AS feed, id, ts, temperature FROM sensor_readings
  WHERE ts IS NOT NULL AND temperature IS NOT NULL
  UNION ALL SELECT 'file', id, ts, temperature FROM ({SENSOR_LINES_INGEST_SQL})
  UNION ALL SELECT 'topic', id, ts, temperature FROM ({SENSOR_LINES_INGEST_SQL.replace("sensor_lines", "topic_lines")})),
named AS (SELECT *, trim(lower(translate(id, '０１２３４５６７８９', '0123456789')), ' ') AS clean FROM feeds)
SELECT clean AS id, ts, temperature, count(*) FILTER (feed = 'table') AS from_table,
       count(*) FILTER (feed = 'file') AS from_file, count(*) FILTER (feed = 'topic') AS from_topic
FROM named GROUP BY clean, ts, temperature
"""


def readings_with_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with a time, beside the level that its sensor's increments give for that moment."""
    prepare(spark)
    readings = read_table(spark, folder, "sensor_readings").select("seq", "id", "ts", "temperature")
    increments = read_table(spark, folder, "sensor_increments")
    return levels_at(readings, increments, read_table(spark, folder, "sensor_baselines"))


def keep_temperatures(readings: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream readings; a new version of a sensor's temperature begins whenever it changes.

    Each version is written once, with its number and the arrival time of its first reading. Read
    them with :func:`temperature_history`. Readings without a temperature are skipped.
    """
    before = Running("before", "max", F.struct("seq", "temperature"), inclusive=False)
    version = Running("version", "count", F.lit(1))
    same = F.col("before").isNotNull() & F.col("before.temperature").eqNullSafe(F.col("temperature"))

    def handle(batch: DataFrame, store: BatchStore) -> None:
        changed = running_with_carry(batch, store, ["id"], ["seq"], [before]).where(~same).drop("before").persist()
        try:
            numbered = running_with_carry(changed, store, ["id"], ["seq"], [version], state="versions")
            store.write(
                numbered.select("id", "version", F.col("temperature").alias("temp"), F.col("arrival_time").alias("valid_from")),
                "output",
            )
        finally:
            changed.unpersist()

    rows = readings.where("temperature is not null").select("seq", "id", "temperature", "arrival_time")
    return run_batches(rows, work_dir, handle, processing_time)


def temperature_history(store: BatchStore, per_range: int = VERSIONS_PER_RANGE) -> DataFrame:
    """``(id, version, temp, valid_from, valid_to)`` as of the last complete batch.

    A version holds until the next one begins. Ends are not stored but follow from the next
    version, so at any moment exactly one version of each sensor is current (``valid_to`` is null).
    A sensor's versions are cut into ranges, so that a busy sensor is spread over tasks. The first
    version of a range is also placed in the range before, where it ends the last one.
    """
    own = F.expr(f"version div {int(per_range)}")
    ranges = F.array_distinct(F.array(own, F.expr(f"(version - 1) div {int(per_range)}")))
    following = F.lead("valid_from").over(Window.partitionBy("id", "range").orderBy("version"))
    return (
        store.read_output()
        .withColumn("range", F.explode(ranges))
        .withColumn("valid_to", F.when(F.col("id").isNotNull(), following))
        .where(F.col("range") == own)
        .select("id", "version", "temp", "valid_from", "valid_to")
    )


def sensor_temp_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature that each sensor has had, with the time it held."""
    readings = read_table_stream(prepare(spark), folder, "sensor_readings")
    return temperature_history(keep_temperatures(readings, fresh_dir(spark, "sensor_temp_history_job")))


def received_readings(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """``(feed, id, ts, temperature, reason, value)`` for all rows of the three feeds.

    ``reason`` says why a row is incomplete or cannot be parsed, else it is null; ``value`` is the
    row as received. Records that the topic delivered again are left out.
    """
    columns = ["id", "ts", "temperature", "reason", "value"]
    reason = F.when(F.col("ts").isNull(), "null_ts").when(F.col("temperature").isNull(), "null_temperature")
    typed = readings.withColumns({"reason": reason, "value": F.to_json(F.struct(*readings.columns))})
    texts = with_parse(lines.select(F.col("line").alias("value")), "value")
    messages = with_parse(drop_rereads(records).select(utf8_text(F.col("value")).alias("value")), "value")
    feeds = {"table": typed, "file": texts, "topic": messages}
    first, *others = [rows.select(F.lit(feed).alias("feed"), *columns) for feed, rows in feeds.items()]
    for rows in others:
        first = first.unionByName(rows)
    return first


def merged_history(received: DataFrame) -> DataFrame:
    """One row per reading, with the number of times that each feed delivered it.

    Rows with the same clean id, time and temperature are one reading. They are counted partially
    before the shuffle, so a reading that was delivered very often loads no task.
    """
    counts = [F.count_if(F.col("feed") == feed).alias(f"from_{feed}") for feed in ("table", "file", "topic")]
    complete = received.where("reason is null").withColumn("id", clean_id(F.col("id")))
    return complete.groupBy("id", "ts", "temperature").agg(*counts)


def run_merged_history_job(
    spark: SparkSession, readings_path: str, lines_path: str, records_path: str, output_path: str
) -> None:
    """Merge three tables of readings into ``output_path/history``; rows that are incomplete or
    cannot be parsed go to ``output_path/quarantine`` with their feed. A further run replaces both."""
    tables = [prepare(spark).read.parquet(path) for path in (readings_path, lines_path, records_path)]
    received = received_readings(*tables)
    write_parquet(merged_history(received), f"{output_path}/history")
    write_parquet(received.where("reason is not null").select("feed", "reason", "value"), f"{output_path}/quarantine")


def merged_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of the table, the text files and the topic as one history without repeats."""
    out = fresh_dir(spark, "merged_history_job")
    names = ("sensor_readings", "sensor_lines", "sensor_messages")
    run_merged_history_job(spark, *[table_path(folder, name) for name in names], out)
    return spark.read.parquet(f"{out}/history")
