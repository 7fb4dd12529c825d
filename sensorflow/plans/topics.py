"""Jobs between message topics, readings and keyed tables.

The sensor topic is read as a stream of Kafka-shaped records. Jobs that would talk to Kafka,
a key-value store or a database take brokers or client settings as arguments; the table-driven
queries below stream the landed records table instead, publish to landing folders and keep
keyed tables as Parquet logs, so they run wherever Spark runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.text import double_text, reading_text
from sensorflow.operators import routing
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import for_each_batch
from sensorflow.sinks.keyed import KeyedLog
from sensorflow.sinks.topics import as_messages, publish
from sensorflow.sources import topics
from sensorflow.sources.tables import read_table, read_table_stream
from sensorflow.streaming.store import BatchStore, run_batches

_TEMP_TEXT = """CASE WHEN temperature IS NULL THEN 'null'
            WHEN CAST(temperature AS VARCHAR) = 'nan' THEN 'NaN'
            WHEN temperature = 'infinity'::DOUBLE THEN 'Infinity'
            WHEN temperature = '-infinity'::DOUBLE THEN '-Infinity'
            ELSE CAST(temperature AS VARCHAR) END"""

_LATEST = """
WITH l AS (SELECT id, arg_max(temperature, seq) AS temperature FROM sensor_readings
           WHERE temperature IS NOT NULL GROUP BY id)
"""

DB_TEMP_UPSERT_SQL = _LATEST + """
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM l)
UNION ALL SELECT id, temperature AS temp FROM l
"""

KEYVALUE_TEMP_HASH_SQL = _LATEST + f"SELECT id AS field, {_TEMP_TEXT} AS value FROM l"

TOPIC_TEXT_EXPORT_SQL = f"""
SELECT seq, 'SensorReading{{id=''' || coalesce(id, 'null') || ''', timestamp=''' ||
       coalesce(CAST(ts AS VARCHAR), 'null') || ''', temperature=' || {_TEMP_TEXT} || '}}' AS value
FROM sensor_readings
"""

HIGH_TEMP_WARNINGS_EXPORT_SQL = f"""
SELECT seq, '(' || id || ',' || {_TEMP_TEXT} || ',high temp warning)' AS value
FROM sensor_readings
WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan' AND temperature > 30
"""


def _records(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table_stream(spark, folder, "sensor_messages")


def run_topic(
    records: DataFrame, work_dir: str, handler: Callable[[DataFrame, BatchStore], None], processing_time: str | None = None
) -> BatchStore:
    """Stream records; ``handler(fresh_records, store)`` sees each record once."""

    def handle(batch: DataFrame, store: BatchStore) -> None:
        fresh = topics.drop_rereads_in_batch(batch, store).persist()
        try:
            handler(fresh, store)
        finally:
            fresh.unpersist()

    return run_batches(records, work_dir, handle, processing_time)


def topic_values(records: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream records; each record once with its value decoded as text."""

    def handle(fresh: DataFrame, store: BatchStore) -> None:
        store.write(topics.decoded_values(fresh), "output")

    return run_topic(records, work_dir, handle, processing_time)


def topic_sensor_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of the sensor topic once, with partition, offset, text value and time."""
    return topic_values(_records(spark, folder), fresh_dir(spark, "topic_sensor_values")).read_output()


def ingest_topic(records: DataFrame, work_dir: str, processing_time: str | None = None) -> BatchStore:
    """Stream records into parsed readings (``outcome = 'ok'``) and a quarantine of null or
    unparsable values (``outcome = 'quarantine'``), dropping re-read copies first."""

    def handle(fresh: DataFrame, store: BatchStore) -> None:
        store.write(topics.parsed_records(fresh), "records")

    return run_topic(records, work_dir, handle, processing_time)


def topic_readings(store: BatchStore) -> DataFrame:
    return store.read_all("records").where(F.col("outcome") == "ok").select(
        "partition", "offset", "id", "ts", "temperature", "broker_time"
    )


def topic_quarantine(store: BatchStore) -> DataFrame:
    return store.read_all("records").where(F.col("outcome") == "quarantine").select(
        "partition", "offset", "value"
    )


def topic_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sensor topic into typed readings; bad values are quarantined."""
    return topic_readings(ingest_topic(_records(spark, folder), fresh_dir(spark, "topic_readings_ingest")))


def topic_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that the ingest sets aside, with their value as received."""
    return topic_quarantine(ingest_topic(_records(spark, folder), fresh_dir(spark, "topic_quarantine")))


def upsert_topic_latest(
    records: DataFrame, table: KeyedLog, work_dir: str, processing_time: str | None = None
) -> BatchStore:
    """Stream records, keep each sensor's latest parsed temperature in ``table``.

    The latest record of a sensor has the largest broker time, then partition, then offset.
    Null or unparsable values go to the ``quarantine`` table.
    """

    def handle(fresh: DataFrame, store: BatchStore) -> None:
        parsed = topics.parsed_records(fresh).persist()
        try:
            ok = parsed.where(F.col("outcome") == "ok").withColumnRenamed("temperature", "temp")
            table.write_batch(ok, store.batch_id)
            bad = parsed.where(F.col("outcome") == "quarantine").select("partition", "offset", "value")
            store.write(bad, "quarantine")
        finally:
            parsed.unpersist()

    return run_topic(records, work_dir, handle, processing_time)


def topic_to_db_latest_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor topic to keyed temperature table, starting from the existing table."""
    out = fresh_dir(spark, "topic_to_db_latest_temp")
    table = KeyedLog(spark, f"{out}/sensor_temp", "id", ["temp"], ["broker_time", "partition", "offset"])
    upsert_topic_latest(_records(spark, folder), table, out)
    return table.over(read_table(spark, folder, "sensor_temp"))


def _readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table_stream(spark, folder, "sensor_readings")


def upsert_latest_temps(
    readings: DataFrame, writer, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Per micro-batch, write each sensor's latest non-null temperature with ``writer``
    (a :class:`KeyedLog`, :class:`JdbcUpsert` or :class:`HashWriter`)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("temperature").isNotNull()).select(
            "seq", "id", F.col("temperature").alias("temp"),
            double_text(F.col("temperature")).alias("text"),
        )
        writer.write_batch(rows, batch_id)

    return for_each_batch(readings, checkpoint, each, processing_time)


def db_temp_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings and upsert each sensor's latest temperature into the keyed table."""
    out = fresh_dir(spark, "db_temp_upsert")
    table = KeyedLog(spark, f"{out}/sensor_temp", "id", ["temp"], ["seq"])
    upsert_latest_temps(_readings_stream(spark, folder), table, f"{out}/_checkpoint")
    return table.over(read_table(spark, folder, "sensor_temp"))


def keyvalue_temp_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into a hash of sensor id to latest temperature text."""
    out = fresh_dir(spark, "keyvalue_temp_hash")
    table = KeyedLog(spark, f"{out}/sensor_temp", "id", ["text"], ["seq"])
    upsert_latest_temps(_readings_stream(spark, folder), table, f"{out}/_checkpoint")
    return table.current().select(F.col("id").alias("field"), F.col("text").alias("value"))


def export_reading_text(readings: DataFrame, checkpoint: str, topic: str = "sinktest",
                        brokers: str | None = None, landing: str | None = None) -> None:
    """Publish every reading's export text to ``topic`` without a message key."""
    text = readings.select("seq", reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("text"))
    publish(as_messages(text, "text", topic, extra=("seq",)), topic, checkpoint, brokers, landing)


def _landed(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(landing).select("seq", F.col("value").cast("string").alias("value"))


def topic_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every reading's text to the output topic; returns the published messages."""
    out = fresh_dir(spark, "topic_text_export")
    export_reading_text(_readings_stream(spark, folder), f"{out}/_checkpoint", landing=f"{out}/topic")
    return _landed(spark, f"{out}/topic")


def export_high_warnings(readings: DataFrame, checkpoint: str, topic: str = "warnings",
                         brokers: str | None = None, landing: str | None = None) -> None:
    """Publish ``(id,temperature,high temp warning)`` for every high reading."""
    high = routing.warnings(readings).where(F.col("status") == routing.WARNING)
    text = high.select(
        "seq",
        F.concat(F.lit("("), F.col("id"), F.lit(","), double_text(F.col("temperature")),
                 F.lit(","), F.col("status"), F.lit(")")).alias("text"),
    )
    publish(as_messages(text, "text", topic, extra=("seq",)), topic, checkpoint, brokers, landing)


def high_temp_warnings_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish high-temperature warnings as text messages; returns the published messages."""
    out = fresh_dir(spark, "high_temp_warnings_export")
    export_high_warnings(_readings_stream(spark, folder), f"{out}/_checkpoint", landing=f"{out}/topic")
    return _landed(spark, f"{out}/topic")
