"""Jobs over the typed sensor readings table: validation, routing, projections and export text.

Query functions take a session and the folder holding the tables. Jobs that deliver several
outputs take an output location and write all of them from one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import reading_text
from sensorflow.operators import routing
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import read_parts, write_parquet
from sensorflow.sources.tables import SENSOR_READINGS, read_table, read_table_stream

# NaN is low; it is tested first because DuckDB orders NaN above every number. NaN is
# recognised by its text, since DuckDB folds isnan() to false from Parquet statistics.
_NAN = "CAST(temperature AS VARCHAR) = 'nan'"
_ROUTE = f"CASE WHEN {_NAN} THEN 'low' WHEN temperature > 30 THEN 'high' ELSE 'low' END"
_HIGH = f"({_ROUTE}) = 'high'"

TEMPERATURE_ROUTES_SQL = f"""
SELECT seq, id, temperature, [{_ROUTE}] AS routes
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SELECT_ROUTES_SQL = f"""
SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL AND {_HIGH}
"""

ID_TEMPERATURE_PAIRS_SQL = "SELECT seq, id, temperature FROM sensor_readings"

WARNING_MERGE_SQL = f"""
SELECT seq, id, CASE WHEN {_HIGH} THEN temperature END AS temperature,
       CASE WHEN {_HIGH} THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

UNION_ROUTES_SQL = """
SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL
UNION ALL
SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL
"""

LABELLED_ROUTE_OUTPUT_SQL = f"""
SELECT seq, id, ts, temperature, {_ROUTE} AS label
FROM sensor_readings WHERE temperature IS NOT NULL
UNION ALL
SELECT seq, id, ts, temperature, 'all' AS label FROM sensor_readings WHERE temperature IS NOT NULL
"""

CUSTOM_ROUTE_OUTPUTS_SQL = f"""
SELECT {_ROUTE} AS label, seq, id, ts, temperature
FROM sensor_readings WHERE temperature IS NOT NULL
UNION ALL
SELECT 'delayed' AS label, seq, id, ts, temperature FROM sensor_readings
WHERE temperature IS NOT NULL AND epoch_us(arrival_time) > (ts + 60) * 1000000
"""

REJECT_NULL_READINGS_SQL = """
SELECT seq, id, ts, temperature, arrival_time FROM sensor_readings
WHERE ts IS NOT NULL AND temperature IS NOT NULL
"""

READING_MESSAGE_TEXT_SQL = f"""
SELECT seq,
       'SensorReading{{id=''' || coalesce(id, 'null') || ''', timestamp=''' ||
       coalesce(CAST(ts AS VARCHAR), 'null') || ''', temperature=' ||
       CASE WHEN temperature IS NULL THEN 'null'
            WHEN {_NAN} THEN 'NaN'
            WHEN temperature = 'infinity'::DOUBLE THEN 'Infinity'
            WHEN temperature = '-infinity'::DOUBLE THEN '-Infinity'
            ELSE CAST(temperature AS VARCHAR) END || '}}' AS text
FROM sensor_readings
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_readings")


def temperature_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with a temperature, labelled ``high`` above 30 degrees, else ``low``."""
    routed = routing.with_routes(_readings(spark, folder))
    return routed.select("seq", "id", "temperature", "routes")


def select_routes(
    spark: SparkSession, folder: str, wanted: tuple[str, ...] = (routing.HIGH,)
) -> DataFrame:
    """Readings whose route labels include any of ``wanted``."""
    routed = routing.with_routes(_readings(spark, folder))
    return routing.select_routes(routed, wanted).select("seq", "id", "ts", "temperature")


def id_temperature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings projected to sequence, sensor id and temperature."""
    return _readings(spark, folder).select("seq", "id", "temperature")


def warning_merge(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as warnings with their temperature, low ones as normal notices."""
    return routing.warnings(_readings(spark, folder))


def union_routes(spark: SparkSession, folder: str) -> DataFrame:
    """High, low and all readings in one result, duplicates kept."""
    return routing.labelled_outputs(_readings(spark, folder)).select(
        "seq", "id", "ts", "temperature"
    )


def labelled_route_output(spark: SparkSession, folder: str) -> DataFrame:
    """The routing job's outputs as one result, each row labelled with its output."""
    return routing.labelled_outputs(_readings(spark, folder)).select(
        "seq", "id", "ts", "temperature", "label"
    )


def reading_message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's export text."""
    return _readings(spark, folder).select(
        "seq", reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("text")
    )


def validate_readings(readings: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write complete readings to ``valid_path`` and the others, with a reason, to quarantine.

    A reading is complete with both an event time and a temperature (NaN counts as present).
    """
    complete = F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    write_parquet(readings.where(complete), valid_path)
    reason = F.when(F.col("ts").isNull(), F.lit("null_ts")).otherwise(F.lit("null_temperature"))
    write_parquet(readings.where(~complete).withColumn("reason", reason), quarantine_path)


def reject_null_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the readings table and return the complete readings that were written."""
    out = fresh_dir(spark, "reject_null_readings")
    validate_readings(_readings(spark, folder), f"{out}/valid", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def run_routing(
    readings: DataFrame, output_path: str, checkpoint: str | None = None
) -> None:
    """Deliver the routing job's outputs from one pass: ``output=high|low|union|warning``
    and ``output=quarantine`` for readings without a temperature.

    Works on a batch or a streaming input; a stream runs until its available input is done.
    """
    write_parquet(
        routing.routed_outputs(readings), output_path, partition_by=["output"],
        checkpoint=checkpoint,
    )


def routing_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Stream the readings folder at ``input_path`` through the routing job."""
    prepare(spark)
    stream = spark.readStream.schema(SENSOR_READINGS).parquet(input_path)
    run_routing(stream, f"{output_path}/outputs", checkpoint=f"{output_path}/_checkpoint")


def run_custom_routing(readings: DataFrame, selector: Column, output_path: str) -> None:
    """Write each reading with a temperature to ``output_path/label=<label>`` for all its labels.

    ``selector`` is the caller's rule, an ``array<string>`` expression over the readings' columns.
    """
    labelled = routing.label_rows(readings.where("temperature is not null"), selector)
    write_parquet(labelled, output_path, partition_by=["label"])


def high_low_delayed(delay_seconds: int = 60) -> Column:
    """Labels ``high`` or ``low``, and ``delayed`` for arrivals long after the event time."""
    route = F.when(routing.is_high(F.col("temperature")), routing.HIGH).otherwise(routing.LOW)
    arrived = F.unix_micros("arrival_time") / 1_000_000
    return F.array(route, F.when(arrived - delay_seconds > F.col("ts"), "delayed"))


def custom_route_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Route the readings table by temperature and delay; return all outputs with their label."""
    out = fresh_dir(spark, "custom_route_outputs")
    readings = _readings(spark, folder)
    run_custom_routing(readings, high_low_delayed(), out)
    outputs = read_parts(spark, out, routing.label_rows(readings, high_low_delayed()))
    return outputs.select("label", "seq", "id", "ts", "temperature")


def route_output(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """One output of the routing job, with the columns that output carries."""
    written = routing.routed_outputs(spark.createDataFrame([], SENSOR_READINGS))
    rows = read_parts(spark, f"{output_path}/outputs", written).where(F.col("output") == name)
    if name == "warning":
        return rows.select("seq", "id", "temperature", "status")
    if name == "quarantine":
        return rows.select("seq", "id", "ts", "temperature", F.col("status").alias("reason"))
    return rows.select("seq", "id", "ts", "temperature")


def route_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings table through the routing job; return its warning output."""
    prepare(spark)
    out = fresh_dir(spark, "route_streams_job")
    stream = read_table_stream(spark, folder, "sensor_readings")
    run_routing(stream, f"{out}/outputs", checkpoint=f"{out}/_checkpoint")
    return route_output(spark, out, "warning")


ROUTING_QUARANTINE_SQL = """
SELECT seq, id, ts, arrival_time, 'null_temperature' AS reason
FROM sensor_readings WHERE temperature IS NULL
"""


def routing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without a temperature, which the routing job can give no route."""
    return _readings(spark, folder).where("temperature is null").select(
        "seq", "id", "ts", "arrival_time", F.lit("null_temperature").alias("reason")
    )
