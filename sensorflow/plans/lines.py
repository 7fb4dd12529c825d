"""Jobs over raw sensor text lines: lengths, fields, prefix filter, parsing and ingest.

Query functions take a session and the folder holding the tables. Job functions take input and
output locations and read folders of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import seconds_to_timestamp
from sensorflow.operators import lines as line_ops
from sensorflow.operators import parsing
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import read_parts, write_parquet
from sensorflow.sources.tables import TEXT_LINES, read_table
from sensorflow.sources.text import read_text_lines

# DuckDB forms of the rules: trailing commas are dropped before splitting; an empty line is one
# empty field and a line of commas has none.
_FIELDS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ','), ',') END"""

LINE_LENGTHS_SQL = """
SELECT line_id,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS len
FROM sensor_lines
"""

LINE_FIELDS_SQL = f"""
WITH split AS (SELECT line_id, {_FIELDS} AS parts FROM sensor_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS field
FROM split, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
"""

PREFIX_FILTER_LINES_SQL = """
SELECT line_id, file_name, line_no, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""

_PARSED = f"""
WITH split AS (SELECT *, {_FIELDS} AS parts FROM sensor_lines),
checked AS (
  SELECT *, len(parts) >= 3 AS enough,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts_v,
         regexp_replace(parts[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
  FROM split),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN TRY_CAST(regexp_replace(t3, '[fFdD]$', '') AS DOUBLE) END AS temp_v
  FROM checked),
reasons AS (
  SELECT *, CASE WHEN NOT enough THEN 'too_few_fields' WHEN ts_v IS NULL THEN 'bad_timestamp'
                 WHEN temp_v IS NULL THEN 'bad_temperature' END AS reason
  FROM typed)
"""

PARSE_SENSOR_LINES_SQL = _PARSED + """
SELECT line_id, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN parts[1] END AS id,
       CASE WHEN reason IS NULL THEN ts_v END AS ts,
       CASE WHEN reason IS NULL THEN temp_v END AS temperature
FROM reasons
"""

BAD_SENSOR_LINES_SQL = _PARSED + """
SELECT line_id, file_name, line_no, line, reason FROM reasons WHERE reason IS NOT NULL
"""

SENSOR_LINES_INGEST_SQL = _PARSED + """
SELECT line_id, file_name, line_no, parts[1] AS id, ts_v AS ts, temp_v AS temperature,
       CASE WHEN ts_v BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts_v * 1000000) END
         AS event_time
FROM reasons WHERE reason IS NULL
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_lines")


def line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each raw sensor line in UTF-16 code units."""
    return line_ops.line_lengths(_lines(spark, folder))


def line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated fields of each raw sensor line, one row per field."""
    return line_ops.line_fields(_lines(spark, folder))


def prefix_filter_lines(spark: SparkSession, folder: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw sensor lines that begin with ``prefix``."""
    return line_ops.prefix_lines(_lines(spark, folder), prefix)


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sensor line as a typed reading, or marked as not parsing."""
    return parsing.parse_lines(_lines(spark, folder))


def bad_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor lines that fail to parse, with the first failing check."""
    return parsing.bad_lines(_lines(spark, folder))


def _ingested(lines: DataFrame) -> DataFrame:
    parsed = parsing.with_parse(lines)
    ok = F.col("reason").isNull()
    keep = [c for c in lines.columns if c != "line"]
    return parsed.select(
        *keep,
        F.when(~ok, F.col("line")).alias("line"),
        "id", "ts", "temperature",
        seconds_to_timestamp(F.col("ts")).alias("event_time"),
        "reason",
        F.when(ok, F.lit("readings")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def ingest_sensor_lines(lines: DataFrame, output_path: str) -> None:
    """Parse ``lines`` once and write both outputs in one pass, replaced on a re-run:
    ``outcome=readings`` (typed readings) and ``outcome=quarantine`` (failed lines with reasons).
    """
    write_parquet(_ingested(lines), output_path, partition_by=["outcome"])


def _outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    return read_parts(spark, output_path, _ingested(spark.createDataFrame([], TEXT_LINES)))


def ingested_readings(spark: SparkSession, output_path: str) -> DataFrame:
    """The typed readings written by :func:`ingest_sensor_lines`."""
    return _outcomes(spark, output_path).where(F.col("outcome") == "readings").select(
        "line_id", "file_name", "line_no", "id", "ts", "temperature", "event_time"
    )


def quarantined_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The failed lines, with reasons, written by :func:`ingest_sensor_lines`."""
    return _outcomes(spark, output_path).where(F.col("outcome") == "quarantine").select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def ingest_sensor_text(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Batch ingest of a folder of sensor text files into typed readings and a quarantine."""
    prepare(spark)
    ingest_sensor_lines(read_text_lines(spark, input_path), output_path)


def sensor_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sensor lines table and return the typed readings that were written."""
    out = fresh_dir(spark, "sensor_lines_ingest")
    ingest_sensor_lines(_lines(spark, folder), out)
    return ingested_readings(spark, out)


def run_line_branches(lines: DataFrame, output_path: str, prefix: str = "sensor_1") -> None:
    """Write lengths, fields and prefix-filtered lines, one folder per branch, in one pass."""
    write_parquet(line_ops.line_branches(lines, prefix), output_path, partition_by=["branch"])


def line_branches_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read a folder of sensor text files once and write the three per-line branches."""
    prepare(spark)
    run_line_branches(read_text_lines(spark, input_path), output_path)


def base_transform_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three-branch job over the sensor lines table and return all written branches."""
    out = fresh_dir(spark, "base_transform_branches")
    lines = _lines(spark, folder)
    run_line_branches(lines, out)
    return read_parts(spark, out, line_ops.line_branches(lines)).select(
        F.col("branch").cast("string"), "line_id", "pos", "len", "text"
    )
