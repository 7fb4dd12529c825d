"""Parquet tables of readings, lines, messages and increments, read as batches or as streams.

A folder holds one ``<name>.parquet`` per table (a file or a folder of part files). Streams read
the same data through Spark's file source, so a folder that keeps receiving files is processed
incrementally with checkpointed progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSOR_READINGS = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
        StructField("arrival_time", TimestampType()),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

#: The record shape of Spark's Kafka source.
TOPIC_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

SENSOR_INCREMENTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("ts_ms", LongType()),
        StructField("delta", DoubleType()),
    ]
)

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": TEXT_LINES,
    "word_lines": TEXT_LINES,
    "sensor_messages": TOPIC_RECORDS,
    "sensor_increments": SENSOR_INCREMENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of its file system (any scheme that Spark reads)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` from ``folder`` with Spark's file source.

    A table stored as a folder of part files is watched directly. A table stored as a single
    file is picked out of its folder with a file-name filter, because the file source watches
    folders. ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
