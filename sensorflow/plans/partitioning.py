"""Repartitioning jobs over the readings table and a per-task map with task context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import partitioning
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_readings")


def shuffle_readings(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Readings spread pseudo-randomly and repeatably over ``partitions`` partitions."""
    return partitioning.shuffle_rows(_readings(spark, folder), partitions)


def partition_by_sensor(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Readings hash-partitioned by sensor id, with the partition of each row."""
    return partitioning.partition_by_key(_readings(spark, folder), partitions)


def balanced_sensor_partitions(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Readings in partitions of nearly equal size that hold each sensor whole."""
    return partitioning.balance_by_key(_readings(spark, folder), partitions)


def id_length_by_task(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """Sensor id lengths computed by ``parallelism`` tasks, each row tagged with its task."""
    return partitioning.id_lengths_by_task(_readings(spark, folder), parallelism)
