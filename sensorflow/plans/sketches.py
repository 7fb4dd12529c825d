"""Approximate per-sensor and per-hour statistics from mergeable sketches.

Sketch aggregates are built per task and merged, so they need no per-value shuffle and
their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.windows import window_start_seconds
from sensorflow.session import prepare
from sensorflow.sources.tables import read_table

#: Accuracy of the quantile sketch: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RELATIVE_SD = 0.01


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the count and approximate 50th, 90th and 99th percentile of temperature."""
    prepare(spark)
    readings = read_table(spark, folder, "sensor_readings")
    valid = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    stats = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select(
        "id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct sensors reporting in each hour of event time."""
    prepare(spark)
    readings = read_table(spark, folder, "sensor_readings").where(F.col("ts").isNotNull())
    hourly = readings.groupBy(window_start_seconds(F.col("ts"), 3600).alias("__hour")).agg(
        F.approx_count_distinct("id", DISTINCT_RELATIVE_SD).alias("sensors")
    )
    return hourly.select(F.timestamp_seconds("__hour").alias("hour_start"), "sensors")
