"""Intermediate tables in the folder that all executors share.

A job that reads a costly result more than once, or loops, writes it as Parquet beneath
``spark.checkpoint.dir`` and goes on from the written table. This cuts the lineage, survives the
loss of executors, and gives Spark the true size of small tables, so that it can decide by size
whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint location and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
