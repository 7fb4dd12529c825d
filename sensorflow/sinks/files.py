"""Writing results to Parquet folders, from batch or streaming DataFrames alike.

Batch writes replace the target, so re-running a job never appends duplicates. Streaming writes
use Spark's file sink, which records committed files in its own log and is exactly-once across
restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def with_label(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """Tag every row with the name of the output it belongs to."""
    return df.withColumn(column, F.lit(label))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written to its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Write ``df`` to ``path``; a stream runs until all available input is processed.

    Streams need a ``checkpoint`` folder. With ``available_now`` false, the stream keeps running
    and its query handle is returned.
    """
    if not df.isStreaming:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return None
    if not checkpoint:
        raise ValueError("a streaming write needs a checkpoint folder")
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path)
    if available_now:
        query.awaitTermination()
    return query


def read_parts(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A table written with ``partition_by``. Without rows it has no file to take columns from, so
    these are given by ``like``, the rows that were written."""
    return spark.read.schema(like.schema).parquet(path)


def run_query(writer, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured stream writer.

    By default the query processes what is available and returns when done. With
    ``processing_time`` (for example ``"1 minute"``) it keeps running on that trigger and the
    running query is returned.
    """
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(
    stream: DataFrame, checkpoint: str, handler, processing_time: str | None = None
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch of ``stream``.

    Handlers must write idempotently per ``batch_id``: after a failure Spark replays the batch
    with the same id and the same rows.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return run_query(writer, processing_time)
