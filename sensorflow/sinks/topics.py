"""Publishing rows as messages to a topic.

With ``brokers`` the messages go to Kafka through Spark's Kafka sink (at-least-once: a retried
micro-batch may publish again). Without brokers they land in a Parquet folder in the record
shape ``(key, value, topic)`` plus any extra columns asked for, with Spark's exactly-once file
sink; that folder is a stand-in topic that other jobs can stream from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.sinks.files import write_parquet


def as_messages(df: DataFrame, value: str, topic: str, key: str | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows as messages: UTF-8 ``value`` bytes, ``key`` bytes or null, and the topic name."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        *extra,
        key_col.alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(
    messages: DataFrame, topic: str, checkpoint: str, brokers: str | None = None,
    landing: str | None = None, available_now: bool = True,
) -> StreamingQuery | None:
    """Publish ``messages`` (as built by :func:`as_messages`) to ``topic``."""
    if brokers:
        writer = (
            messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
    if not landing:
        raise ValueError("give brokers or a landing folder")
    return write_parquet(messages, landing, checkpoint=checkpoint, available_now=available_now)
