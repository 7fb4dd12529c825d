"""Message-topic records in Kafka's shape: subscribing, dropping re-read copies, decoding.

Records carry ``(key, value, topic, partition, offset, timestamp, timestampType)``. A consumer
that re-reads after a failure delivers some records twice; ``(topic, partition, offset)``
identifies a record. Records may arrive in any order of their offsets, and transactions and
compaction leave gaps between them, so a bitmap for each topic partition marks the offsets
delivered so far; a record that is marked there is a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.text import utf8_text
from sensorflow.operators.parsing import with_parse
from sensorflow.sources.tables import TOPIC_RECORDS
from sensorflow.streaming.store import BatchStore

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORDS.fields]
_WORD = ["topic", "partition", "word"]


def subscribe(
    spark: SparkSession, brokers: str, topic: str = "sensor",
    starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Stream the records of ``topic`` from the Kafka cluster at ``brokers``."""
    if not brokers:
        raise ValueError("brokers are required, for example 'host1:9092,host2:9092'")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def drop_rereads(records: DataFrame) -> DataFrame:
    """Each record of a table of records once per (topic, partition, offset)."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def _joined_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*_WORD).agg(F.bit_or("marks").alias("marks")).sortWithinPartitions("word")


def drop_rereads_in_batch(batch: DataFrame, store: BatchStore) -> DataFrame:
    """Records of one micro-batch that no earlier micro-batch delivered, each once.

    The offsets delivered so far are state of the job: a bit for each offset, 64 to a row. Only the
    rows between the batch's lowest and highest offset are read.
    """
    placed = batch.withColumn("word", F.shiftright("offset", 6))
    mark = F.expr("shiftleft(1L, cast(offset & 63 as int))")
    fresh = drop_rereads(placed)
    delivered = store.state("offsets", _joined_marks)
    if delivered is not None:
        low, high = placed.agg(F.min("word"), F.max("word")).first()
        near = delivered.where(F.col("word").between(low, high))
        before = F.coalesce("marks", F.lit(0)).bitwiseAND(mark) != 0
        fresh = fresh.join(near, _WORD, "left").where(~before)
    store.change(_joined_marks(placed.select(*_WORD, mark.alias("marks"))), "offsets", _joined_marks)
    return fresh.select(*batch.columns)


def decoded_values(records: DataFrame) -> DataFrame:
    """``(partition, offset, value, timestamp)`` with the value decoded as UTF-8, each invalid
    byte replaced by U+FFFD; a null value stays null."""
    return records.select(
        "partition",
        "offset",
        utf8_text(F.col("value")).alias("value"),
        "timestamp",
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with their value parsed as a reading line ``id,epoch_seconds,temperature``.

    Columns: partition, offset, id, ts, temperature, broker_time, value (raw bytes) and
    ``outcome``: ``ok`` for values that parse, ``quarantine`` for null or unparsable ones.
    """
    text = utf8_text(F.col("value"))
    parsed = with_parse(records.select("partition", "offset", "timestamp", "value", text.alias("__line")), "__line")
    ok = F.col("value").isNotNull() & F.col("reason").isNull()
    return parsed.select(
        "partition",
        "offset",
        "id",
        "ts",
        "temperature",
        F.col("timestamp").alias("broker_time"),
        "value",
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
