import codecs
import datetime as dt
import itertools
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.functions.text import utf8_text
from sensorflow.plans import topics as topic_plans
from sensorflow.sinks.keyed import HashWriter, JdbcUpsert, KeyedLog
from sensorflow.sources import topics
from sensorflow.sources.tables import SCHEMAS, read_table
from sensorflow.streaming.store import BatchStore
from tests.oracle import assert_same
from tests.staging import release


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (topic_plans.db_temp_upsert, topic_plans.DB_TEMP_UPSERT_SQL, ["id"]),
        (topic_plans.keyvalue_temp_hash, topic_plans.KEYVALUE_TEMP_HASH_SQL, ["field"]),
        (topic_plans.topic_text_export, topic_plans.TOPIC_TEXT_EXPORT_SQL, ["seq"]),
        (topic_plans.high_temp_warnings_export, topic_plans.HIGH_TEMP_WARNINGS_EXPORT_SQL, ["seq"]),
    ],
)
def test_topic_and_store_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0


def test_topic_values_decode_and_dedupe(spark, sf001):
    got = {(r.partition, r.offset): (r.value, r.timestamp) for r in topic_plans.topic_sensor_values(spark, sf001).collect()}
    table = pq.read_table(os.path.join(sf001, "sensor_messages.parquet")).to_pylist()
    expected = {}
    for r in table:
        value = None if r["value"] is None else r["value"].decode("utf-8", errors="each_byte")
        expected[(r["partition"], r["offset"])] = value
    assert len(table) > len(expected) == len(got)
    assert {k: v[0] for k, v in got.items()} == expected


def test_topic_ingest_matches_batch_parse(spark, sf001):
    got = topic_plans.topic_readings_ingest(spark, sf001)
    batch = read_table(spark, sf001, "sensor_messages")
    parsed = topics.parsed_records(topics.drop_rereads(batch))
    expected = parsed.where("outcome = 'ok'").select("partition", "offset", "id", "ts", "temperature", "broker_time")
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = parsed.where("outcome = 'quarantine'").count()
    assert bad > 0 and bad + expected.count() == batch.select("topic", "partition", "offset").distinct().count()


def test_topic_to_db_matches_batch(spark, sf001):
    got = topic_plans.topic_to_db_latest_temp(spark, sf001)
    batch = read_table(spark, sf001, "sensor_messages")
    ok = topics.parsed_records(topics.drop_rereads(batch)).where("outcome = 'ok'")
    latest = ok.groupBy("id").agg(F.max_by("temperature", F.struct("broker_time", "partition", "offset")).alias("temp"))
    base = read_table(spark, sf001, "sensor_temp")
    expected = base.join(latest.select("id"), "id", "left_anti").unionByName(latest)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def test_each_invalid_byte_is_marked(spark):
    # Made-up bytes: whole, cut, overlong and surrogate sequences in every order.
    parts = [b"a", b"\xe2\x82\xac", b"\xe2\x82", b"\x80", b"\xf0\x9f\x98\x80", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80", b"\n"]
    data = [b"".join(p) for p in itertools.product(parts, repeat=3)]
    rows = spark.createDataFrame([(d,) for d in [*data, None]], "data binary")
    got = [r.text for r in rows.select(utf8_text(F.col("data")).alias("text")).collect()]
    assert got == [*(d.decode("utf-8", "each_byte") for d in data), None]


def _records(rows):
    t0 = dt.datetime(2026, 3, 2)
    return [dict(key=None, value=v, topic="sensor", partition=p, offset=o,
                 timestamp=t0 + dt.timedelta(seconds=o), timestampType=0) for p, o, v in rows]


def test_rereads_dropped_across_batches(spark, scratch):
    # Made-up records; the second file repeats two records of the first, as after a re-read.
    first = _records([(0, 10, b"sensor_1,1,1.0"), (0, 11, b"sensor_1,2,2.0"), (1, 5, b"bad")])
    second = _records([(0, 11, b"sensor_1,2,2.0"), (1, 5, b"bad"), (0, 12, b"sensor_2,3,3.0"), (1, 6, None)])
    staged = []
    for i, rows in enumerate((first, second)):
        path = os.path.join(scratch, f"staged-{i}.parquet")
        spark.createDataFrame(rows, SCHEMAS["sensor_messages"]).coalesce(1).write.parquet(path)
        staged.append([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0])
    watched, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    for i, path in enumerate(staged):
        release([path], watched, i)
        stream = spark.readStream.schema(SCHEMAS["sensor_messages"]).option("maxFilesPerTrigger", 1).parquet(watched)
        store = topic_plans.ingest_topic(stream, work)
    assert store.last_batch() == 1
    ok = sorted((r.partition, r.offset, r.id) for r in topic_plans.topic_readings(store).collect())
    assert ok == [(0, 10, "sensor_1"), (0, 11, "sensor_1"), (0, 12, "sensor_2")]
    bad = sorted((r.partition, r.offset) for r in topic_plans.topic_quarantine(store).collect())
    assert bad == [(1, 5), (1, 6)]


def test_records_out_of_offset_order_arrive_once(spark, sf001, scratch):
    records = read_table(spark, sf001, "sensor_messages")
    watched = os.path.join(scratch, "in")
    records.repartition(3, "timestamp", "offset").write.parquet(watched)
    records.limit(500).write.mode("append").parquet(watched)
    stream = spark.readStream.schema(SCHEMAS["sensor_messages"]).option("maxFilesPerTrigger", 1).parquet(watched)
    got = topic_plans.topic_values(stream, os.path.join(scratch, "work")).read_output().select("partition", "offset")
    expected = records.select("partition", "offset").distinct()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_gaps_between_offsets_cost_nothing(spark, scratch):
    # Made-up records with a gap after each, as transactions leave them; the third batch repeats
    # the end of the second one and the offset 1, read long before.
    def batch(*offsets):
        return spark.createDataFrame([("sensor", 0, o) for o in offsets], "topic string, partition int, offset long")

    store, fresh = BatchStore(spark, scratch), []

    def handle(records, store):
        fresh.append(sorted(r.offset for r in topics.drop_rereads_in_batch(records, store).collect()))

    for b, offsets in enumerate((range(1, 2001, 2), range(2001, 4001, 2), (3997, 3999, 4001, 1, 1, 2))):
        store.run(batch(*offsets), b, handle)
    assert [len(f) for f in fresh] == [1000, 1000, 2] and fresh[2] == [2, 4001]
    # A row of state holds 64 offsets, with or without gaps.
    assert spark.read.parquet(store.path("offsets", 1)).count() <= 2000 // 64 + 1


def test_a_failed_state_listing_is_an_error(spark):
    with pytest.raises(Exception, match="no-such-scheme"):
        BatchStore(spark, "no-such-scheme://bucket/job").last_batch()


def test_keyed_log_replay_is_idempotent(spark, scratch):
    log = KeyedLog(spark, os.path.join(scratch, "t"), "id", ["temp"], ["seq"])
    batch = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0), (3, "b", 5.0)], "seq long, id string, temp double")
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([(4, "b", 6.0)], "seq long, id string, temp double"), 1)
    base = spark.createDataFrame([("a", 0.0), ("A", None), ("c", 9.0)], "id string, temp double")
    got = sorted((tuple(r) for r in log.over(base).collect()), key=str)
    assert got == sorted([("a", 2.0), ("A", None), ("c", 9.0), ("b", 6.0)], key=str)


def test_jdbc_merge_statements():
    standard = JdbcUpsert("jdbc:x", "sensor_temp", "id", ["temp"], ["seq"]).merge_statement()
    assert standard.startswith("MERGE INTO sensor_temp t USING sensor_temp_staging s ON t.id = s.id")
    mysql = JdbcUpsert("jdbc:x", "sensor_temp", "id", ["temp"], ["seq"], dialect="mysql").merge_statement()
    assert mysql.endswith("ON DUPLICATE KEY UPDATE temp = VALUES(temp)")


class FileHashClient:
    """A stand-in key-value client made up for the test: appends HSET calls to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def execute(self):
        return []


def test_hash_writer_sets_latest_fields(spark, scratch):
    path = os.path.join(scratch, "hash.jsonl")
    writer = HashWriter(lambda: FileHashClient(path), "sensor_temp", "id", "text", ["seq"], chunk=2)
    batch = spark.createDataFrame([(1, "a", "1.0"), (2, "a", "2.0"), (3, "b", "NaN"), (4, "c", "3.5")],
                                  "seq long, id string, text string")
    writer.write_batch(batch, 0)
    state = {}
    with open(path) as f:
        for line in f:
            call = json.loads(line)
            assert call["name"] == "sensor_temp"
            state.update(call["mapping"])
    assert state == {"a": "2.0", "b": "NaN", "c": "3.5"}


def test_subscribe_needs_brokers(spark):
    with pytest.raises(ValueError):
        topics.subscribe(spark, "", "sensor")


def test_table_stored_as_folder_streams(spark, sf001, scratch):
    from sensorflow.plans import streams
    from sensorflow.sources.tables import read_table_stream

    read_table(spark, sf001, "sensor_readings").repartition(3).write.parquet(os.path.join(scratch, "sensor_readings.parquet"))
    stream = read_table_stream(spark, scratch, "sensor_readings")
    streams.run_to_parquet(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == read_table(spark, sf001, "sensor_readings").count()
