import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.rolling import levels_at
from sensorflow.plans import histories
from sensorflow.sources.tables import SENSOR_READINGS, TEXT_LINES, TOPIC_RECORDS, read_table
from tests.oracle import assert_same
from tests.staging import release, split_in_order


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, sql, key",
    [
        (histories.readings_with_level, histories.READINGS_WITH_LEVEL_SQL, ["seq"]),
        (histories.sensor_temp_history_job, histories.SENSOR_TEMP_HISTORY_SQL, ["id", "version"]),
        (histories.merged_history_job, histories.MERGED_HISTORY_SQL, ["id", "ts"]),
    ],
)
def test_histories_match_sql(spark, data_root, table, query, sql, key):
    folder = os.path.join(data_root, table)
    assert assert_same(query(spark, folder), folder, sql, key) > 0


def test_levels_at_the_moment_of_a_reading(spark):
    readings = spark.createDataFrame(
        [(i, "a", t) for i, t in enumerate((4, 5, 7, 8, 1 << 60))] + [(9, "a", None), (10, "b", 5), (11, None, 5)],
        "seq long, id string, ts long",
    )
    increments = spark.createDataFrame(
        [("a", 5000, 1.0), ("a", 7001, -3.0), ("a", 7500, None), ("b", 1, 1.0)], "id string, ts_ms long, delta double"
    )
    bases = spark.createDataFrame([("a", 60.0)], "id string, base double")
    for width in (None, 2):
        got = {r.seq: r.level for r in levels_at(readings, increments, bases, bucket_width=width).collect()}
        assert got == {0: 60.0, 1: 61.0, 2: 61.0, 3: 58.0, 4: 58.0, 10: None, 11: None}


def test_an_increment_before_the_epoch_counts_from_its_second(spark):
    readings = spark.createDataFrame([(1, "a", -2), (2, "a", -1)], "seq long, id string, ts long")
    increments = spark.createDataFrame([("a", -1500, 1.0)], "id string, ts_ms long, delta double")
    bases = spark.createDataFrame([("a", 0.0)], "id string, base double")
    assert {r.seq: r.level for r in levels_at(readings, increments, bases).collect()} == {1: 0.0, 2: 1.0}


def test_temperature_versions_resume_after_a_stop(spark, sf001, scratch):
    watched, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    parts = split_in_order(spark, read_table(spark, sf001, "sensor_readings"), watched, 4, "seq")
    for start, chunk in ((0, parts[:2]), (2, parts[2:])):
        release(chunk, watched, start)
        stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(watched)
        store = histories.keep_temperatures(stream, work)
        history = histories.temperature_history(store)
        current = history.where("valid_to is null").groupBy("id").count()
        assert current.where("count <> 1").count() == 0 and current.count() == history.select("id").distinct().count()
    assert assert_same(history, sf001, histories.SENSOR_TEMP_HISTORY_SQL, ["id", "version"]) > 0


def test_versions_end_in_one_pass_wherever_their_ranges_lie(spark, scratch):
    # Readings made up for this test; those without a sensor stay without an end.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, key, None, float(i // 2), at + dt.timedelta(seconds=i)) for key in ("a", None) for i in range(12)] + [(99, "a", 5, None, at)]
    spark.createDataFrame(rows, SENSOR_READINGS).write.parquet(os.path.join(scratch, "in"))
    store = histories.keep_temperatures(
        spark.readStream.schema(SENSOR_READINGS).parquet(os.path.join(scratch, "in")), os.path.join(scratch, "work"))
    for per_range in (1, 2, 3, 1 << 14):
        history = histories.temperature_history(store, per_range)
        assert history._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
        got = {(r.id, r.version): (r.temp, r.valid_from.second, r.valid_to and r.valid_to.second) for r in history.collect()}
        assert got == {(key, v + 1): (float(v), 2 * v, 2 * v + 2 if key and v < 5 else None) for key in ("a", None) for v in range(6)}


def test_feeds_merge_into_one_history(spark, scratch):
    # Rows made up for this test: copies within and across feeds, and one bad row in each.
    at, nan = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), float("nan")
    rows = [(1, "S_1", 5, 0.0, at), (2, "s_1 ", 5, -0.0, at), (3, "s_2", 6, nan, at), (4, "s_3", None, 1.0, at)]
    lines = [(1, "f", 1, "s_1,5,0.0"), (2, "f", 2, "S_2,6,NaN"), (3, "f", 3, "s_1,5")]
    records = [(None, v, "sensor", 0, i, at, 0) for i, v in ((1, b"s_9,5,0.0"), (1, b"s_9,5,0.0"), (2, b"s_9,5,0.0"), (3, None))]
    paths = [os.path.join(scratch, name) for name in ("readings", "lines", "records")]
    for path, table, schema in zip(paths, (rows, lines, records), (SENSOR_READINGS, TEXT_LINES, TOPIC_RECORDS), strict=True):
        spark.createDataFrame(table, schema).write.parquet(path)
    out = os.path.join(scratch, "out")
    for _ in range(2):
        histories.run_merged_history_job(spark, *paths, out)
    got = {(r.id, r.ts): tuple(r)[3:] for r in spark.read.parquet(f"{out}/history").collect()}
    assert got == {("s_1", 5): (2, 1, 0), ("s_2", 6): (1, 1, 0), ("s_9", 5): (0, 0, 2)}
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.feed for r in bad.collect()) == ["file", "table", "topic"]
    assert bad.where(F.col("feed") == "file").first().value == "s_1,5"
