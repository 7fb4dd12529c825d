import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import folds, rolling, windows
from sensorflow.plans import alarms
from sensorflow.sources.tables import SCHEMAS, read_table
from sensorflow.streaming.watermarked import window_results
from tests.oracle import assert_same
from tests.staging import release, split_in_order


def _alarms(readings):
    """Alarms by a plain loop over all readings."""
    since, found = {}, []
    for r in sorted(readings, key=lambda r: r.seq):
        if r.id not in since and r.temperature > 30:
            since[r.id] = r.arrival_time
            found.append((r.seq, "high temp warning"))
        elif r.id in since and r.temperature < 28 and r.arrival_time - since[r.id] >= dt.timedelta(seconds=60):
            del since[r.id]
            found.append((r.seq, "normal"))
    return found


def _in_two_runs(spark, scratch, sf001, run, files=5):
    watched, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    parts = split_in_order(spark, read_table(spark, sf001, "sensor_readings"), watched, files, "seq")
    for start, chunk in ((0, parts[:2]), (2, parts[2:])):
        release(chunk, watched, start)
        store = run(spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(watched), work)
    assert store.last_batch() == files - 1
    return store


def test_alarms_resume_with_the_state_of_each_sensor(spark, sf001, scratch):
    got = _in_two_runs(spark, scratch, sf001, alarms.run_alarms).read_output()
    expected = _alarms(read_table(spark, sf001, "sensor_readings").where("temperature is not null").collect())
    assert sorted((r.seq, r.status) for r in got.collect()) == expected


def test_alarm_is_held_and_needs_the_lower_limit(spark):
    # Made-up readings of one sensor: seconds of arrival and temperatures.
    start = dt.datetime(2026, 3, 2)
    steps = [(0, 31.0), (10, 27.0), (70, 29.0), (80, 27.0), (90, 29.0), (95, 31.0)]
    rows = [(i, "a", start + dt.timedelta(seconds=s), t) for i, (s, t) in enumerate(steps)]
    df = spark.createDataFrame(rows, "seq long, id string, arrival_time timestamp, temperature double")
    got = folds.fold_in_order(df, ["id"], ["seq"], alarms.steady_alarm(), alarms.ALARM_COLUMNS, "since timestamp")
    assert [(r.seq, r.status) for r in folds.outputs(got).orderBy("seq").collect()] == [
        (0, "high temp warning"), (3, "normal"), (5, "high temp warning")]


def test_fold_matches_running_max(spark, sf001):
    df = read_table(spark, sf001, "sensor_readings").where("temperature is not null and not isnan(temperature)")

    def rule(state, row):
        highest = max(row["temperature"], state["m"] if state else row["temperature"])
        return {"m": highest}, [{"seq": row["seq"], "running_max": highest}]

    got = folds.outputs(folds.fold_in_order(df, ["id"], ["seq"], rule, "seq long, running_max double", "m double"))
    expected = rolling.running_max(df).select("seq", "running_max")
    assert got.count() == df.count() and got.exceptAll(expected).count() == 0


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_parts_of_a_busy_key_are_merged_in_order(spark, partitions):
    # Joining texts is mergeable, but only in order; the key "busy" lies in every partition.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.concat(F.lit("k"), F.col("id") % 50)).otherwise("busy").alias("k"), "id")
    calls = []

    def merge(a, b):
        calls.append(1)
        return {"text": a["text"] + b["text"], "merged": max(a["merged"], b["merged"]) + 1}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = folds.merge_in_order(
            df, ["k"], ["id"], lambda rows: {"text": "".join(f"{i}," for i in rows["id"]), "merged": 0}, merge, "text string, merged int"
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = {r.k: "".join(f"{i}," for i in r.ids) for r in df.groupBy("k").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()}
    assert {r.k: r.text for r in got} == expected


def test_groups_match_window_counts(spark, sf001):
    df = read_table(spark, sf001, "sensor_readings").where("ts is not null")
    df = df.withColumn("end", (F.col("ts") - F.pmod("ts", F.lit(15)) + 15) * 1000)

    def count(rows):
        assert rows == sorted(rows, key=lambda r: r["seq"])
        return [{"id": rows[0]["id"], "window_end_ms": rows[0]["end"], "n": len(rows)}]

    got = folds.apply_to_groups(df, ["id", "end"], ["seq"], count, "id string, window_end_ms long, n long")
    expected = windows.tumbling_end_counts(df, 15)
    assert got.count() == expected.count() and got.exceptAll(expected.select(got.columns)).count() == 0


def test_folds_of_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMAS["sensor_readings"])
    assert folds.fold_in_order(df, ["id"], ["seq"], alarms.steady_alarm(), alarms.ALARM_COLUMNS, "since timestamp").count() == 0
    assert folds.merge_in_order(df, ["id"], ["ts", "seq"], alarms.stress_of, alarms.merged_stress, alarms.STRESS_COLUMNS).count() == 0


def test_sensor_stress_matches_sql(spark, sf001):
    assert assert_same(alarms.sensor_stress(spark, sf001), sf001, alarms.SENSOR_STRESS_SQL, ["id"]) > 0


def test_stress_is_the_same_however_readings_are_cut():
    # Made-up readings with a high period across every cut and special values.
    temperatures = [31.0, 33.0, 20.0, float("nan"), 35.0, 36.0, 40.0, 12.0, float("inf"), 31.5, 29.0, 32.0]
    rows = pd.DataFrame({"ts": range(0, 120, 10), "temperature": temperatures})
    whole = alarms.stress_of(rows)
    for a in range(1, 12):
        for b in range(a + 1, 12):
            parts = [alarms.stress_of(rows[i:j]) for i, j in ((0, a), (a, b), (b, 12))]
            assert alarms.merged_stress(alarms.merged_stress(*parts[:2]), parts[2]) == whole
            assert alarms.merged_stress(parts[0], alarms.merged_stress(*parts[1:])) == whole


def test_windows_reach_the_function_once(spark, sf001, scratch):
    store = _in_two_runs(spark, scratch, sf001, alarms.run_window_jumps)
    got = window_results(store, alarms.largest_jump, alarms.JUMP_COLUMNS)
    assert assert_same(got, sf001, alarms.WINDOW_TEMPERATURE_JUMPS_SQL, ["id", "window_end_ms"]) > 0
    assert 0 < store.read_output("emitted").count() < got.count()
