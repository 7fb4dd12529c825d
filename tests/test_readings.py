import math
import os

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sensorflow.operators import lateness, rolling, routing
from sensorflow.plans import lateness as late_plans
from sensorflow.plans import partitioning as part_plans
from sensorflow.plans import readings, sketches
from sensorflow.plans import rolling as rolling_plans
from sensorflow.sources.tables import SENSOR_READINGS
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (readings.temperature_routes, readings.TEMPERATURE_ROUTES_SQL, ["seq"]),
        (readings.select_routes, readings.SELECT_ROUTES_SQL, ["seq"]),
        (readings.id_temperature_pairs, readings.ID_TEMPERATURE_PAIRS_SQL, ["seq"]),
        (readings.warning_merge, readings.WARNING_MERGE_SQL, ["seq"]),
        (readings.union_routes, readings.UNION_ROUTES_SQL, ["seq"]),
        (readings.labelled_route_output, readings.LABELLED_ROUTE_OUTPUT_SQL, ["seq", "label"]),
        (readings.reject_null_readings, readings.REJECT_NULL_READINGS_SQL, ["seq"]),
        (readings.reading_message_text, readings.READING_MESSAGE_TEXT_SQL, ["seq"]),
        (readings.route_streams_job, readings.WARNING_MERGE_SQL, ["seq"]),
        (rolling_plans.rolling_temperature_sum, rolling_plans.ROLLING_TEMPERATURE_SUM_SQL, ["seq"]),
        (rolling_plans.rolling_hottest_reading, rolling_plans.ROLLING_HOTTEST_READING_SQL, ["seq"]),
        (rolling_plans.rolling_max_latest_ts, rolling_plans.ROLLING_MAX_LATEST_TS_SQL, ["seq"]),
        (rolling_plans.hottest_reading_per_sensor, rolling_plans.HOTTEST_READING_PER_SENSOR_SQL, ["id"]),
        (rolling_plans.latest_temp_per_sensor, rolling_plans.LATEST_TEMP_PER_SENSOR_SQL, ["id"]),
        (rolling_plans.sensor_level, rolling_plans.SENSOR_LEVEL_SQL, ["seq"]),
        (rolling_plans.current_sensor_level, rolling_plans.CURRENT_SENSOR_LEVEL_SQL, ["id"]),
        (late_plans.late_data_tags, late_plans.LATE_DATA_TAGS_SQL, ["seq"]),
        (late_plans.late_side_output, late_plans.LATE_SIDE_OUTPUT_SQL, ["seq"]),
        (late_plans.late_window_sums, late_plans.LATE_WINDOW_SUMS_SQL, ["id", "window_end_ms"]),
    ],
)
def test_reading_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) >= 0


def _rows(spark, rows):
    return spark.createDataFrame(
        [Row(seq=s, id=i, ts=t, temperature=v) for s, i, t, v in rows],
        "seq long, id string, ts long, temperature double",
    )


KEYED = [(1, "k", 100, 30.0), (2, "k", 105, 35.0), (3, "k", 103, 35.0), (4, "k", 101, 20.0), (5, "k", 110, 36.5)]


@pytest.mark.parametrize("width", [None, 1, 2])
def test_rolling_with_ties(spark, width):
    df = _rows(spark, KEYED)
    routes = [r.routes[0] for r in routing.with_routes(df).orderBy("seq").collect()]
    assert routes == ["low", "high", "high", "low", "high"]
    sums = [r.total for r in rolling.running_sum(df, bucket_width=width).orderBy("seq").collect()]
    assert sums == [30.0, 65.0, 100.0, 120.0, 156.5]
    best = [(r.max_ts, r.max_temperature) for r in rolling.running_hottest(df, bucket_width=width).orderBy("seq").collect()]
    assert best == [(100, 30.0), (105, 35.0), (105, 35.0), (105, 35.0), (110, 36.5)]
    mx = [(r.ts, r.running_max) for r in rolling.running_max(df, bucket_width=width).orderBy("seq").collect()]
    assert mx == [(100, 30.0), (105, 35.0), (103, 35.0), (101, 35.0), (110, 36.5)]


def test_rolling_nulls_and_nan(spark):
    df = _rows(spark, [(1, "k", 1, None), (2, "k", 2, 5.0), (3, "k", 3, float("nan")), (4, "k", 4, 99.0), (5, "j", 5, None)])
    sums = [r.total for r in rolling.running_sum(df, bucket_width=2).orderBy("seq").collect()]
    assert sums[0] is None and sums[1] == 5.0 and math.isnan(sums[2]) and math.isnan(sums[3]) and sums[4] is None
    best = [r.max_temperature for r in rolling.running_hottest(df, bucket_width=2).orderBy("seq").collect()]
    assert best[0] is None and best[1] == 5.0 and math.isnan(best[2]) and math.isnan(best[3]) and best[4] is None
    routes = {r.seq: r.routes for r in routing.with_routes(df).collect()}
    assert routes == {2: ["low"], 3: ["low"], 4: ["high"]}


def test_threshold_is_exclusive(spark):
    df = _rows(spark, [(1, "k", 1, 30.0), (2, "k", 2, 30.1)])
    assert [r.status for r in routing.warnings(df).orderBy("seq").collect()] == ["normal", "high temp warning"]


def test_four_readings_merge_and_union(spark):
    df = _rows(spark, [(1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4),
                       (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1)])
    merged = {(r.id, r.temperature, r.status) for r in routing.warnings(df).collect()}
    assert merged == {("sensor_1", 35.8, "high temp warning"), ("sensor_10", 38.1, "high temp warning"),
                      ("sensor_6", None, "normal"), ("sensor_7", None, "normal")}
    assert routing.labelled_outputs(df).count() == 8
    high = routing.select_routes(routing.with_routes(df), ["high"]).select("id").collect()
    assert {r.id for r in high} == {"sensor_1", "sensor_10"}
    both = routing.select_routes(routing.with_routes(df), ["high", "low"]).count()
    assert both == 4


def test_late_data_example(spark):
    values = [(1, 1), (20, 2), (2, 4), (80, 8), (3, 16), (4, 32), (16, 64)]
    df = _rows(spark, [(i + 1, "k", t, float(v)) for i, (t, v) in enumerate(values)])
    for width in (None, 1, 3):
        tagged = lateness.tag_lateness(df, 15000, 0, 60000, bucket_width=width).orderBy("seq").collect()
        assert [r.status for r in tagged] == ["on_time", "on_time", "late", "on_time", "dropped", "dropped", "late"]
    sums = {r.window_end_ms: r.temperature for r in lateness.lateness_window_sums(
        lateness.tag_lateness(df, 15000, 0, 60000)).collect()}
    assert sums == {15000: 5.0, 30000: 66.0, 90000: 8.0}


def test_levels_with_missing_baselines(spark):
    inc = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 20, None), (3, "a", 30, 2.5), (4, "b", 40, 1.0), (5, "c", 50, 1.0)],
                                "seq long, id string, ts_ms long, delta double")
    base = spark.createDataFrame([("a", 10.0), ("b", None)], "id string, base double")
    got = [r.level for r in rolling.levels(inc, base, bucket_width=2).orderBy("seq").collect()]
    assert got == [11.0, 11.0, 13.5, None, None]
    cur = {r.id: (r.last_ts_ms, r.level) for r in rolling.current_levels(inc, base).collect()}
    assert cur == {"a": (30, 13.5), "b": (40, None), "c": (50, None)}


def test_quantiles_within_rank_bounds(spark, sf001):
    got = sketches.approx_temperature_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    path = os.path.join(sf001, "sensor_readings.parquet")
    values = {}
    for i, t in con.sql(f"select id, temperature from '{path}' where temperature is not null and not isnan(temperature)").fetchall():
        values.setdefault(i, []).append(t)
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r.id])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_sensors_per_hour_within_bounds(spark, sf001):
    got = {r.hour_start: r.sensors for r in sketches.approx_distinct_sensors_per_hour(spark, sf001).collect()}
    exact = {r.h: r.c for r in readings._readings(spark, sf001).where("ts is not null").groupBy(
        F.timestamp_seconds(F.col("ts") - F.col("ts") % 3600).alias("h")).agg(F.countDistinct("id").alias("c")).collect()}
    assert got.keys() == exact.keys()
    for h, c in exact.items():
        assert abs(got[h] - c) <= (1 if c < 20 else 0.05 * c)


def test_partitioning_keeps_rows(spark, sf001):
    base = readings._readings(spark, sf001)
    n = base.count()
    shuffled = part_plans.shuffle_readings(spark, sf001, 4)
    assert shuffled.rdd.getNumPartitions() == 4
    assert shuffled.count() == n and shuffled.select("seq").distinct().count() == n
    parts = part_plans.partition_by_sensor(spark, sf001, 4)
    assert parts.count() == n
    assert parts.groupBy("id").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    assert parts.where("part < 0 or part >= 4").count() == 0
    tasks = part_plans.id_length_by_task(spark, sf001, 4)
    assert tasks.count() == n
    assert tasks.where("task < 0 or task >= 4").count() == 0
    joined = tasks.join(base.select("seq", F.length("id").alias("cp")), "seq")
    assert joined.where("len < cp").count() == 0


def test_routing_job_over_a_folder(spark, sf001, scratch):
    folder = os.path.join(scratch, "readings")
    readings.read_table(spark, sf001, "sensor_readings").write.parquet(folder)
    out = os.path.join(scratch, "routed")
    readings.routing_job(spark, folder, out)
    n = readings.read_table(spark, sf001, "sensor_readings").where("temperature IS NOT NULL").count()
    high = readings.route_output(spark, out, "high").count()
    low = readings.route_output(spark, out, "low").count()
    assert high + low == n
    assert readings.route_output(spark, out, "union").count() == 2 * n
    assert readings.route_output(spark, out, "warning").where("status = 'high temp warning'").count() == high
    assert readings.route_output(spark, out, "quarantine").count() == (
        readings.read_table(spark, sf001, "sensor_readings").where("temperature IS NULL").count())


def test_a_write_of_several_outputs_does_not_sort_its_rows(spark, scratch):
    routing.routed_outputs(spark.createDataFrame([], SENSOR_READINGS)).createOrReplaceTempView("routed")
    spark.sql(
        "create table routed_files (seq long, id string, ts long, temperature double, status string, output string) "
        f"using parquet partitioned by (output) location '{scratch}/outputs'"
    )
    plan = spark.sql("explain insert into routed_files select * from routed").first()[0]
    spark.sql("drop table routed_files")
    assert "InsertInto" in plan and "Sort" not in plan
