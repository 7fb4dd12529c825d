import os

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running
from sensorflow.plans import rolling as rolling_plans
from sensorflow.plans import streams, windowing
from sensorflow.plans import words as word_plans
from sensorflow.session import use_rocksdb_state
from sensorflow.sources.tables import SCHEMAS, read_table
from sensorflow.streaming import carried
from sensorflow.streaming import store as stores
from sensorflow.streaming.store import BatchStore
from tests.oracle import assert_same
from tests.staging import release, split_in_order


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (streams.rolling_temperature_sum_stream, rolling_plans.ROLLING_TEMPERATURE_SUM_SQL, ["seq"]),
        (streams.rolling_max_latest_ts_stream, rolling_plans.ROLLING_MAX_LATEST_TS_SQL, ["seq"]),
        (streams.rolling_hottest_reading_stream, rolling_plans.ROLLING_HOTTEST_READING_SQL, ["seq"]),
        (streams.count_window_mean_stream, windowing.COUNT_WINDOW_MEAN_SQL, ["id", "n"]),
        (streams.sensor_level_stream, rolling_plans.SENSOR_LEVEL_SQL, ["seq"]),
        (streams.daily_record_highs, streams.DAILY_RECORD_HIGHS_SQL, ["seq"]),
        (streams.running_word_count, word_plans.RUNNING_WORD_COUNT_SQL, ["line_id", "pos"]),
    ],
)
def test_keyed_stream_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0


def _run_in_two_parts(spark, scratch, table_df, schema, order, run, files=6):
    """Stream ``table_df`` in ``files`` micro-batches, stopping after half and resuming."""
    use_rocksdb_state(spark)
    watched = os.path.join(scratch, "in")
    parts = split_in_order(spark, table_df, watched, files, order)
    work = os.path.join(scratch, "work")
    half = len(parts) // 2
    got = None
    for start, chunk in ((0, parts[:half]), (half, parts[half:])):
        release(chunk, watched, start)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
        got = run(stream, work).read_output()
    return got


@pytest.mark.parametrize(
    "run, sql, key",
    [
        (streams.rolling_sums, rolling_plans.ROLLING_TEMPERATURE_SUM_SQL, ["seq"]),
        (streams.rolling_maxima, rolling_plans.ROLLING_MAX_LATEST_TS_SQL, ["seq"]),
        (streams.rolling_hottest, rolling_plans.ROLLING_HOTTEST_READING_SQL, ["seq"]),
        (carried.count_window_means_stream, windowing.COUNT_WINDOW_MEAN_SQL, ["id", "n"]),
    ],
)
def test_keyed_streams_resume_across_batches(spark, sf001, scratch, run, sql, key):
    readings = read_table(spark, sf001, "sensor_readings")
    got = _run_in_two_parts(spark, scratch, readings, SCHEMAS["sensor_readings"], "seq", run)
    assert assert_same(got, sf001, sql, key) > 0


def test_level_and_word_streams_resume(spark, sf001, scratch):
    increments = read_table(spark, sf001, "sensor_increments")
    baselines = read_table(spark, sf001, "sensor_baselines")
    got = _run_in_two_parts(spark, os.path.join(scratch, "lv"), increments, SCHEMAS["sensor_increments"], "seq",
                            lambda s, w: streams.stream_levels(s, baselines, w))
    assert assert_same(got, sf001, rolling_plans.SENSOR_LEVEL_SQL, ["seq"]) > 0
    lines = read_table(spark, sf001, "word_lines")
    got = _run_in_two_parts(spark, os.path.join(scratch, "wc"), lines, SCHEMAS["word_lines"], "line_id",
                            streams.running_word_counts, files=4)
    assert assert_same(got, sf001, word_plans.RUNNING_WORD_COUNT_SQL, ["line_id", "pos"]) > 0


def test_count_window_stream_any_batch_boundaries(spark, scratch):
    # Thirteen made-up readings of one sensor, released in micro-batches of one to three rows.
    rows = spark.createDataFrame([(s, "k", s, float(s)) for s in range(1, 14)],
                                 "seq long, id string, ts long, temperature double")
    watched = os.path.join(scratch, "in")
    parts = split_in_order(spark, rows.select("seq", "id", "ts", "temperature",
                                              F.lit(None).cast("timestamp").alias("arrival_time")),
                           watched, 7, "seq")
    work = os.path.join(scratch, "work")
    got = None
    for start, chunk in ((0, parts[:1]), (1, parts[1:4]), (4, parts[4:])):
        release(chunk, watched, start)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(watched)
        got = carried.count_window_means_stream(stream, work).read_output()
    assert sorted((r.n, r.mean) for r in got.collect()) == [(2, 1.5), (4, 2.5), (6, 3.5), (8, 4.5), (10, 5.5), (12, 7.5)]


def test_carried_stream_runs_continuously_until_stopped(spark, sf001, scratch):
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("pathGlobFilter", "sensor_readings.parquet").parquet(sf001)
    store = carried.run_running_stream(
        stream, os.path.join(scratch, "work"), ["id"], ["seq"], [Running("total", "sum", F.col("temperature"))],
        lambda rows: rows.select("seq", "id", "total"), processing_time="1 second",
    )
    try:
        assert store.query.isActive
        store.query.processAllAvailable()
    finally:
        store.query.stop()
    got = store.read_output()
    assert assert_same(got, sf001, rolling_plans.ROLLING_TEMPERATURE_SUM_SQL, ["seq"]) > 0


def _made_up_readings(spark, batches):
    """Two readings for each batch, invented for the test: one sensor reports in every batch, each
    other one in a single batch."""
    rows = [(2 * b + i, k, 0, float(b)) for b in range(batches) for i, k in enumerate(("all", f"only-{b}"))]
    table = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    return table.withColumn("arrival_time", F.lit(None).cast("timestamp")).select(SCHEMAS["sensor_readings"].names)


def test_state_follows_the_keys_of_each_batch_and_is_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "MERGED_TABLES", 3)
    table, work = _made_up_readings(spark, 13), os.path.join(scratch, "work")
    written = []

    def handle(batch, store):
        store.write(carried.running_with_carry(batch, store, ["id"], ["seq"], [Running("total", "sum", F.col("temperature"))]), "output")
        written.append(store._now["state"]["carry"])

    # The job is stopped and resumed by another store after every fifth batch.
    for b in range(13):
        store = BatchStore(spark, work) if b % 5 == 0 else store
        store.run(table.where(F.col("seq").between(2 * b, 2 * b + 1)), b, handle)
    assert [[n for _, n in tables] for tables in written[:9]] == [
        [1], [1, 1], [3], [3, 1], [3, 1, 1], [3, 3], [3, 3, 1], [3, 3, 1, 1], [9]]
    assert spark.read.parquet(store.path("carry", 9)).count() == 2
    assert spark.read.parquet(store.path("carry", 8)).count() == 10
    totals = {r.id: r.total for r in store.latest("carry", stores.latest_rows("id")).collect()}
    assert totals == {"all": sum(range(13))} | {f"only-{b}": b for b in range(13)}
    assert store.read_output().count() == 26


def test_a_batch_costs_the_same_however_many_ran_before(spark, scratch):
    rows = spark.range(1)
    store = BatchStore(spark, scratch)
    for b in range(6):
        store.run(rows, b, lambda batch, store: store.keep(batch, "open"))
    # Only what the last two batches need is left of the state and the manifests.
    assert sorted(f for f in os.listdir(f"{scratch}/_batches") if f[0] != ".") == ["4.json", "5.json"]
    assert sorted(os.listdir(f"{scratch}/open")) == ["batch_id=4", "batch_id=5"]


def test_outputs_of_an_interrupted_batch_appear_when_it_is_complete(spark, scratch):
    def one(batch, store):
        store.write(batch, "first")
        if store.batch_id == 1 and failing:
            raise InterruptedError
        store.write(batch, "second")

    failing = True
    store = BatchStore(spark, scratch)
    store.run(spark.range(1), 0, one)
    with pytest.raises(InterruptedError):
        store.run(spark.range(5), 1, one)
    assert store.read_output("first").count() == store.read_output("second").count() == 1
    failing = False
    store.run(spark.range(5), 1, one)
    store.run(spark.range(5), 1, one)  # complete already
    assert store.read_output("first").count() == store.read_output("second").count() == 6
