import os

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import lateness as late_plans
from sensorflow.plans import watermark_streams as ws
from sensorflow.plans import windowing
from sensorflow.sources.tables import SCHEMAS, read_table
from sensorflow.streaming import watermarked as wm
from sensorflow.streaming.store import run_batches
from tests.oracle import assert_same
from tests.staging import release, split_in_order


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (ws.late_data_tags_stream, late_plans.LATE_DATA_TAGS_SQL, ["seq"]),
        (ws.late_window_sums_stream, late_plans.LATE_WINDOW_SUMS_SQL, ["id", "window_end_ms"]),
        (ws.time_window_job, windowing.TUMBLING_WINDOW_END_COUNT_SQL, ["id", "window_end_ms"]),
        (ws.tumbling_window_count_stream, ws.TUMBLING_WINDOW_COUNT_STREAM_SQL, ["id", "window_end_ms"]),
        (ws.processing_time_window_count_stream, windowing.PROCESSING_TIME_WINDOW_COUNT_SQL, ["id", "window_start"]),
        (ws.session_window_count_stream, ws.SESSION_WINDOW_COUNT_STREAM_SQL, ["id", "session_start"]),
    ],
)
def test_watermark_stream_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0


def _emitted_rows(store, before):
    """Rows emitted so far; everything emitted before a resume must still be among them."""
    if not os.path.exists(f"{store.root}/emitted"):
        return []
    now = [tuple(r) for r in store.read_all("emitted").collect()]
    assert before is None or set(before) <= set(now)
    return now


def _staged_runs(spark, scratch, sf001, handler, files=5):
    readings = read_table(spark, sf001, "sensor_readings")
    watched = os.path.join(scratch, "in")
    parts = split_in_order(spark, readings, watched, files, "seq")
    work = os.path.join(scratch, "work")
    half = len(parts) // 2
    store, emitted = None, []
    for start, chunk in ((0, parts[:half]), (half, parts[half:])):
        release(chunk, watched, start)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(watched)
        store = run_batches(stream, work, handler)
        emitted = _emitted_rows(store, emitted)
    return store


def test_lateness_job_over_many_batches(spark, sf001, scratch):
    store = _staged_runs(spark, scratch, sf001, wm.lateness_handler(tags=True, counts=True))
    assert store.last_batch() == 4
    assert assert_same(store.read_all("tags").select("seq", "id", "window_end_ms", "status"),
                       sf001, late_plans.LATE_DATA_TAGS_SQL, ["seq"]) > 0
    assert assert_same(wm.final_sums(store).select("id", "window_end_ms", "n", "temperature"),
                       sf001, late_plans.LATE_WINDOW_SUMS_SQL, ["id", "window_end_ms"]) > 0
    assert assert_same(ws.late_rows(store), sf001, late_plans.LATE_SIDE_OUTPUT_SQL, ["seq"]) >= 0
    assert assert_same(ws.window_counts(store), sf001, windowing.TUMBLING_WINDOW_COUNT_SQL, ["id", "window_start"]) > 0


def test_closing_windows_over_many_batches(spark, sf001, scratch):
    store = _staged_runs(spark, scratch, sf001, wm.closing_windows_handler(lambda: F.col("ts"), 15, 60))
    got = wm.emitted_and_open(store).select("id", (F.col("window_end") * 1000).alias("window_end_ms"), "n")
    assert assert_same(got, sf001, ws.TUMBLING_WINDOW_COUNT_STREAM_SQL, ["id", "window_end_ms"]) > 0


def test_sessions_over_many_batches(spark, sf001, scratch):
    from sensorflow.operators import sessions
    store = _staged_runs(spark, scratch, sf001, wm.sessions_handler(10, 3600))
    got = sessions.session_frame(wm.emitted_and_open(store), 10)
    assert assert_same(got, sf001, ws.SESSION_WINDOW_COUNT_STREAM_SQL, ["id", "session_start"]) > 0


def test_processing_time_stamped_at_ingest(spark, sf001, scratch):
    stream = ws.read_table_stream(spark, sf001, "sensor_readings")
    got = ws.processing_time_window_counts(stream, os.path.join(scratch, "work"), clock=None)
    total = read_table(spark, sf001, "sensor_readings").count()
    assert got.agg(F.sum("n")).first()[0] == total
    assert got.where("window_end <= window_start").count() == 0


def test_no_reading_is_lost_when_the_clock_steps_back(spark, scratch):
    # Made-up readings; the third arrives 20 seconds before the second.
    rows = [(i, "a", f"2026-03-02 10:00:{s:02d}") for i, s in enumerate((1, 31, 11, 32))]
    table = spark.createDataFrame(rows, "seq long, id string, at string").selectExpr(
        "seq", "id", "0L as ts", "0.0D as temperature", "timestamp(at) as arrival_time")
    parts = split_in_order(spark, table, os.path.join(scratch, "in"), 4, "seq")
    release(parts, os.path.join(scratch, "in"))
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "in"))
    got = ws.processing_time_window_counts(stream, os.path.join(scratch, "work")).collect()
    assert sorted((r.window_start.second, r.n) for r in got) == [(0, 2), (30, 2)]


def test_window_job_writes_each_output_and_resumes(spark, sf001, scratch):
    watched, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    parts = split_in_order(spark, read_table(spark, sf001, "sensor_readings"), watched, 2, "seq")
    for i, part in enumerate(parts):
        release([part], watched, i)
        written = ws.run_time_window_job(spark, watched, out)
    for name, sql, key in (
        ("window_counts", windowing.TUMBLING_WINDOW_COUNT_SQL, ["id", "window_start"]),
        ("window_end_counts", windowing.TUMBLING_WINDOW_END_COUNT_SQL, ["id", "window_end_ms"]),
        ("window_sums", late_plans.LATE_WINDOW_SUMS_SQL, ["id", "window_end_ms"]),
        ("late_readings", late_plans.LATE_SIDE_OUTPUT_SQL, ["seq"]),
    ):
        assert assert_same(spark.read.parquet(f"{written}/{name}"), sf001, sql, key) > 0, name


def test_window_job_completes_an_interrupted_output(spark, sf001, scratch):
    watched, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    release(split_in_order(spark, read_table(spark, sf001, "sensor_readings"), watched, 1, "seq"), watched)
    # An empty folder is what a write leaves that was interrupted at its start.
    os.makedirs(os.path.join(out, "tables", "after-batch-0", "late_readings"))
    written = ws.run_time_window_job(spark, watched, out)
    assert assert_same(spark.read.parquet(f"{written}/late_readings"), sf001, late_plans.LATE_SIDE_OUTPUT_SQL, ["seq"]) > 0
