import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import routing
from sensorflow.plans import readings, streams, words
from sensorflow.sources.tables import SENSOR_READINGS, read_table
from tests.oracle import assert_same
from tests.staging import release, split_in_order

UTC = dt.timezone.utc


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, sql, key",
    [
        (streams.temperature_alerts_job, streams.TEMPERATURE_ALERTS_SQL, ["seq"]),
        (readings.custom_route_outputs, readings.CUSTOM_ROUTE_OUTPUTS_SQL, ["seq", "label"]),
        (words.file_keywords, words.FILE_KEYWORDS_SQL, ["file_name", "rank"]),
    ],
)
def test_analyses_match_sql(spark, data_root, table, query, sql, key):
    folder = os.path.join(data_root, table)
    assert assert_same(query(spark, folder), folder, sql, key) > 0


def _table(spark, scratch, rows):
    """A folder with a readings table of (seq, id, ts, temperature) rows made up for a test."""
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    df = spark.createDataFrame([(*r, at) for r in rows], SENSOR_READINGS)
    df.write.parquet(os.path.join(scratch, "sensor_readings.parquet"))
    return scratch


def test_alerts_resume_without_repeats_and_run_until_stopped(spark, sf001, scratch):
    watched, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    parts = split_in_order(spark, read_table(spark, sf001, "sensor_readings"), watched, 4, "seq")
    for start, chunk in ((0, parts[:2]), (2, parts[2:])):
        release(chunk, watched, start)
        stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(watched)
        store = streams.temperature_alerts(stream, work, processing_time="1 second")
        try:
            assert store.query.isActive
            store.query.processAllAvailable()
        finally:
            store.query.stop()
    got = store.read_all("output").drop("batch_id")
    assert assert_same(got, sf001, streams.TEMPERATURE_ALERTS_SQL, ["seq"]) > 0


def test_a_selector_may_give_several_labels_or_none(spark):
    rows = spark.range(4)
    selector = F.array(F.when(F.col("id") > 1, "big"), F.when(F.col("id") % 2 == 1, "odd"), F.when(F.col("id") > 2, "big"))
    got = sorted((r.id, r.label) for r in routing.label_rows(rows, selector).collect())
    assert got == [(1, "odd"), (2, "big"), (3, "big"), (3, "odd")]
