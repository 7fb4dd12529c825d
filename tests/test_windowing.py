import datetime as dt
from contextlib import ExitStack

import pytest
from pyspark.sql import Row

from sensorflow.operators import countwindows, sessions, windows
from sensorflow.plans import windowing
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (windowing.tumbling_window_count, windowing.TUMBLING_WINDOW_COUNT_SQL, ["id", "window_start"]),
        (windowing.tumbling_window_end_count, windowing.TUMBLING_WINDOW_END_COUNT_SQL, ["id", "window_end_ms"]),
        (windowing.processing_time_window_count, windowing.PROCESSING_TIME_WINDOW_COUNT_SQL, ["id", "window_start"]),
        (windowing.window_temperature_sum, windowing.WINDOW_TEMPERATURE_SUM_SQL, ["id", "window_start"]),
        (windowing.count_window_frames, windowing.COUNT_WINDOW_FRAMES_SQL, ["id", "n"]),
        (windowing.count_window_mean, windowing.COUNT_WINDOW_MEAN_SQL, ["id", "n"]),
        (windowing.session_window_count, windowing.SESSION_WINDOW_COUNT_SQL, ["id", "session_start"]),
    ],
)
def test_window_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0


def _utc(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def _readings(spark, rows):
    return spark.createDataFrame(
        [Row(seq=s, id=i, ts=t, temperature=v) for s, i, t, v in rows],
        "seq long, id string, ts long, temperature double",
    )


def test_window_end_of_known_reading(spark):
    df = _readings(spark, [(1, "sensor_1", 1547718199, 35.8)])
    assert windows.tumbling_end_counts(df, 15).collect() == [Row(id="sensor_1", window_end_ms=1547718210000, n=1)]


def test_window_sum_takes_first_arrived_ts(spark):
    df = _readings(spark, [(1, "a", 100, 30.0), (2, "a", 105, 35.0), (3, "a", 103, 35.0),
                           (4, "a", 101, 20.0), (5, "a", 110, 36.5)])
    got = {(r.window_start, r.first_ts, r.temperature) for r in windows.window_sums_first_ts(df, 15).collect()}
    t = _utc
    assert got == {(t(90), 100, 85.0), (t(105), 105, 71.5)}


@pytest.mark.parametrize("width, chunk", [(None, 1 << 20), (3, 10), (1, 11)])
def test_count_window_means_thirteen_values(spark, width, chunk):
    df = _readings(spark, [(s, "k", s, float(s)) for s in range(1, 14)])
    got = sorted((r.n, r.mean) for r in countwindows.count_window_means(
        df, 10, 2, bucket_width=width, chunk_rows=chunk).collect())
    assert got == [(2, 1.5), (4, 2.5), (6, 3.5), (8, 4.5), (10, 5.5), (12, 7.5)]


def test_count_window_frames_across_chunks(spark):
    rows = [(s * 3, "k" if s % 3 else "j", s, float(s)) for s in range(1, 60)]
    df = _readings(spark, rows)
    got = countwindows.count_window_frames(df, 10, 2, bucket_width=7, chunk_rows=12).collect()
    expected = []
    for key in ("k", "j"):
        seqs = [r[0] for r in rows if r[1] == key]
        for n in range(2, len(seqs) + 1, 2):
            frame = seqs[max(0, n - 10):n]
            expected.append((key, n, frame[0], frame[-1], len(frame)))
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_sessions_merge_exact_gap(spark):
    df = _readings(spark, [(1, "a", 0, 1.0), (2, "a", 10, 1.0), (3, "a", 21, 1.0)])
    got = sorted((r.session_start, r.session_end, r.n) for r in sessions.session_counts(df, 10).collect())
    t = _utc
    assert got == [(t(0), t(20), 2), (t(21), t(31), 1)]


def test_sessions_small_buckets_match_default(spark):
    rows = [(i, "k" if i % 4 else "m", (i * 7) % 113 + (i // 50) * 30, 1.0) for i in range(200)]
    df = _readings(spark, rows)
    a = sorted(tuple(r) for r in sessions.session_counts(df, 10).collect())
    b = sorted(tuple(r) for r in sessions.session_counts(df, 10, bucket_width=5).collect())
    assert a == b


def test_sessions_pass_over_their_rows_once_while_held(spark):
    passed = spark.sparkContext.accumulator(0)

    def count(row):
        passed.add(1)
        return row

    rows = [(key, t, t, 1, i) for key in ("a", None) for i, t in enumerate((0, 10, 21, 50, 50))]
    counted = spark.sparkContext.parallelize(rows, 2).map(count)
    intervals = spark.createDataFrame(counted, "id string, first long, last long, n long, tie long")
    with ExitStack() as held:
        merged = sessions.merge_intervals(intervals, 10, bucket_width=7, held=held)
        got = {(r.id, r.first, r.last, r.n) for r in merged.collect()}
    assert got == {(key, *session) for key in ("a", None) for session in ((0, 10, 2), (21, 21, 1), (50, 50, 2))}
    assert passed.value == len(rows)
