import os

import pyarrow as pa
import pyarrow.parquet as pq

from sensorflow.plans import streams
from sensorflow.plans import words as word_plans
from sensorflow.sources import ordered
from sensorflow.sources.ordered import OrderedParquetReader, OrderRange, read_ordered_stream
from sensorflow.sources.tables import SENSOR_INCREMENTS, read_table, table_path
from tests.oracle import assert_same


def test_word_totals_stream_equals_batch_count(spark, sf001):
    got = streams.word_totals_stream(spark, sf001)
    assert assert_same(got, sf001, word_plans.BATCH_WORD_COUNT_SQL, ["word"]) > 0


def test_increments_source_delivers_every_row_once(spark, sf001):
    got = streams.increments_source_stream(spark, sf001)
    expected = read_table(spark, sf001, "sensor_increments")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_increments_source_resumes_after_committed_offset(spark, sf001, scratch):
    path = table_path(sf001, "sensor_increments")
    reader = OrderedParquetReader({"path": path, "partitions": "3"}, SENSOR_INCREMENTS)
    start, end = reader.initialOffset(), reader.latestOffset()
    parts = reader.partitions(start, end)
    assert parts[0].low == start["after"] and parts[-1].high == end["after"]
    assert all(a.high == b.low for a, b in zip(parts, parts[1:]))
    rows = [r for p in parts for batch in reader.read(p) for r in batch.to_pylist()]
    assert len(rows) == read_table(spark, sf001, "sensor_increments").count()
    assert reader.partitions(end, end) == []
    middle = OrderRange(start["after"], (start["after"] + end["after"]) // 2)
    seqs = [r["seq"] for b in reader.read(middle) for r in b.to_pylist()]
    assert seqs == sorted(seqs) and all(middle.low < s <= middle.high for s in seqs)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streams.run_to_parquet(read_ordered_stream(spark, path, SENSOR_INCREMENTS), out, ck)
    streams.run_to_parquet(read_ordered_stream(spark, path, SENSOR_INCREMENTS), out, ck)
    assert spark.read.parquet(out).count() == len(rows)


def test_text_lines_job_numbers_lines(spark, scratch):
    landing = os.path.join(scratch, "landing", "host-1")
    os.makedirs(landing)
    # Made-up sensor text files; one has a carriage return, a blank line and no final newline.
    with open(os.path.join(landing, "a.csv"), "w", newline="") as f:
        f.write("sensor_1,1,2.0\r\n\nsensor_2,3,4.0")
    with open(os.path.join(landing, "b.csv"), "w", newline="") as f:
        f.write("x\n")
    got = sorted(tuple(r) for r in streams.text_lines_job(spark, os.path.join(scratch, "landing"),
                                                            os.path.join(scratch, "out")).collect())
    assert got == [("host-1/a.csv", 1, "sensor_1,1,2.0\r"), ("host-1/a.csv", 2, ""),
                   ("host-1/a.csv", 3, "sensor_2,3,4.0"), ("host-1/b.csv", 1, "x")]


def test_large_batches_have_more_ranges_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 1000)
    path = os.path.join(scratch, "increments.parquet")
    # Orders are dense at first and then far apart; the last row group overlaps the others.
    seqs = [*range(6000), *range(10**12, 10**12 + 4000 * 10**6, 10**6), *range(6000, 10**12, 10**9)]
    table = pa.table({"seq": seqs, "id": ["a"] * len(seqs), "ts_ms": seqs, "delta": [0.5] * len(seqs)})
    pq.write_table(table, path, row_group_size=2000)
    reader = OrderedParquetReader({"path": path}, SENSOR_INCREMENTS)
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    got = [[s for b in reader.read(p) for s in b.column("seq").to_pylist()] for p in parts]
    assert [s for part in got for s in part] == sorted(seqs)
    assert max(map(len, got)) <= 1100
