import os

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.text import reading_text, split_dropping_trailing, utf16_length
from sensorflow.operators import lines as line_ops
from sensorflow.operators import parsing, words
from sensorflow.plans import lines, words as word_plans
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (lines.line_lengths, lines.LINE_LENGTHS_SQL, ["line_id"]),
        (lines.line_fields, lines.LINE_FIELDS_SQL, ["line_id", "pos"]),
        (lines.prefix_filter_lines, lines.PREFIX_FILTER_LINES_SQL, ["line_id"]),
        (lines.parse_sensor_lines, lines.PARSE_SENSOR_LINES_SQL, ["line_id"]),
        (lines.bad_sensor_lines, lines.BAD_SENSOR_LINES_SQL, ["line_id"]),
        (lines.sensor_lines_ingest, lines.SENSOR_LINES_INGEST_SQL, ["line_id"]),
        (word_plans.word_tokens, word_plans.WORD_TOKENS_SQL, ["line_id", "pos"]),
        (word_plans.batch_word_count, word_plans.BATCH_WORD_COUNT_SQL, ["word"]),
        (word_plans.running_word_count_batch, word_plans.RUNNING_WORD_COUNT_SQL, ["line_id", "pos"]),
    ],
)
def test_text_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0


def _one_column(spark, values, name="line"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"line_id long, {name} string")


def test_split_edges(spark):
    df = _one_column(spark, ["a  b", " a", "a b  ", "", "  ", "a\tb \r"])
    got = [r[0] for r in df.orderBy("line_id").select(split_dropping_trailing("line", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb", "\r"]]


def test_fields_edges(spark):
    df = _one_column(spark, ["a,,b,,", "a", "s,1, 2.0", ",,,", ""])
    got = {}
    for r in line_ops.line_fields(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.field))
    assert got == {0: [(0, "a"), (1, ""), (2, "b")], 1: [(0, "a")], 2: [(0, "s"), (1, "1"), (2, " 2.0")], 4: [(0, "")]}


def test_utf16_length(spark):
    df = _one_column(spark, ["sensor_1", "a\U0001F600b", "", "１２", " x\r"])
    got = [r[0] for r in df.orderBy("line_id").select(utf16_length("line")).collect()]
    assert got == [8, 4, 0, 2, 3]


def test_four_sensor_lines_parse_and_print(spark):
    text = ["sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4", "sensor_7,1547718202,6.7", "sensor_10,1547718205,38.1"]
    df = _one_column(spark, text)
    got = parsing.typed_readings(df).orderBy("line_id").select(
        reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("t")).collect()
    assert got[0].t == "SensorReading{id='sensor_1', timestamp='1547718199', temperature=35.8}"
    assert [r.len for r in line_ops.line_lengths(df).orderBy("line_id").collect()] == [24, 24, 23, 25]
    assert line_ops.line_fields(df).count() == 12
    assert [r.line for r in line_ops.prefix_lines(df).orderBy("line_id").collect()] == [text[0], text[3]]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a,1,2.0,x", ("a", 1, 2.0, None)),
        ("a,1", (None, None, None, "too_few_fields")),
        ("a,1.5,2.0", (None, None, None, "bad_timestamp")),
        ("a, 1,2.0", (None, None, None, "bad_timestamp")),
        ("a,+7,-3.5e1\r", ("a", 7, -35.0, None)),
        ("a,7,NaN", ("a", 7, float("nan"), None)),
        ("a,7,inf", (None, None, None, "bad_temperature")),
        ("a,7,-Infinity", ("a", 7, float("-inf"), None)),
        ("a,7,1.5d", ("a", 7, 1.5, None)),
        ("a,7,.5", ("a", 7, 0.5, None)),
        ("a,99999999999999999999,1", (None, None, None, "bad_timestamp")),
        ("id,timestamp,temperature", (None, None, None, "bad_timestamp")),
        ("", (None, None, None, "too_few_fields")),
        ("a,1,,", (None, None, None, "too_few_fields")),
        ("a,1, ,", (None, None, None, "bad_temperature")),
    ],
)
def test_parse_rules(spark, line, expected):
    row = parsing.with_parse(_one_column(spark, [line])).first()
    got = (row.id, row.ts, row.temperature, row.reason)
    if isinstance(expected[2], float) and expected[2] != expected[2]:
        assert got[2] != got[2] and got[:2] == expected[:2] and got[3] == expected[3]
    else:
        assert got == expected


def test_word_count_five_lines(spark):
    df = _one_column(spark, ["hello spark", "hello word", "hello hive", "hive spark", "hive java scala"])
    counts = {r.word: r.n for r in words.word_counts(words.tokens(df)).collect()}
    assert counts == {"hello": 3, "hive": 3, "spark": 2, "word": 1, "java": 1, "scala": 1}
    running = [(r.word, r.n) for r in words.running_word_counts(words.tokens(df), lines_per_bucket=2)
               .orderBy("line_id", "pos").collect()]
    assert running == [("hello", 1), ("spark", 1), ("hello", 2), ("word", 1), ("hello", 3), ("hive", 1),
                       ("hive", 2), ("spark", 2), ("hive", 3), ("java", 1), ("scala", 1)]


def test_approx_words_within_bounds(spark, sf001):
    exact = word_plans.batch_word_count(spark, sf001).collect()
    total = sum(r.n for r in exact)
    est = word_plans.approx_distinct_words(spark, sf001).first()
    assert est.tokens == total
    assert abs(est.distinct_words - len(exact)) <= 0.02 * len(exact)
    freq = {r.word: r.est_n for r in word_plans.approx_frequent_words(spark, sf001).collect()}
    for r in exact:
        if r.n >= 0.01 * total:
            assert r.word in freq and abs(freq[r.word] - r.n) <= 0.001 * total
        if r.n < 0.005 * total:
            assert r.word not in freq


def test_text_folder_jobs(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # Two small made-up text files; the second has a carriage return and a blank line.
    with open(os.path.join(src, "a.txt"), "w", newline="") as f:
        f.write("hello spark\nhello word\n")
    with open(os.path.join(src, "b.txt"), "w", newline="") as f:
        f.write("sensor_1,1547718199,35.8\r\n\nsensor_6,x,1")
    got = lines.read_text_lines(spark, src).orderBy("line_id").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.line, r.line_id) for r in got] == [
        ("a.txt", 1, "hello spark", 0), ("a.txt", 2, "hello word", 1),
        ("b.txt", 1, "sensor_1,1547718199,35.8\r", 2), ("b.txt", 2, "", 3), ("b.txt", 3, "sensor_6,x,1", 4)]
    out = os.path.join(scratch, "out")
    lines.ingest_sensor_text(spark, src, out)
    assert lines.ingested_readings(spark, out).count() == 1
    assert {r.reason for r in lines.quarantined_lines(spark, out).collect()} == {"too_few_fields", "bad_timestamp"}
    lines.ingest_sensor_text(spark, src, out)
    assert lines.ingested_readings(spark, out).count() == 1
    assert lines.quarantined_lines(spark, out).where("line_no = 2 AND file_name LIKE '%b.txt'").first().line == ""
    word_plans.word_count_job(spark, src, os.path.join(scratch, "wc"))
    assert spark.read.parquet(os.path.join(scratch, "wc")).where("word = 'hello'").first().n == 2
    lines.line_branches_job(spark, src, os.path.join(scratch, "branches"))
    branches = spark.read.parquet(os.path.join(scratch, "branches"))
    assert branches.where("branch = 'len'").count() == 5
    assert [r.text for r in branches.where("branch = 'prefix'").collect()] == ["sensor_1,1547718199,35.8\r"]


def test_sentences_follow_the_callers_rule(spark, sf001):
    assert list(word_plans.sentences(" Hot today?! Yes\u2026 v1.2 runs")) == ["Hot today?!", "Yes\u2026", "v1.2 runs"]
    assert assert_same(word_plans.line_sentences(spark, sf001), sf001, word_plans.LINE_SENTENCES_SQL, ["line_id", "pos"]) > 0
    lines = spark.createDataFrame([(1, "a;b"), (2, "")], "line_id long, line string")
    got = word_plans.split_lines(lines, lambda line: [p for p in line.split(";") if p])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, "a"), (1, 1, "b")]
