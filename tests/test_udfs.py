from pyspark.sql import functions as F

from sensorflow.functions import udfs
from sensorflow.sources.collections import readings_from_list, values_from_list

# Literal readings and numbers as a job would list them inline; made up for the test.
READINGS = [("sensor_3", 1772442000, 31.5), ("sensor_20", 1772442004, 12.0),
            ("sensor_3", 1772442009, 44.1), ("sensor_415", 1772442015, -2.7)]


def test_collections_keep_list_order(spark):
    got = readings_from_list(spark, READINGS).orderBy("seq").collect()
    assert [(r.seq, r.id, r.temperature) for r in got][0] == (0, "sensor_3", 31.5)
    assert [r.value for r in values_from_list(spark, [9, 4, 4, -1]).orderBy("seq").collect()] == [9, 4, 4, -1]


def test_scalar_and_predicate_match_builtins(spark):
    df = readings_from_list(spark, READINGS)
    id_length = udfs.scalar(lambda s: s.str.len(), "int")
    hot = udfs.predicate(lambda t: t > 30)
    got = df.where(hot("temperature")).select("id", id_length("id").alias("n")).collect()
    expected = df.where("temperature > 30").select("id", F.length("id").alias("n")).collect()
    assert sorted(got) == sorted(expected)


def test_expand_matches_split(spark):
    df = spark.createDataFrame([("a,b",), ("c",), ("",)], "line string")
    got = udfs.expand(df, lambda line: ((f,) for f in line.split(",") if f), ["line"], "field string")
    assert sorted(tuple(r) for r in got.collect()) == [("a,b", "a"), ("a,b", "b"), ("c", "c")]


def test_partition_writer_opens_and_closes_per_task(spark, scratch):
    import json
    import os

    from sensorflow.sinks.files import with_label
    from sensorflow.sinks.tasks import write_partitions

    def open_fn(task):
        return {"task": task, "rows": 0, "path": os.path.join(scratch, f"task-{task}.json")}

    def write_fn(handle, rows):
        handle["rows"] += len(rows)

    def close_fn(handle):
        with open(handle["path"], "w") as f:
            json.dump(handle, f)

    df = with_label(spark.range(0, 1000).repartition(4), "all")
    assert {r.label for r in df.select("label").distinct().collect()} == {"all"}
    write_partitions(df, open_fn, write_fn, close_fn, chunk=7)
    handles = [json.load(open(os.path.join(scratch, f))) for f in os.listdir(scratch) if f.startswith("task-")]
    assert sorted(h["task"] for h in handles) == [0, 1, 2, 3]
    assert sum(h["rows"] for h in handles) == 1000
