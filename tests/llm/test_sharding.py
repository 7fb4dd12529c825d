from collections import Counter

from pyspark.sql import functions as F

from sensorflow.llm import sharding


def test_permutation_meets_every_number_once(spark):
    for n in (1, 2, 3, 5, 7, 11, 96, 97, 1009, 4093):
        places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 3)).collect()]
        assert sorted(places) == list(range(n))
    assert places != sorted(places)


def test_shards_are_even_gapless_and_reproducible(spark, scratch):
    rows = [(None, None), (1, ""), (1, "x"), (1, "x")] + [(i, "t" * i) for i in range(97)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slots", F.lit(1))
    docs.repartition(5).write.parquet(f"{scratch}/docs")
    read = spark.read.parquet(f"{scratch}/docs")
    got = sharding.shard(read, 7).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(sharding.shard(read, 7).collect()) == Counter(got)
    assert sharding.shard(read, 7, seed=8).where("slot = 0").collect() != [r for r in got if r["slot"] == 0]
    docs.limit(0).write.parquet(f"{scratch}/none")
    assert sharding.shard(spark.read.parquet(f"{scratch}/none"), 7).count() == 0
