import random

from pyspark.sql import functions as F

from sensorflow.llm import mixing


def plain_targets(sizes, weights, share, repeats):
    """Hand out the budget by weight, fix the sources over their limit, and start again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, targets = share * sum(sizes.values()), {}
    while len(targets) < len(names):
        left = budget - sum(targets.values())
        unit = left / sum(weight[s] for s in names if s not in targets)
        over = [s for s in names if s not in targets and unit * weight[s] >= repeats * sizes[s]]
        targets |= {s: repeats * sizes[s] for s in over} or {s: unit * weight[s] for s in names if s not in targets}
    return targets


def test_mix_meets_its_targets(spark, scratch):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "é", "b", "Z", None])) for i in range(3000)]
    rows += [(None, "same text here", "b")] * 500 + [(1, None, "empty"), (2, " \x1c\u00a0 ", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("extra"))
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    mixed = mixing.mix(docs, (5, 2, 1), 1.5, 2).collect()
    assert len(mixed) == len(rows)
    sizes, taken = {}, {}
    for r in mixed:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in mixed:
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sizes["c"] == 1 and sizes["empty"] == 0
    assert sorted(map(tuple, mixing.mix(docs, (5, 2, 1), 1.5, 2).collect()), key=repr) == sorted(map(tuple, mixed), key=repr)
    assert mixing.mix(docs.limit(0), (5, 2, 1), 1.5, 2).count() == 0


def test_larger_budgets_take_supersets(spark, scratch):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('w ', int(id % 9)) as text", "'s' as source")
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    small, large = ({r.doc_id for r in mixing.mix(docs, (1,), share, 1).where("copies > 0").collect()} for share in (0.3, 0.5))
    assert small < large


def test_documents_repeat_as_planned(spark, scratch):
    rows = [(i, "w w w", "a" if i % 3 else "b") for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    mixed = mixing.mixed_documents(docs, (5, 1), 1.5, 2)
    assert mixed.columns == docs.columns
    assert abs(mixed.count() - 450) <= 2


def test_equal_rows_keep_their_share_however_the_table_is_divided(spark, scratch):
    docs = spark.range(4000).selectExpr("1 as doc_id", "'w w w' as text", "'s' as source")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    mixed = mixing.mix(spark.read.parquet(f"{scratch}/docs"), (1,), 0.5, 1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # other tasks than while planning
        assert abs(mixed.where("copies > 0").count() - 2000) <= 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_document_exceeds_the_most_repeats(spark, scratch):
    # Texts without words weigh nothing, but repeat no more often than others.
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 3 = 0, 'w w', '') as text", "if(id < 200, 'a', 'b') as source")
    docs.write.parquet(f"{scratch}/docs")
    copies = [r.copies for r in mixing.mix(spark.read.parquet(f"{scratch}/docs"), (1,), 2, 2).collect()]
    assert set(copies) == {2}
