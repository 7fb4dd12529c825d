import os
import random

import duckdb
import pyarrow as pa

from sensorflow.llm import divergence, queries


def expected(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet{'/*.parquet' * os.path.isdir(f'{folder}/documents.parquet')}')")
    return sorted(con.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall())


def test_small_table_with_odd_groups(spark, scratch):
    rng = random.Random(8)
    words = ["The", "the", "\u00c9t\u00e9", "\u65e5\u672c", "x1y", "don't", "_a_", "z"] + [f"w{chr(97 + i)}" for i in range(26)] * 2
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", None, "\u00e9", "Z"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "empty", None), ("en", "digits", "12 34"), ("de", "a", "rare words"), ("de", "b", ""), ("it", "only", "one")] + [rows[0]] * 40
    spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, item int").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    got = queries.source_divergence(spark, scratch)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(scratch)


def test_tasks_send_their_counts_on_when_they_hold_many(monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_TERMS", 2)
    texts = [("en", "a", b"One two two"), ("en", "b", b"one"), ("en", "a", b"two three")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "text"), t, strict=True))]) for t in texts]
    found = [tuple(r.values()) for part in divergence._counted(iter(batches)) for r in part.to_pylist()]
    assert found == [
        ("en", "a", b"one", 1, 1),
        ("en", "a", b"two", 2, 1),
        ("en", "b", b"one", 1, 1),
        ("en", "a", b"two", 1, 1),
        ("en", "a", b"three", 1, 1),
    ]


def test_documents_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = sorted(map(tuple, queries.source_divergence(spark, folder).collect()))
    assert got == expected(folder)


def test_long_texts_are_split_at_spaces(monkeypatch):
    monkeypatch.setattr(divergence, "_SPLIT_BYTES", 5)
    terms = [t for part in divergence._text_terms("Abcdefgh ij kl-m\u00e9n  o".encode()) for t in part]
    assert terms == [b"abcdefgh", b"ij", b"kl", "m\u00e9n".encode(), b"o"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.divergence(empty).count() == 0
