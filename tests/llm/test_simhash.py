import random

import xxhash
from pyspark.sql import functions as F

from sensorflow.llm import simhash
from sensorflow.llm.components import components


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, bits):
    """Smallest index reachable over pairs within ``bits``, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and group[i] < group[j]:
                    group[j], changed = group[i], True
    return group


def test_fingerprint_matches_plain_count():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one two", "A b\x0bc\x1cd é É", " ".join(rng.choice("abcdef") for _ in range(70_000))]
    texts += [" ".join(rng.choice(["an", "Of", "the", "ü"]) for _ in range(n)) for n in (3, 4, 254, 255, 256, 257, 258)]
    assert [simhash.text_fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_find_every_group_within_the_distance(spark):
    rng = random.Random(5)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(4)):  # chains of close and of almost close values
            flips = rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))
            prints.append(prints[-1] ^ sum(1 << b for b in flips))
    prints = sorted(set(prints))
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(prints)}
    for bits in (0, 1, 3, 5):
        table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        group = {i: i for i in range(len(prints))}
        links = simhash.near_links(table, bits)
        for node, root in components(links, "a", "b").collect():
            group[signed[node]] = signed[root]
        least = {}
        for i, g in group.items():
            least[g] = min(i, least.get(g, i))
        assert [least[group[i]] for i in range(len(prints))] == plain_groups(prints, bits)


def test_a_crowd_that_shares_half_its_bits_is_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 330)
    rng = random.Random(8)
    for bits, shared, same in ((3, 0x5A5A5A5A, (1 << 32) - 1), (3, 0x5A5A5A5A << 32, (1 << 32) - 1 << 32), (5, 0x12345, (1 << 22) - 1)):
        free = (1 << 64) - 1 & ~same
        prints = [shared | rng.getrandbits(64) & free for _ in range(400)]
        prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.choice((2, bits, bits + 1)))) for p in prints[:200]]
        prints = sorted(set(prints))
        signed = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(prints)}
        table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        entries = simhash._table_entries(table, bits).groupBy(*simhash._ENTRY).count()
        assert entries.agg(F.max("count")).first()[0] < 100
        group = {i: i for i in range(len(prints))}
        for node, root in components(simhash.near_links(table, bits), "a", "b").collect():
            group[signed[node]] = signed[root]
        least = {}
        for i, g in group.items():
            least[g] = min(i, least.get(g, i))
        assert [least[group[i]] for i in range(len(prints))] == plain_groups(prints, bits)


def test_groups_of_documents_with_odd_rows(spark):
    long = " ".join(f"word{i % 97}x{i}" for i in range(3000))
    rows = [(9, long), (4, long + " end"), (7, "a b c d"), (7, "a b c d"), (3, None), (5, ""), (None, "A  B C D"), (None, "alone here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("extra"))
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, -1), (-1, 7), (3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (9, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark, scratch):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "A b c d"), (2, None), (2, ""), (3, "other words are here")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    kept = simhash.one_of_each_group(spark.read.parquet(f"{scratch}/docs"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_dropped_rows_do_not_depend_on_tasks(spark, scratch):
    rows = [(i, f"text{i // 2} has{i // 2} its{i // 2} own{i // 2} words{i // 2}") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/docs")
    kept = simhash.one_of_each_group(spark.read.parquet(f"{scratch}/docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # other tasks than while grouping
        assert sorted(r.doc_id // 2 for r in kept.collect()) == list(range(200))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 50)] + [(60, None), (70, 70)]
    got = dict(components(spark.createDataFrame(chain + star, "a long, b long"), "a", "b").collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}
