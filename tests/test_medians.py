import random
from statistics import median

from sensorflow.operators.medians import equal_ranges, medians
from sensorflow.sources.tables import read_table


def test_medians_equal_plain_ones_however_values_are_cut(spark):
    rng = random.Random(5)
    rows = [(k, round(rng.gauss(20, 9), 1), rng.randint(1, 4)) for k in "aab" * 70] + [("one", 3.5, 1), ("two", 1.0, 1), ("two", 2.0, 1)]
    rows += [("far", 1e300, 1), ("far", -1e300, 1), ("far", 0.0, 3), (None, 7.0, 2)]
    expected = {key: median([v for k, v, n in rows if k == key for _ in range(n)]) for key in {r[0] for r in rows} - {None}}
    counts = spark.createDataFrame(rows, "k string, v double, n long")
    for per_range in (1 << 20, 7):
        bucket = equal_ranges(0.0, 40.0, len(rows), per_range)("v")
        got = {r.k: r.m for r in medians(counts, ["k"], "v", "n", bucket, "m").collect()}
        assert got == expected
