"""Connected components of a link table, as repeated joins and grouped minima.

Each round replaces links by links to smaller nodes, first for the larger and then for the
smaller neighbours of every node (alternating large and small stars). The rounds end when every
node links to the smallest node of its component and to nothing else, after a number of rounds
that grows with the logarithm of the component size. No round gathers the neighbours of a node:
the minimum per node is a grouped aggregate, combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.stored import stored


def _linked_to_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of the node and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    near = links.join(least, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
    return row[0], row[1] or 0


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    Links go both ways. Repeated links and links of a node to itself do no harm, links with a
    null end are ignored, and a node without any link to another is absent from the result. An
    empty table gives an empty result.
    """
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct(),
        "links",
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_minimum(both, larger_only=True).where("a > b").distinct()
        small = _linked_to_minimum(large, larger_only=False).where("a > b").distinct()
        links = stored(small, "links")
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
