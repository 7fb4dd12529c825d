"""Deal rows into shards by a computed permutation of their global row numbers.

A Feistel network turns the numbers ``0 .. n-1`` into each other in a fixed pseudo-random order.
Row ``i`` goes to place ``p(i)``; the place gives shard and slot by division. Shards differ by at
most one row, and any place can be computed without reading or moving a row.

The network works on pairs (x, y) with x < a and y < b, where a * b is the smallest product found
that holds ``n``. The few places beyond ``n`` are walked over: the permutation is applied again
until the place is below ``n``. A walk meets each place beyond ``n`` at most once, so their number
bounds its length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.stored import stored

ROUNDS = 8


def _sides(rows: int) -> tuple[int, int]:
    """Two factors near the square root whose product is at least ``rows``, by the least excess."""
    root = max(1, math.isqrt(rows))
    return min(((a, -(-rows // a)) for a in range(root, 2 * root + 1)), key=lambda s: (s[0] * s[1], s[0]))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of ``number`` in a pseudo-random order of ``0 .. rows-1``."""
    a, b = _sides(rows)
    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])

    def mixed(half: Column, key: Column) -> Column:
        """Add a hash of one half to the other, then swap the halves with their sizes."""
        y = F.pmod(half["x"] + F.pmod(F.xxhash64(half["y"], key), half["a"]), half["a"])
        return F.struct(
            half["y"].alias("x"), y.alias("y"), half["b"].alias("a"), half["a"].alias("b")
        )

    def once(place: Column) -> Column:
        halves = F.struct(
            F.floor(place / F.lit(b)).cast("long").alias("x"),
            F.pmod(place, F.lit(b).cast("long")).alias("y"),
            F.lit(a).cast("long").alias("a"),
            F.lit(b).cast("long").alias("b"),
        )
        return F.aggregate(keys, halves, mixed, lambda half: half["x"] * F.lit(b) + half["y"])

    place = once(number)
    if beyond := a * b - rows:
        place = F.aggregate(
            F.sequence(F.lit(1), F.lit(beyond)),
            place,
            lambda at, _: F.when(at >= rows, once(at)).otherwise(at),
        )
    return place


def with_row_numbers(docs: DataFrame, name: str = "row_number") -> DataFrame:
    """Number the rows of a Parquet table from 0, by file and position in the file.

    The numbers depend on the files alone, not on how Spark divides them into tasks, and no row
    moves: only one row count per file is summed up. That table is written, so that Spark knows
    its size and sends it to every executor if it is small. ``docs`` must come straight from a scan.
    """
    file, position, before = "__row_file", "__row_in_file", "__rows_before"
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(position))
    earlier = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        placed.groupBy(file)
        .agg(F.count("*").alias("rows"))
        .select(file, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    )
    return placed.join(stored(files, "file-rows"), file).withColumn(name, F.col(before) + F.col(position)).drop(file, position, before)


def shard(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` to every row of a Parquet table.

    Slots of a shard run from 0 without gaps, and shard sizes differ by at most one. Contents
    play no part, so nulls, empty texts and repeated rows are dealt like any other row. The same
    files and seed give the same result again. An empty table stays empty.
    """
    number = "__number"
    place = permuted(F.col(number), max(1, docs.count()), seed)
    return (
        with_row_numbers(docs, number)
        .withColumn("__place", place)
        .withColumn("shard", F.pmod("__place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
        .drop(number, "__place")
    )
