"""Mix document sources to target weights by hash thresholds.

Every document has a fixed pseudo-random rank within its source, taken from hashes. A source
that must give a part of its words gives the documents below a threshold of that rank, so no
documents are sorted, every rerun takes the same ones, and a larger budget takes a superset.

The threshold comes from histograms: words are summed by source and rank bucket, the bucket in
which the budget runs out is found, and only that bucket is divided into finer buckets, until one
rank remains. A source with a third of all documents costs one partial sum per task and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.sharding import with_row_numbers
from sensorflow.llm.stored import stored

#: Ranks have ``_LEVELS * _BITS`` bits; each level divides a bucket into ``2 ** _BITS``.
_LEVELS, _BITS = 5, 12
#: Bits of the rank that come from the row's position. They separate repeated rows only.
_POSITION_BITS = 24


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources in code point order, null last, take the weights in turn, repeating them. They
    share ``total_share`` times all sizes by weight; a source stops at ``max_repeats`` times its
    own size and the others share the rest by weight.

    Sources reach their limit in the order of limit over weight. With those before a source at
    their limit, the others get the same amount per unit of weight; the largest of these amounts
    is the one at which everything fits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    ).withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    at_limit = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(float(total_share)) * F.sum("source_size").over(everything)
    return (
        limited.withColumn("per_weight", (budget - at_limit) / open_weight)
        .withColumn("per_weight", F.max("per_weight").over(everything))
        .select("source", "source_size", F.least("limit", F.col("per_weight") * F.col("weight")).alias("target"))
    )


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the rank below which documents hold about ``budget`` words."""
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    for level in range(_LEVELS):
        state = stored(state, "mix-thresholds")
        shift = (_LEVELS - 1 - level) * _BITS
        bucket = F.shiftrightunsigned("rank", shift)
        inside = rows.alias("r").join(
            state.alias("s"),
            F.col("r.source").eqNullSafe(F.col("s.source"))
            & (F.shiftrightunsigned("r.rank", shift + _BITS) == F.col("s.prefix")),
        )
        state = (
            inside.groupBy("r.source", "s.left", bucket.alias("bucket"))
            .agg(F.sum("r.size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .where("before <= left and left < before + words")
            .select("source", F.col("bucket").alias("prefix"), F.expr("left - before").alias("left"), "words")
        )
    # The document at the threshold goes to the nearer side.
    return state.select("source", F.expr("if(2 * left >= words, prefix + 1, prefix)").alias("threshold"))


def _ranked(docs: DataFrame, id_cols: Sequence[str], text_col: str, source_col: str, seed: int) -> DataFrame:
    """Add ``__source`` and ``__rank`` to every row. Rows of a scan get the same ranks again."""
    content = F.xxhash64(F.lit(seed), *id_cols, text_col)
    position = F.xxhash64(F.lit(seed), "__position")
    rank = F.shiftleft(
        F.shiftrightunsigned(content, 64 - _LEVELS * _BITS + _POSITION_BITS), _POSITION_BITS
    ).bitwiseOR(F.shiftrightunsigned(position, 64 - _POSITION_BITS))
    return (
        with_row_numbers(docs, "__position")
        .withColumn("__source", F.col(source_col))
        .withColumn("__rank", rank)
        .drop("__position")
    )


def _plan(rows: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Per source its size and target, how often all its documents are taken, and the rank below
    which they are taken once more."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")
    )
    # With less than half a word to give, no document is taken once more, not even an empty one.
    threshold = F.when(F.col("budget") >= 0.5, F.col("threshold"))
    plan = (
        budgets.alias("b")
        .join(_thresholds(rows, budgets).alias("t"), F.expr("b.source <=> t.source"), "left")
        .select("b.source", "source_size", "target", "whole", F.coalesce(threshold, F.lit(0)).alias("threshold"))
    )
    return stored(plan, "mix-plan")


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_repeats: float,
    id_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    Returns the rows of ``docs`` with ``size`` (words), ``source_size``, ``target`` (words wanted
    of the source) and ``copies``. Only small tables are joined with them. ``docs`` must be read
    from Parquet files, which number their rows alike whenever they are read.

    A target above its source's size takes every document once or more and repeats a part of
    them. Null is a source of its own. Null texts and texts without words have size 0 and weigh
    nothing; a source of only such texts has target 0. Equal rows are told apart, so a budget can
    end among them. An empty table gives an empty result. Input columns named like a result are
    replaced.
    """
    results = ("size", "source_size", "target", "copies")
    ranked = _ranked(docs.drop(*results), id_cols, text_col, source_col, seed).withColumn("size", word_count(text_col))
    rows = stored(ranked.select(F.col("__source").alias("source"), "size", F.col("__rank").alias("rank")), "mix-sizes")
    plan = _plan(rows, weights, total_share, max_repeats).withColumnRenamed("source", "__name")
    once_more = (F.col("__rank") < F.col("threshold")).cast("long")
    return (
        ranked.join(plan, F.col("__source").eqNullSafe(F.col("__name")))
        .withColumn("copies", F.col("whole") + once_more)
        .drop("__source", "__rank", "__name", "whole", "threshold")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the limits of ``mix``."""
    mixed = mix(docs, weights, total_share, max_repeats).where("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
