"""Per-key rolling aggregates in arrival order: one output row per input row.

These are the table forms of keyed streaming aggregates: a running sum, a running maximum, a
running arg-max that carries the whole hottest record, and a level built from increments.
All run on the skew-safe prefix scan of :mod:`sensorflow.operators.prefix`. Final per-key values
(the last row of a running aggregate) are plain grouped aggregates instead, which Spark combines
partially before shuffling. A key may be one column or several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.prefix import Running, bucket_by_width, bucket_width_for, running


def _bucket(df: DataFrame, order: str, bucket_width: int | None):
    return bucket_by_width(order, bucket_width or bucket_width_for(df, order))


def _names(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def running_sum(
    df: DataFrame, key: str | list[str] = "id", order: str = "seq", value: str = "temperature",
    name: str = "total", bucket_width: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of non-null ``value`` of the key's rows up to this one.

    Null until the key's first non-null value; NaN from the first NaN on.
    """
    return running(
        df, _names(key), [order], _bucket(df, order, bucket_width),
        [Running(name, "sum", F.col(value))],
    )


def running_max(
    df: DataFrame, key: str | list[str] = "id", order: str = "seq", value: str = "temperature",
    name: str = "running_max", bucket_width: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` so far (NaN above every number)."""
    return running(
        df, _names(key), [order], _bucket(df, order, bucket_width),
        [Running(name, "max", F.col(value))],
    )


def _hottest(value: str, order: str, carried: list[str]):
    """Struct ordered by value, then earliest order; null for rows without a value."""
    return F.when(
        F.col(value).isNotNull(),
        F.struct(
            F.col(value).alias("v"),
            (-F.col(order)).alias("neg_order"),
            *[F.col(c).alias(f"c_{c}") for c in carried],
        ),
    )


def running_hottest(
    df: DataFrame, key: str | list[str] = "id", order: str = "seq", value: str = "temperature",
    carried: tuple[str, ...] = ("ts",), bucket_width: int | None = None,
) -> DataFrame:
    """Add the whole hottest row so far of each key: ``max_<order>``, ``max_<carried>...`` and
    ``max_<value>``. Ties keep the earliest row; rows without a value are never the maximum.
    """
    with_best = running(
        df, _names(key), [order], _bucket(df, order, bucket_width),
        [Running("__best", "max", _hottest(value, order, list(carried)))],
    )
    return with_best.select(
        *df.columns,
        (-F.col("__best.neg_order")).alias(f"max_{order}"),
        *[F.col(f"__best.c_{c}").alias(f"max_{c}") for c in carried],
        F.col("__best.v").alias(f"max_{value}"),
    )


def hottest_per_key(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
    carried: tuple[str, ...] = ("ts",),
) -> DataFrame:
    """The hottest row of each key over all its rows: ``(key, order, *carried, value)``."""
    best = (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max(_hottest(value, order, list(carried))).alias("__best"))
    )
    return best.select(
        key,
        (-F.col("__best.neg_order")).alias(order),
        *[F.col(f"__best.c_{c}").alias(c) for c in carried],
        F.col("__best.v").alias(value),
    )


def latest_per_key(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
    name: str = "temp",
) -> DataFrame:
    """``(key, name)``: the non-null value of each key's last row in ``order``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order)).alias(name))
    )


def levels(
    increments: DataFrame, baselines: DataFrame, key: str = "id", order: str = "seq",
    delta: str = "delta", base: str = "base", bucket_width: int | None = None,
) -> DataFrame:
    """Each increment with ``level``: the key's base plus all its non-null deltas so far.

    Null when the key has no baseline or a null base.
    """
    summed = running_sum(increments, key, order, delta, "__sum", bucket_width)
    with_base = summed.join(baselines.select(key, base), key, "left")
    return with_base.select(
        *increments.columns,
        (F.col(base) + F.coalesce(F.col("__sum"), F.lit(0.0))).alias("level"),
    )


def current_levels(
    increments: DataFrame, baselines: DataFrame, key: str = "id", order: str = "seq",
    delta: str = "delta", base: str = "base", time: str = "ts_ms",
) -> DataFrame:
    """``(key, last_<time>, level)``: each key's level after all its increments."""
    final = increments.groupBy(key).agg(
        F.max_by(F.col(time), F.col(order)).alias(f"last_{time}"),
        F.sum(delta).alias("__sum"),
    )
    return final.join(baselines.select(key, base), key, "left").select(
        key,
        f"last_{time}",
        (F.col(base) + F.coalesce(F.col("__sum"), F.lit(0.0))).alias("level"),
    )


def levels_at(
    readings: DataFrame, increments: DataFrame, baselines: DataFrame, key: str = "id", ts: str = "ts",
    delta: str = "delta", base: str = "base", time: str = "ts_ms", bucket_width: int | None = None,
) -> DataFrame:
    """Each reading with a time, and ``level``: the key's base plus its non-null deltas up to then.

    ``ts`` counts seconds and ``time`` milliseconds. Both tables are merged in order of time and one
    running sum goes over them, so no reading is compared with its key's increments one by one.
    """
    # An increment counts from the first whole second at or after it.
    second = F.expr(f"`{time}` div 1000 + if(`{time}` % 1000 > 0, 1, 0)")
    changes = increments.where(F.col(delta).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("owner"), second.alias("at"), F.col(delta).alias("change")
    )
    asked = readings.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("owner"), F.col(ts).alias("at"), F.struct(*readings.columns).alias("reading")
    )
    both = changes.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("reading").isNotNull())
    width = bucket_width or bucket_width_for(both, "at")
    total = Running("sum", "sum", F.col("change"))
    summed = running(both, ["owner"], ["at", "asks"], bucket_by_width("at", width), [total])
    bases = baselines.select(F.col(key).alias("owner"), F.col(base).alias("start"))
    return summed.where("asks").join(bases, "owner", "left").select(
        "reading.*", (F.col("start") + F.coalesce("sum", F.lit(0.0))).alias("level")
    )
