"""Route readings by labels, pick routes, merge differently shaped streams and union them.

Routes are an ``array<string>`` column, so a row may carry several labels. The temperature
router labels a reading ``high`` above a threshold and ``low`` otherwise; NaN is low (Spark
orders NaN above every number, so ``> threshold`` alone would call it high). Readings without a
temperature cannot be labelled and are set aside by :func:`split_null_temperature`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
ALL = "all"
WARNING = "high temp warning"
NORMAL = "normal"


def is_high(temperature: Column, threshold: float = 30.0) -> Column:
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def with_routes(
    readings: DataFrame, threshold: float = 30.0, value: str = "temperature"
) -> DataFrame:
    """Readings with a temperature, each with ``routes``: ``['high']`` or ``['low']``."""
    t = F.col(value)
    label = F.when(is_high(t, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    return readings.where(t.isNotNull()).withColumn("routes", F.array(label))


def label_rows(rows: DataFrame, selector: Column) -> DataFrame:
    """Each row once per label that ``selector`` gives it, with that ``label``.

    ``selector`` is an ``array<string>`` expression; null labels and repeated ones are ignored,
    and a row without labels is left out.
    """
    labels = F.array_distinct(F.array_compact(selector))
    return rows.select("*", F.explode(labels).alias("label"))


def select_routes(routed: DataFrame, wanted: list[str] | tuple[str, ...] = (HIGH,)) -> DataFrame:
    """Rows whose routes share at least one label with ``wanted``."""
    return routed.where(F.arrays_overlap("routes", F.array(*[F.lit(w) for w in wanted])))


def union_all(*frames: DataFrame) -> DataFrame:
    """N-way union by column name that keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def co_map(
    left: DataFrame, right: DataFrame, left_map, right_map
) -> DataFrame:
    """Merge two frames of different shapes: map each with its own function, then union.

    Columns missing on one side are null there.
    """
    return left_map(left).unionByName(right_map(right), allowMissingColumns=True)


def warnings(
    readings: DataFrame, threshold: float = 30.0, value: str = "temperature",
    columns: tuple[str, ...] = ("seq", "id"),
) -> DataFrame:
    """One notice per reading with a temperature: a warning with the temperature when high,
    otherwise ``normal`` without it: ``(*columns, temperature, status)``.

    Equal to merging the high route mapped to ``(id, temperature, warning)`` with the low route
    mapped to ``(id, normal)``, computed in one projection instead of two scans and a union.
    """
    t = F.col(value)
    high = is_high(t, threshold)
    return readings.where(t.isNotNull()).select(
        *columns,
        F.when(high, t).otherwise(F.lit(None).cast("double")).alias(value),
        F.when(high, F.lit(WARNING)).otherwise(F.lit(NORMAL)).alias("status"),
    )


def labelled_outputs(
    readings: DataFrame, threshold: float = 30.0, value: str = "temperature"
) -> DataFrame:
    """Each reading with a temperature twice: labelled with its route and with ``all``."""
    t = F.col(value)
    route = F.when(is_high(t, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    return readings.where(t.isNotNull()).withColumn(
        "label", F.explode(F.array(route, F.lit(ALL)))
    )


def split_null_temperature(readings: DataFrame, value: str = "temperature"):
    """``(with_temperature, without_temperature)`` as two filtered views of one input."""
    t = F.col(value)
    return readings.where(t.isNotNull()), readings.where(t.isNull())


def routed_outputs(
    readings: DataFrame, threshold: float = 30.0, value: str = "temperature"
) -> DataFrame:
    """All outputs of the routing job from one pass, tagged by ``output``.

    A reading with a temperature goes to its route (``high`` or ``low``), twice to ``union``
    (once from its route, once from all readings) and once to ``warning``; a reading without a
    temperature goes to ``quarantine`` only. Columns: seq, id, ts, temperature, status, output.
    Writing this frame partitioned by ``output`` delivers every output from one scan.
    """
    t = F.col(value)
    high = is_high(t, threshold)
    route = F.when(high, F.lit(HIGH)).otherwise(F.lit(LOW))

    def row(output: Column, temperature: Column, status: Column) -> Column:
        return F.struct(
            output.alias("output"),
            temperature.cast("double").alias("__t"),
            status.cast("string").alias("status"),
        )

    plain = F.lit(None).cast("string")
    outputs = F.when(
        t.isNull(), F.array(row(F.lit("quarantine"), t, F.lit("null_temperature")))
    ).otherwise(
        F.array(
            row(route, t, plain),
            row(F.lit("union"), t, plain),
            row(F.lit("union"), t, plain),
            row(
                F.lit("warning"),
                F.when(high, t),
                F.when(high, F.lit(WARNING)).otherwise(F.lit(NORMAL)),
            ),
        )
    )
    return readings.select("seq", "id", "ts", F.inline(outputs)).select(
        "seq", "id", "ts", F.col("__t").alias(value), "status", "output"
    )
