"""Jobs whose logic is a caller's own function: steady alarms, jumps within windows, sensor stress."""

from __future__ import annotations

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.folds import Rule, merge_in_order
from sensorflow.operators.routing import NORMAL, WARNING
from sensorflow.plans.analysis import FIRST_SECOND, HIGH_TEMP_EPISODES_SQL, LAST_SECOND
from sensorflow.session import fresh_dir, prepare
from sensorflow.sources.tables import read_table, read_table_stream
from sensorflow.streaming.carried import run_fold_stream
from sensorflow.streaming.store import BatchStore, run_batches
from sensorflow.streaming.watermarked import window_function_handler, window_results

ALARM_COLUMNS = "seq long, id string, arrival_time timestamp, temperature double, status string"
JUMP_COLUMNS = "id string, window_end_ms long, jump double, seq long"
_RUN = "start: long, end: long, readings: long"
STRESS_COLUMNS = (
    f"whole boolean, first struct<{_RUN}>, inner struct<{_RUN}>, last struct<{_RUN}>, "
    "low double, high double, rise double, finite long"
)

# DuckDB folds isnan() and isfinite() from Parquet statistics, so special values go by their text.
WINDOW_TEMPERATURE_JUMPS_SQL = """
WITH r AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM sensor_readings WHERE ts IS NOT NULL),
w AS (
  SELECT *, ts - (ts % 15 + 15) % 15 + 15 AS wend FROM r
  WHERE temperature IS NOT NULL AND CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
j AS (
  SELECT id, wend, seq, ts, round(abs(temperature - lag(temperature) OVER
         (PARTITION BY id, wend ORDER BY ts, seq)), 6) AS jump
  FROM w WHERE seen IS NULL OR seen - 60 < wend)
SELECT id, wend * 1000 AS window_end_ms, jump, seq FROM j WHERE jump IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, wend ORDER BY jump DESC, ts, seq) = 1
"""

SENSOR_STRESS_SQL = f"""
WITH valued AS (
  SELECT * FROM sensor_readings
  WHERE temperature IS NOT NULL AND ts BETWEEN {FIRST_SECOND} AND {LAST_SECOND}),
episodes AS ({HIGH_TEMP_EPISODES_SQL.replace("FROM sensor_readings", "FROM valued")}),
longest AS (
  SELECT * FROM episodes QUALIFY row_number() OVER
    (PARTITION BY id ORDER BY end_ts - start_ts DESC, start_ts, first_seq) = 1),
rises AS (
  SELECT id, temperature - min(temperature) OVER (PARTITION BY id ORDER BY ts, seq) AS rise
  FROM valued WHERE CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
largest AS (SELECT id, max(rise) AS rise FROM rises GROUP BY id HAVING count(*) > 1)
SELECT id, start_ts AS high_start_ts, end_ts AS high_end_ts,
       coalesce(readings, 0) AS high_readings, rise AS largest_rise
FROM (SELECT DISTINCT id FROM valued) LEFT JOIN longest USING (id) LEFT JOIN largest USING (id)
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(prepare(spark), folder, "sensor_readings")


def steady_alarm(on: float = 30.0, off: float = 28.0, hold: timedelta = timedelta(seconds=60)) -> Rule:
    """An alarm that begins above ``on`` and ends below ``off``, ``hold`` after it began at the earliest."""

    def rule(state: dict | None, reading: dict) -> tuple[dict | None, list[dict]]:
        if state is None:
            if reading["temperature"] > on:
                return {"since": reading["arrival_time"]}, [reading | {"status": WARNING}]
        elif reading["temperature"] < off and reading["arrival_time"] - state["since"] >= hold:
            return None, [reading | {"status": NORMAL}]
        return state, []

    return rule


def run_alarms(
    readings: DataFrame, work_dir: str, rule: Rule | None = None, output: str = ALARM_COLUMNS,
    state: str = "since timestamp", processing_time: str | None = None,
) -> BatchStore:
    """Stream readings through ``rule``, by default :func:`steady_alarm`, sensor by sensor.

    ``rule`` takes a sensor's state and its next reading to a new state and rows of ``output``.
    Readings without a temperature are skipped. The job stops when the available input is
    processed, or keeps running on a ``processing_time`` trigger.
    """
    valued = readings.where("temperature is not null")
    return run_fold_stream(valued, work_dir, ["id"], ["seq"], rule or steady_alarm(), output, state, processing_time)


def steady_temperature_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Where alarms of the readings table begin and end, without flickering around one limit."""
    return run_alarms(_readings(spark, folder), fresh_dir(spark, "steady_temperature_alarms")).read_output()


def largest_jump(window: list[dict]) -> list[dict]:
    """The largest jump between successive finite temperatures of one sensor's window, if any."""
    finite = [r for r in window if r["temperature"] is not None and math.isfinite(r["temperature"])]
    jumps = [(round(abs(b["temperature"] - a["temperature"]), 6), b["seq"]) for a, b in itertools.pairwise(finite)]
    if not jumps:
        return []
    jump, seq = max(jumps, key=lambda j: j[0])
    return [{"id": window[0]["id"], "window_end_ms": window[0]["window_end"] * 1000, "jump": jump, "seq": seq}]


def run_window_jumps(
    readings: DataFrame, work_dir: str, size_s: int = 15, delay_s: int = 60, processing_time: str | None = None
) -> BatchStore:
    """Stream readings; each sensor's window goes to :func:`largest_jump` once it has closed."""
    handler = window_function_handler(largest_jump, JUMP_COLUMNS, size_s, delay_s)
    return run_batches(readings, work_dir, handler, processing_time)


def window_temperature_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """The largest temperature jump within each sensor's 15-second window."""
    store = run_window_jumps(_readings(spark, folder), fresh_dir(spark, "window_temperature_jumps"))
    return window_results(store, largest_jump, JUMP_COLUMNS)


def _longest(*runs: dict | None) -> dict | None:
    """The run that lasts longest, the first of equally long ones."""
    return max((r for r in runs if r), key=lambda r: r["end"] - r["start"], default=None)


def _joined(earlier: dict | None, later: dict | None) -> dict | None:
    if earlier and later:
        return {"start": earlier["start"], "end": later["end"], "readings": earlier["readings"] + later["readings"]}
    return earlier or later


def stress_of(rows: pd.DataFrame, limit: float = 30.0) -> dict:
    """High periods and temperature changes of successive readings.

    ``first`` and ``last`` are the high periods at both ends, which the readings before and after
    may continue; ``inner`` is the longest one between them.
    """
    ts, temperature = rows["ts"].to_numpy(), rows["temperature"].to_numpy()
    edges = np.flatnonzero(np.diff(np.r_[False, temperature > limit, False]))
    runs = [{"start": int(ts[a]), "end": int(ts[b - 1]), "readings": int(b - a)} for a, b in edges.reshape(-1, 2)]
    first = runs.pop(0) if len(edges) and edges[0] == 0 else None
    whole = first is not None and edges[1] == len(rows)
    last = first if whole else runs.pop() if runs and edges[-1] == len(rows) else None
    finite = temperature[np.isfinite(temperature)]
    low, high, rise = None, None, None
    if len(finite):
        low, high, rise = finite.min(), finite.max(), (finite - np.minimum.accumulate(finite)).max()
    return {"whole": whole, "first": first, "inner": _longest(*runs), "last": last, "low": low, "high": high, "rise": rise, "finite": len(finite)}


def merged_stress(a: dict, b: dict) -> dict:
    """What :func:`stress_of` gives for the readings of ``a`` followed by those of ``b``."""
    between = _joined(a["last"], b["first"])
    inner = [] if a["whole"] or b["whole"] else [between]
    merged = {
        "whole": a["whole"] and b["whole"],
        "first": between if a["whole"] else a["first"],
        "inner": _longest(a["inner"], *inner, b["inner"]),
        "last": between if b["whole"] else b["last"],
        "finite": a["finite"] + b["finite"],
    }
    if not a["finite"] or not b["finite"]:
        return merged | {k: (a if a["finite"] else b)[k] for k in ("low", "high", "rise")}
    rise = max(a["rise"], b["rise"], b["high"] - a["low"])
    return merged | {"low": min(a["low"], b["low"]), "high": max(a["high"], b["high"]), "rise": rise}


def sensor_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's longest unbroken high period and largest rise in temperature.

    Successive stretches of a sensor's readings are summed up by themselves and merged in order.
    """
    readings = read_table(prepare(spark), folder, "sensor_readings").where("temperature is not null")
    dated = readings.where(F.col("ts").between(FIRST_SECOND, LAST_SECOND)).select("id", "ts", "seq", "temperature")
    stress = merge_in_order(dated, ["id"], ["ts", "seq"], stress_of, merged_stress, STRESS_COLUMNS)
    longest = F.expr("""
        reduce(array(first, inner, last), cast(null as struct<start: long, end: long, readings: long>),
               (best, r) -> if(best is null or r.end - r.start > best.end - best.start, r, best))""")
    return stress.withColumn("high_period", longest).select(
        "id", F.col("high_period.start").alias("high_start_ts"), F.col("high_period.end").alias("high_end_ts"),
        F.coalesce("high_period.readings", F.lit(0)).cast("long").alias("high_readings"),
        F.when(F.col("finite") > 1, F.col("rise")).alias("largest_rise"),
    )
