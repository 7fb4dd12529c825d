"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as Python values, so null and NaN stay distinct. Doubles match within a
relative tolerance, timestamps are compared as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "sensor_readings",
    "sensor_lines",
    "word_lines",
    "sensor_messages",
    "sensor_increments",
    "sensor_baselines",
    "sensor_temp",
    "documents",
]


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def _value(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, (list, tuple)):
        return tuple(_value(v) for v in x)
    if hasattr(x, "__float__") and not isinstance(x, (int, float, bool)):
        return float(x)
    return x


def _sort_key(row: tuple):
    return tuple((v is None, "" if v is None else (repr(v) if isinstance(v, float) else v))
                 for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, folder: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame holds exactly the rows of the SQL result; returns the count."""
    columns = spark_df.columns
    left = [tuple(_value(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_value(v) for v in r) for r in duckdb_rows(folder, sql, columns)]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    pos = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def order(row):
        return _sort_key(tuple(row[i] for i in pos)) + _sort_key(row)

    left.sort(key=order)
    right.sort(key=order)
    bad = [(a, b) for a, b in zip(left, right)
           if not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ; first: spark {bad[0][0]} vs sql {bad[0][1]}"
    return len(left)
