"""User-supplied functions, for logic that built-in expressions cannot state.

Prefer a :class:`~pyspark.sql.Column` expression where one exists: it stays in the JVM and in
whole-stage code generation. These helpers run user Python on Arrow batches:

* :func:`scalar` and :func:`predicate`: one value to one value, vectorised.
* :func:`expand`: one row to any number of rows, by a table function.

Logic over the rows of a key in order, whole windows and mergeable aggregates are in
:mod:`sensorflow.operators.folds`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised scalar function usable in ``select`` and ``withColumn``."""
    return F.pandas_udf(fn, return_type)


def predicate(fn: Callable[[pd.Series], pd.Series]) -> Callable[..., Column]:
    """A vectorised boolean function usable in ``where``."""
    return F.pandas_udf(fn, "boolean")


def expand(df: DataFrame, fn: Callable[..., Iterable[tuple]], arguments: list[str], columns: str) -> DataFrame:
    """Join each row to the rows that ``fn`` gives for its ``arguments``; none drop the row.

    ``columns`` names the columns that ``fn`` adds, and their types.
    """

    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    table = F.udtf(Rows, returnType=columns, useArrow=True)
    return df.lateralJoin(table(*[F.col(a).outer() for a in arguments]))
