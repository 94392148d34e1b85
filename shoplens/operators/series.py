"""Shares of a total and changes between consecutive periods.

Both run over already-aggregated rows (one per group or period).  A share
without partition columns, or a change along a single series, is a window
over the whole input and runs in one task; that is cheap only because the
input is the small aggregate, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import CENTS, change_percent, percent


def share_of_total(df: DataFrame, value: str, out: str, within: Sequence[str] = ()) -> DataFrame:
    """``out`` = round(100 x value / sum of value over ``within``, 2); NULL when the sum is 0."""
    w = Window.partitionBy(*within)
    return df.withColumn(out, percent(F.col(value), F.sum(value).over(w), kind=CENTS))


def period_change(df: DataFrame, period: str, value: str, previous: str, change: str,
                  within: Sequence[str] = ()) -> DataFrame:
    """Previous row's value in ``period`` order and the percent change from it."""
    w = Window.partitionBy(*within).orderBy(period)
    return (df.withColumn(previous, F.lag(value).over(w))
            .withColumn(change, change_percent(F.col(value), F.col(previous))))
