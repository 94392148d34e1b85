"""Top-n per group and best/worst per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    method: str = "row_number", rank_col: str = "_rank") -> DataFrame:
    """Rows ranked at most ``n`` in their group.

    ``method`` is ``row_number`` (exactly n rows, ties broken by ``order``)
    or ``rank`` (ties share a rank, so more than n rows may come back).  The
    rank filter is planned as a window group limit, which keeps only the
    first n rows per group on the map side before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    fn = F.row_number() if method == "row_number" else F.rank()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= n)


def group_extremes(df: DataFrame, groups: Sequence[str], label: str, value: str,
                   most: str, least: str) -> DataFrame:
    """Label of the largest and of the smallest value per group.

    A NULL value counts as the smallest.  Ties go to the label first in
    ascending binary order, NULL labels first.  Both picks are ``min_by``
    aggregates over an ordering key, so they combine map-side.
    """
    v, lab = F.col(value), F.col(label)
    label_key = [lab.isNotNull(), lab]
    most_key = F.struct(v.isNull(), -v, *label_key)
    least_key = F.struct(v.isNotNull(), v, *label_key)
    return df.groupBy(*groups).agg(F.min_by(lab, most_key).alias(most),
                                   F.min_by(lab, least_key).alias(least))
