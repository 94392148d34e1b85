"""How often each of a list of values occurs, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent, to_double


def value_rates(rows: DataFrame, column: str, values: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """(groups, value, value_rows, percentage) for every group of ``rows`` and each of ``values``.

    ``value_rows`` counts rows whose ``column`` is exactly the value, zero
    included; ``percentage`` is their share of all rows of the group, rounded
    half away from zero to two places.
    """
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(F.col(column) == F.lit(v)).alias(f"_{k}") for k, v in enumerate(values)])
    listed = F.array(*[F.struct(F.lit(v).alias("value"), F.col(f"_{k}").alias("value_rows")) for k, v in enumerate(values)])
    return counts.select(*groups, "_rows", F.inline(listed)).select(
        *groups, "value", "value_rows", to_double(percent("value_rows", "_rows")).alias("percentage"))
