"""Days on which a category's daily net sales moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.pricing import STANDARD_PRICING
from shoplens.operators.levels import level_starts
from shoplens.operators.sales import sales_groups
from shoplens.plans.sales import calendar_dates
from shoplens.sources.tables import open_tables


def sales_levels(daily: DataFrame, days: DataFrame, shortest: int = 28) -> DataFrame:
    """(category, level_start, level_end, mean_daily_sales): the levels of each category's daily sales.

    ``daily`` has category, date and sales, at most once per category and date;
    ``days`` lists the dates that count.  All series run from the first to the last
    of them with a row of any category, with 0 on days without one.  One task
    holds one category's series: a number per day of the calendar, whatever the sales.
    """
    numbered = days.select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    everywhere = Window.partitionBy()
    series = (daily.join(numbered, "date")
              .select("category", "day", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"),
                      F.min("day").over(everywhere).alias("first"), F.max("day").over(everywhere).alias("last")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows["first"].iloc[0], rows["last"].iloc[0]
        values = np.zeros(last - first + 1)
        values[rows["day"] - first] = rows["sales"]
        starts = level_starts(values, shortest)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame({"category": rows["category"].iloc[0], "start": [first + a for a in starts], "end": [first + b - 1 for b in ends],
                             "mean_daily_sales": [values[a:b].mean() for a, b in zip(starts, ends)]})

    levels = series.groupBy("category").applyInPandas(cut, "category string, start int, end int, mean_daily_sales double")
    return (levels.join(numbered.toDF("level_start", "start"), "start").join(numbered.toDF("level_end", "end"), "end")
            .select("category", "level_start", "level_end", "mean_daily_sales"))


def sales_levels_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The levels of each category's daily net sales, of four weeks or more; a new one starts where sales moved for good."""
    t = open_tables(spark, data_dir)
    daily = (sales_groups(t.orders, t.products, t.offers, keys=["date"], product_cols=["category"])
             .groupBy("category", "date").agg(STANDARD_PRICING.unscale(F.sum("net_scaled")).alias("sales")))
    return sales_levels(daily, calendar_dates(t))
