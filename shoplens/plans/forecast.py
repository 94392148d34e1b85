"""Monthly net-sales forecast per category.

An additive seasonal level model, fitted with aggregations only: a
category's level is its average monthly net sales over the last twelve
months; its seasonal offset for a calendar month is that month's average over
all years minus the category's overall monthly average.  The forecast for a
future month is level + offset.  Additive offsets stay stable when flat
discounts push some months' net sales near or below zero.  Months without
sales count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import to_double
from shoplens.operators.sales import net_total, sales_groups
from shoplens.plans.sales import on_calendar_days
from shoplens.sources.tables import open_tables


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast on a constant key)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def monthly_category_series(t) -> DataFrame:
    """(category, month as first day, net_sales) for every category and every month of the span."""
    orders = on_calendar_days(t.orders, t).withColumn("month", F.trunc("date", "month"))
    sales = (sales_groups(orders, t.products, t.offers, keys=["month"], product_cols=["category"])
             .groupBy("category", "month").agg(net_total().alias("net_sales")))
    span = sales.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    categories = sales.select("category").distinct()
    grid = with_one_row(categories, span).select(
        "category", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    known = sales.select(F.col("category").alias("_category"), F.col("month").alias("_month"), "net_sales")
    # NULL is a category like any other.
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month"))
    return grid.join(known, same, "left").select(
        "category", "month", F.coalesce(to_double("net_sales"), F.lit(0.0)).alias("net_sales"))


def monthly_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Forecast net sales per category for the ``horizon`` months after the last month with sales."""
    t = open_tables(spark, data_dir)
    series = monthly_category_series(t)
    last = series.agg(F.max("month").alias("_last"))
    with_last = with_one_row(series, last)
    recent = F.months_between("_last", "month") < 12
    level = with_last.groupBy("category").agg(
        F.avg(F.when(recent, F.col("net_sales"))).alias("_level"),
        F.avg("net_sales").alias("_overall"))
    season = series.groupBy(F.col("category").alias("_category"), F.month("month").alias("_month_number")) \
        .agg(F.avg("net_sales").alias("_moy_avg"))
    future = with_one_row(level, last).select(
        "*", F.explode(F.sequence(F.add_months("_last", 1), F.add_months("_last", horizon),
                                  F.expr("INTERVAL 1 MONTH"))).alias("month"))
    fc = future.join(season, F.col("category").eqNullSafe(F.col("_category"))
                     & (F.month("month") == F.col("_month_number")), "left")
    offset = F.coalesce(F.col("_moy_avg") - F.col("_overall"), F.lit(0.0))
    return fc.select("category", F.date_format("month", "yyyy-MM").alias("month"),
                     F.round(F.col("_level") + offset, 2).alias("forecast_sales"),
                     F.round("_level", 2).alias("level"), F.round(offset, 2).alias("seasonal_offset"))
