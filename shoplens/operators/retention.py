"""Activity by month: retention, cohorts and new versus returning users.

Each user's active months are gathered into a set.  The set holds at most one
entry per month of the data's time span, however many rows the user has, so
it stays small; membership tests on it replace a self-join of the activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent


def active_months(rows: DataFrame, user: str = "user_id", day: str = "day") -> DataFrame:
    """One row per user: ``months`` (set of first-of-month dates) and ``first_month``; NULL is a user too."""
    m = F.trunc(F.col(day), "month")
    return (rows.filter(F.col(day).isNotNull())
            .groupBy(user)
            .agg(F.collect_set(m).alias("months"), F.min(m).alias("first_month")))


def monthly_retention(per_user: DataFrame, match: str = "month_number", user: str = "user_id") -> DataFrame:
    """Per month with activity: known active users, those also active in the next month, and the rate.

    ``match='month_number'`` counts activity in any month whose month number
    is one higher, in any year (December never matches);
    ``match='calendar'`` requires the immediately following calendar month.
    """
    exploded = per_user.select(user, F.explode("months").alias("month"), "months")
    if match == "calendar":
        retained = F.array_contains(F.col("months"), F.add_months(F.col("month"), 1))
    elif match == "month_number":
        retained = F.exists("months", lambda m: F.month(m) == F.month(F.col("month")) + 1)
    else:
        raise ValueError(f"unknown match {match!r}")
    counts = exploded.groupBy("month").agg(F.count(user).alias("this_month_users"),
                                           F.count_if(retained & F.col(user).isNotNull()).alias("next_month_users"))
    return counts.select(
        F.date_format("month", "yyyy-MM").alias("month_name"),
        "this_month_users", "next_month_users",
        percent("next_month_users", "this_month_users").cast("double").alias("retention_rate"))
