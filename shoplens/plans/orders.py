"""Order cadence, status rates, cancellations and retention.

These jobs count order rows (not distinct orders), so repeated rows count
each time unless a job says otherwise.  Status values match exactly:
``Cancelled`` or ``placed `` are other statuses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ages import AS_OF_DATE, age_band, age_years
from shoplens.functions.dates import month_text
from shoplens.functions.numbers import percent, to_double
from shoplens.operators.gaps import daily_counts_with_previous_day, row_gaps
from shoplens.operators.retention import active_months, monthly_retention as retention_table
from shoplens.operators.sales import placed_rows
from shoplens.operators.series import period_change
from shoplens.plans.sales import calendar_dates, on_calendar_days
from shoplens.sources.tables import ShopTables, open_tables

PLACED = "placed"
CANCELLED = "cancelled"

# Gap buckets in days, inclusive, as (label, low, high); None is open-ended.
GAP_BUCKETS = (
    ("0-7 days", 0, 7),
    ("8-30 days", 8, 30),
    ("31-60 days", 31, 60),
    ("61-90 days", 61, 90),
    ("91-120 days", 91, 120),
    ("more than 120 days", 121, None),
)


def _gap_bucket(gap):
    expr = None
    for label, low, high in GAP_BUCKETS:
        cond = gap >= low if high is None else gap.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _placed_user_days(t: ShopTables) -> DataFrame:
    """Placed rows of known users with a valid day: (user_id, day)."""
    return (placed_rows(t.orders)
            .filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
            .select("user_id", F.col("date").alias("day")))


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per bucket of days between consecutive placed order rows.

    Rows on one day (repeated rows included) give gaps of 0.  Rows come back
    in ascending binary order of the bucket label.
    """
    t = open_tables(spark, data_dir)
    daily = daily_counts_with_previous_day(_placed_user_days(t))
    gap_bucket = F.when(F.col("prev_day").isNotNull(),
                        _gap_bucket(F.datediff(F.col("day"), F.col("prev_day"))))
    same_day = F.when(F.col("n") > 1, F.lit(GAP_BUCKETS[0][0]))
    buckets = (daily.select("user_id", F.explode(F.array_compact(F.array(gap_bucket, same_day)))
                            .alias("datediff_between_orders"))
               .distinct())
    return (buckets.groupBy("datediff_between_orders")
            .agg(F.count(F.lit(1)).alias("user_count"))
            .orderBy("datediff_between_orders"))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placed row of a known user with a valid day, its previous row's day and the gap."""
    return row_gaps(_placed_user_days(open_tables(spark, data_dir)))


def _daily_status_counts(orders: DataFrame) -> DataFrame:
    st = F.col("status")
    return (orders.filter(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("_rows"),
                                 F.count_if(st == F.lit(PLACED)).alias("_placed"),
                                 F.count_if(st == F.lit(CANCELLED)).alias("_cancelled")))


def _calendar_month_rates(t: ShopTables) -> DataFrame:
    """Per calendar month: rows n (orderless days count one each), placed and cancelled rows.

    Order rows are counted per day first, so the calendar join sees one row
    per day.
    """
    days = calendar_dates(t).join(_daily_status_counts(t.orders), "date", "left")
    return (days.groupBy(month_text("date").alias("month"))
            .agg(F.sum(F.coalesce(F.col("_rows"), F.lit(1))).alias("_n"),
                 F.sum(F.coalesce(F.col("_placed"), F.lit(0))).alias("_placed"),
                 F.sum(F.coalesce(F.col("_cancelled"), F.lit(0))).alias("_cancelled")))


def monthly_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, percent of rows placed and cancelled; orderless days count as rows."""
    m = _calendar_month_rates(open_tables(spark, data_dir))
    return m.select("month", to_double(percent("_placed", "_n")).alias("completed_orders"),
                    to_double(percent("_cancelled", "_n")).alias("cancelled_orders")).orderBy("month")


def monthly_status_rates_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month with orders on calendar days, percent of rows placed and cancelled."""
    t = open_tables(spark, data_dir)
    daily = _daily_status_counts(on_calendar_days(t.orders, t))
    m = daily.groupBy(month_text("date").alias("month")).agg(
        F.sum("_rows").alias("_n"), F.sum("_placed").alias("_placed"), F.sum("_cancelled").alias("_cancelled"))
    return m.select("month", to_double(percent("_placed", "_n")).alias("completed_orders"),
                    to_double(percent("_cancelled", "_n")).alias("cancelled_orders")).orderBy("month")


def monthly_category_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of order rows cancelled per calendar month and product category."""
    t = open_tables(spark, data_dir)
    per_product = (on_calendar_days(t.orders, t)
                   .groupBy(month_text("date").alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("_cancelled")))
    products = t.products.select(F.col("id").alias("product_id"), "category")
    m = (per_product.join(products, "product_id")
         .groupBy("month", "category").agg(F.sum("_rows").alias("_n"), F.sum("_cancelled").alias("_c")))
    return m.select("month", "category", to_double(percent("_c", "_n")).alias("cancelled_orders")) \
        .orderBy("month")


def monthly_cancellation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancellation percent, the previous month's and the relative change of the rounded values."""
    m = _calendar_month_rates(open_tables(spark, data_dir))
    rates = m.select("month", percent("_cancelled", "_n").alias("this_month"))
    changed = period_change(rates, "month", "this_month", "prev_month", "month_over_month_change")
    return changed.select("month", *[to_double(c).alias(c) for c in
                                     ("this_month", "prev_month", "month_over_month_change")])


def _calendar_buyers(t: ShopTables) -> DataFrame:
    rows = on_calendar_days(placed_rows(t.orders), t)
    return active_months(rows.select("user_id", F.col("date").alias("day")))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, buyers and how many also bought in the next month number, any year."""
    return retention_table(_calendar_buyers(open_tables(spark, data_dir)), match="month_number")


def monthly_retention_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, buyers and how many bought again in the following calendar month."""
    return retention_table(_calendar_buyers(open_tables(spark, data_dir)), match="calendar")


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by month of first placed order and how many are active each later month."""
    per_user = active_months(_placed_user_days(open_tables(spark, data_dir)))
    exploded = per_user.select("first_month", F.explode("months").alias("month"))
    since = F.months_between("month", "first_month").cast("int")
    counts = exploded.groupBy("first_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "first_month", F.col("active_users").alias("cohort_size"))
    return counts.join(sizes, "first_month").select(
        F.date_format("first_month", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size",
        "active_users", to_double(percent("active_users", "cohort_size")).alias("retention_rate"))


def new_vs_returning_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, buyers split into first-time and returning buyers."""
    per_user = active_months(_placed_user_days(open_tables(spark, data_dir)))
    exploded = per_user.select("first_month", F.explode("months").alias("month"))
    counts = exploded.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_buyers"))
    return counts.select(F.date_format("month", "yyyy-MM").alias("month"), "buyers", "new_buyers",
                         (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
                         to_double(percent("new_buyers", "buyers")).alias("new_share"))


def cancellation_rate_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer name (NULL for no or unknown offer), rows, cancelled rows and the percent."""
    t = open_tables(spark, data_dir)
    per_offer = t.orders.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("_cancelled"))
    offers = t.offers.select(F.col("id").alias("offer_id"), "offer_name")
    m = (per_offer.join(offers, "offer_id", "left")
         .groupBy("offer_name").agg(F.sum("_rows").alias("order_rows"),
                                    F.sum("_cancelled").alias("cancelled_rows")))
    return m.select("offer_name", F.col("order_rows").cast("bigint"), F.col("cancelled_rows").cast("bigint"),
                    to_double(percent("cancelled_rows", "order_rows")).alias("cancel_rate"))


def cancellation_by_category_and_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category and offer name, rows, cancelled rows and the percent cancelled.

    Shows where cancellations concentrate: a category whose rows under one
    offer are cancelled far more often than under the others.  Rows need a
    catalog product for their category; rows with no or an unknown offer form
    the NULL offer.  Rows are first counted per (product, offer) pair, so the
    joins to the two dimensions see one row per pair, not one per order row.
    """
    t = open_tables(spark, data_dir)
    per_pair = t.orders.groupBy("product_id", "offer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("_cancelled"))
    products = t.products.select(F.col("id").alias("product_id"), "category")
    offers = t.offers.select(F.col("id").alias("offer_id"), "offer_name")
    m = (per_pair.join(products, "product_id")
         .join(offers, "offer_id", "left")
         .groupBy("category", "offer_name").agg(F.sum("_rows").alias("order_rows"),
                                                F.sum("_cancelled").alias("cancelled_rows")))
    return m.select("category", "offer_name", F.col("order_rows").cast("bigint"),
                    F.col("cancelled_rows").cast("bigint"),
                    to_double(percent("cancelled_rows", "order_rows")).alias("cancel_rate"))


def repeat_purchase_rate_by_age_group(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Per age band on ``as_of``, buyers and the share who placed orders on two or more days."""
    t = open_tables(spark, data_dir)
    per_user = (_placed_user_days(t).groupBy("user_id")
                .agg(F.count_distinct("day").alias("_days")))
    bands = t.shoppers.select(F.col("id").alias("user_id"),
                              age_band(age_years("date_of_birth", as_of)).alias("age_group"))
    m = (per_user.join(bands, "user_id")
         .groupBy("age_group").agg(F.count(F.lit(1)).alias("buyers"),
                                   F.count_if(F.col("_days") >= 2).alias("repeat_buyers")))
    return m.select("age_group", "buyers", "repeat_buyers",
                    to_double(percent("repeat_buyers", "buyers")).alias("repeat_rate"))


def return_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers take to order again after their first order day, counting those still waiting.

    The Kaplan-Meier estimate: per number of days after which a buyer returned,
    the buyers who had waited that long, those who returned then, and the share
    not returned by then.  Buyers without a second order day have waited until the
    last order day of all.  The buyers are counted per wait or first day before
    any window, so the windows see a few rows per day of the calendar.
    """
    days = F.array_sort(F.collect_set("date"))
    buyers = (placed_rows(open_tables(spark, data_dir).orders).filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
              .groupBy("user_id").agg(days.alias("days"))
              .select(F.col("days")[0].alias("first"), F.get("days", F.lit(1)).alias("second"), F.element_at("days", -1).alias("last")))
    waits = (buyers.groupBy(F.date_diff("second", "first").alias("wait"), F.when(F.col("second").isNull(), F.col("first")).alias("waiting_since"))
             .agg(F.count(F.lit(1)).alias("buyers"), F.max("last").alias("last")))
    end = F.max("last").over(Window.partitionBy())
    per_wait = (waits.withColumn("days", F.coalesce("wait", F.date_diff(end, "waiting_since"))).groupBy("days")
                .agg(F.sum("buyers").alias("buyers"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("buyers"))), F.lit(0)).alias("returned")))
    at_risk = F.sum("buyers").over(Window.orderBy(F.desc("days")))
    curve = per_wait.withColumn("at_risk", at_risk).filter("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return curve.select("days", "at_risk", "returned", still_out.alias("not_returned_share"))
