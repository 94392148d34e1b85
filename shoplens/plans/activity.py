"""Site activity: active users, daily action counts and approximate counts.

Only rows with a valid event time count in time-based jobs; the day or month
is taken from the UTC event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.campaigns import NO_CAMPAIGN_FUNNEL, NO_CAMPAIGN_SALES, campaign_label
from shoplens.functions.dates import utc_day, utc_month
from shoplens.functions.numbers import percent
from shoplens.operators.funnel import SHOPPING_STEPS
from shoplens.operators.rates import value_rates
from shoplens.operators.sessions import SESSION_GAP_SECONDS, number_sessions
from shoplens.plans.quality import first_deliveries
from shoplens.session import stored
from shoplens.sources.tables import ShopTables, open_tables

VISIT = "website_visit"
ORDER = "order"
ORDER_STATUSES = ("placed", "cancelled", "returned")


def _timed(t: ShopTables) -> DataFrame:
    return t.actions.filter(F.col("action_timestamp").isNotNull())


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct users with any action, with a visit, and with an order action."""
    t = open_tables(spark, data_dir)
    typ = F.col("action_type")
    per_user = (_timed(t).filter(F.col("user_id").isNotNull())
                .groupBy(utc_month("action_timestamp").alias("month"), "user_id")
                .agg(F.bool_or(typ == F.lit(VISIT)).alias("_visit"),
                     F.bool_or(typ == F.lit(ORDER)).alias("_order")))
    return per_user.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"),
                                         F.count_if("_visit").alias("visitors"),
                                         F.count_if("_order").alias("buyers"))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and exact action type, distinct actions and distinct users.

    Only rows equal in action id and arrival time are known copies, so both
    counts are exact distinct counts; Spark plans them as one expanded
    aggregation that still combines map-side.
    """
    t = open_tables(spark, data_dir)
    actions = _timed(t).select(utc_day("action_timestamp").alias("day"), "action_type", "action_id", "user_id")
    return actions.groupBy("day", "action_type").agg(F.count_distinct("action_id").alias("actions"),
                                                     F.count_distinct("user_id").alias("users"))


def approx_daily_visitors(spark: SparkSession, data_dir: str, sketch_size: int = 14) -> DataFrame:
    """Estimated distinct visitors per day, within 5% on every day.

    HyperLogLog sketches of 2^``sketch_size`` registers combine map-side, so
    big days never shuffle their (day, user) pairs.  Their standard error is
    below 0.7%, and a sketch of few visitors holds their hashes one by one, so
    small days are all but exact.
    """
    t = open_tables(spark, data_dir)
    visits = _timed(t).filter((F.col("action_type") == F.lit(VISIT)) & F.col("user_id").isNotNull())
    sketches = visits.groupBy(utc_day("action_timestamp").alias("day")).agg(
        F.hll_sketch_agg("user_id", sketch_size).alias("_sketch"))
    return sketches.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("visitors_estimate"))


def campaign_status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of order rows and site actions that came through a campaign, against the rest.

    Per source table and campaign label, the rows of each status or action
    type and their percent of all rows under that label.
    """
    t = open_tables(spark, data_dir)
    orders = t.raw("order_rows").select("status", campaign_label(without=NO_CAMPAIGN_SALES).alias("campaign_type"))
    actions = t.raw("user_actions").select("action_type", campaign_label(without=NO_CAMPAIGN_FUNNEL).alias("campaign_type"))
    parts = [value_rates(orders, "status", ORDER_STATUSES, ["campaign_type"]).withColumn("source", F.lit("order_rows")),
             value_rates(actions, "action_type", [kind for kind, _ in SHOPPING_STEPS], ["campaign_type"])
             .withColumn("source", F.lit("user_actions"))]
    return parts[0].unionByName(parts[1]).select("source", "campaign_type", "value", "value_rows", "percentage")


def approx_top_viewed_products(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products drawing at least ``min_share`` of all product page visits, with their visit counts.

    Counting per product combines map-side, so even a product with a third of
    all visits costs one partial count per task; the counts are exact, which
    is within any error bound.  The total is a one-row aggregate joined back
    by broadcast.
    """
    t = open_tables(spark, data_dir)
    visits = t.actions.filter((F.col("action_type") == F.lit(VISIT)) & F.col("product_id").isNotNull())
    per_product = visits.groupBy("product_id").agg(F.count(F.lit(1)).alias("_views"))
    total = per_product.agg(F.sum("_views").alias("_total")).withColumn("_k", F.lit(1))
    joined = per_product.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.filter(F.col("_views") >= F.col("_total") * F.lit(min_share)).select(
        "product_id", F.col("_views").cast("double").alias("views_estimate"))


def session_paths(actions: DataFrame) -> DataFrame:
    """(user_id, path) of each browsing session of ``actions``, one row per action with a user and a time.

    A path lists the action types in order, runs of the same type once.  Runs
    are folded within each minute, then within the session.  Actions are sorted
    half hour by half hour, so a busy user's are never sorted in one place.
    """
    def minute(action: Column) -> Column:
        return F.floor(F.unix_seconds(action["action_timestamp"]) / 60)

    def starts_run(action: Column, i: Column) -> Column:
        before = F.get("actions", i - 1)
        return (i == 0) | (minute(action) != minute(before)) | (action["action_type"] != before["action_type"])

    in_order = F.array_sort(F.collect_list(F.struct("action_timestamp", "action_id", "action_type")))
    slot = F.floor(F.unix_seconds("action_timestamp") / SESSION_GAP_SECONDS).alias("slot")
    # Rows are smaller to shuffle than lists begun on both sides of the shuffle.
    slots = (actions.select("user_id", slot, "action_timestamp", "action_id", "action_type").repartition("user_id", "slot")
             .groupBy("user_id", "slot").agg(in_order.alias("actions"))
             .select("user_id", "slot", F.get("actions", F.lit(0))["action_timestamp"].alias("first_at"),
                     F.element_at("actions", -1)["action_timestamp"].alias("last_at"),
                     F.filter("actions", starts_run)["action_type"].alias("steps")))
    in_session = F.flatten(F.array_sort(F.collect_list(F.struct("slot", "steps")))["steps"])
    return (number_sessions(slots).groupBy("user_id", "_session").agg(in_session.alias("steps"))
            .select("user_id", F.filter("steps", lambda step, i: (i == 0) | (step != F.get("steps", i - 1))).alias("steps"))
            .select("user_id", F.array_join("steps", " > ").alias("path")))


def browsing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path of steps that browsing sessions take, with its sessions, users and share of all sessions."""
    # The last columns would only decide between deliveries that are alike in all columns used here.
    log = open_tables(spark, data_dir).actions.drop("product_id", "campaign_id")
    actions = first_deliveries(log).filter("user_id is not null and action_timestamp is not null")
    paths = stored(session_paths(actions).groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")), "browsing-paths")
    total = paths.agg(F.sum("sessions")).first()[0]
    return paths.withColumn("session_share", percent("sessions", F.lit(total).cast("long")))
