"""Campaign attribution over each user's journey to an order.

A journey is the run of a user's actions up to and including an order
action; the next journey starts after it.  Campaign touches are visits that
came through a campaign.  Each journey that ends in an order and has touches
credits one order: all to the first touch, all to the last touch, or split
evenly over the touches (linear).

Journey numbers come from three bounded windows instead of one window over a
user's whole history: orders are counted per user and minute, running sums
over the user's days and over a day's minutes give the orders before each
minute, and a window over one minute's rows adds the orders earlier in it.  No
window grows with a user's total number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_day
from shoplens.plans.quality import first_deliveries
from shoplens.sources.tables import open_tables

VISIT = "website_visit"
ORDER = "order"
MODELS = ("first_touch", "last_touch", "linear")


def journeys(actions: DataFrame) -> DataFrame:
    """Touches and orders of known users with a valid time, numbered by journey."""
    rows = (actions.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull())
            .filter((F.col("action_type") == F.lit(ORDER))
                    | ((F.col("action_type") == F.lit(VISIT)) & F.col("campaign_id").isNotNull()))
            .select("user_id", "action_id", "campaign_id", F.col("action_timestamp").alias("ts"),
                    (F.col("action_type") == F.lit(ORDER)).alias("is_order"))
            .withColumns({"day": utc_day("ts"), "minute": F.floor(F.unix_seconds("ts") / 60)}))
    per_minute = rows.groupBy("user_id", "day", "minute").agg(F.count_if("is_order").alias("_minute_orders"))
    per_day = per_minute.groupBy("user_id", "day").agg(F.sum("_minute_orders").alias("_day_orders"))
    wd = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.withColumn("_before", F.coalesce(F.sum("_day_orders").over(wd), F.lit(0)))
    wm = Window.partitionBy("user_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before_minute = (per_minute.withColumn("_in_day", F.coalesce(F.sum("_minute_orders").over(wm), F.lit(0)))
                     .join(before_day.select("user_id", "day", "_before"), ["user_id", "day"])
                     .select("user_id", "minute", (F.col("_before") + F.col("_in_day")).alias("_before")))
    # An order at the same time as a touch comes after it.
    wr = Window.partitionBy("user_id", "minute").orderBy("ts", F.col("is_order"), "action_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_earlier", F.coalesce(F.sum(F.col("is_order").cast("int")).over(wr), F.lit(0)))
    return within.join(before_minute, ["user_id", "minute"]) \
        .withColumn("journey", F.col("_before") + F.col("_earlier"))


def campaign_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders credited to campaigns by first-touch, last-touch and linear attribution."""
    t = open_tables(spark, data_dir)
    numbered = journeys(first_deliveries(t.actions))
    closed = numbered.filter("is_order").select("user_id", "journey").distinct()
    touches = numbered.filter(~F.col("is_order")).join(closed, ["user_id", "journey"], "left_semi")
    key = F.struct("ts", "action_id")
    per_journey = touches.groupBy("user_id", "journey").agg(
        F.min_by("campaign_id", key).alias("_first"), F.max_by("campaign_id", key).alias("_last"),
        F.count(F.lit(1)).alias("_touches"))
    first = per_journey.groupBy(F.col("_first").alias("campaign_id")).agg(
        F.count(F.lit(1)).cast("double").alias("credited_orders")).withColumn("model", F.lit(MODELS[0]))
    last = per_journey.groupBy(F.col("_last").alias("campaign_id")).agg(
        F.count(F.lit(1)).cast("double").alias("credited_orders")).withColumn("model", F.lit(MODELS[1]))
    linear = (touches.join(per_journey.select("user_id", "journey", "_touches"), ["user_id", "journey"])
              .groupBy("campaign_id").agg(F.sum(F.lit(1.0) / F.col("_touches")).alias("credited_orders"))
              .withColumn("model", F.lit(MODELS[2])))
    return first.unionByName(last).unionByName(linear).select(
        "model", "campaign_id", F.round("credited_orders", 4).alias("credited_orders"))
