"""Live campaign conversions: orders within seven days of a visit through a campaign.

Orders and visits are two streams joined on the user within the time bound; each
batch meets only what the join's state holds, and both sides wait for late
partners.  Matches are only ever appended.  What could change later is settled by
readers: the latest visit of an order and campaign, and, for actions delivered more than
once, which delivery was the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_event_time
from shoplens.session import job_folder
from shoplens.streaming.common import append_versions, run_available, table_stream, written_versions

VISIT, ORDER = "website_visit", "order"
DAYS = 7
MATCHES = ("order_action_id bigint, campaign_id bigint, user_id bigint, ordered_at timestamp, order_received timestamp, "
           "visit_action_id bigint, visited_at timestamp, visit_received timestamp")


def start_campaign_conversions(spark: SparkSession, source_dir: str, target_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Match everything that has arrived; calling again resumes from the checkpoints.

    Rows count however late they arrive, so the state keeps all orders and
    campaign visits, and the arrival times of all actions.
    """
    base = target_dir.rstrip("/")

    def actions(action_type: str) -> DataFrame:
        return (table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
                .withColumn("ts", parse_event_time("action_timestamp"))
                .filter((F.col("action_type") == action_type) & F.col("user_id").isNotNull() & F.col("ts").isNotNull()))

    orders = actions(ORDER).select(F.col("action_id").alias("order_action_id"), "user_id", F.col("ts").alias("ordered_at"),
                                   F.col("received_at").alias("order_received"))
    visits = actions(VISIT).filter(F.col("campaign_id").isNotNull()).select(
        F.col("action_id").alias("visit_action_id"), F.col("user_id").alias("visitor_id"), "campaign_id",
        F.col("ts").alias("visited_at"), F.col("received_at").alias("visit_received"))
    matches = orders.join(visits, (F.col("user_id") == F.col("visitor_id")) & (F.col("visited_at") <= F.col("ordered_at"))
                          & (F.col("visited_at") >= F.col("ordered_at") - F.expr(f"INTERVAL {24 * DAYS} HOURS"))).drop("visitor_id")
    run_available(matches.writeStream.outputMode("append").format("parquet").option("path", f"{base}/matches"),
                  f"{base}/checkpoint_matches")
    deliveries = (table_stream(spark, source_dir, "user_actions", max_files_per_trigger).groupBy("action_id")
                  .agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))
    run_available(deliveries.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_versions(batch.filter("first_received < last_received").drop("last_received"),
                                                batch_id, f"{base}/redelivered")), f"{base}/checkpoint_deliveries")


def conversion_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per order and campaign, with the latest visit, counting first deliveries only."""
    base = target_dir.rstrip("/")
    matches = spark.read.schema(MATCHES).parquet(f"{base}/matches")
    first = (written_versions(spark, f"{base}/redelivered", "action_id bigint, first_received timestamp")
             .groupBy("action_id").agg(F.min("first_received").alias("first_received")))
    for kind in ("order", "visit"):
        matches = matches.join(first.withColumnRenamed("action_id", f"{kind}_action_id"), f"{kind}_action_id", "left") \
            .filter(F.col("first_received").isNull() | (F.col("first_received") == F.col(f"{kind}_received"))).drop("first_received")
    return matches.groupBy("order_action_id", "campaign_id", "user_id", "ordered_at").agg(F.max("visited_at").alias("visited_at"))


def live_campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and the campaigns that brought their user in during the seven days before."""
    target = job_folder(spark, "live_campaign_conversions")
    start_campaign_conversions(spark, data_dir, target)
    return conversion_table(spark, target)
