"""Streams whose result is kept per user: the live shopping funnel and browsing sessions.

Streaming aggregations reduce the log to a few rows per user, which each
micro-batch upserts into a table (``append_versions``); the published result
is computed from that table.  The state sits in the checkpoint, so a restart
goes on where the last run stopped, and no arrival order loses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_event_time
from shoplens.operators.funnel import SHOPPING_STEPS, cumulative_reach, funnel_table, step_flag_name, step_flags
from shoplens.operators.sessions import SESSION_GAP_SECONDS, number_sessions
from shoplens.session import job_folder
from shoplens.streaming.common import append_versions, latest_versions, run_available, table_stream

STEP_TYPES = [t for t, _ in SHOPPING_STEPS]
STEP_LABELS = [label for _, label in SHOPPING_STEPS]


def start_funnel(spark: SparkSession, source_dir: str, target_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Keep the four-step funnel current; after every batch a new snapshot is published."""
    base = target_dir.rstrip("/")
    flags = step_flags(table_stream(spark, source_dir, "user_actions", max_files_per_trigger), STEP_TYPES)
    reached = cumulative_reach(len(STEP_TYPES), later_guard=F.col("user_id").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch, batch_id, f"{base}/users")
        users = latest_versions(spark, f"{base}/users", ["user_id"],
                                ["user_id", *[step_flag_name(k) for k in range(len(STEP_TYPES))]])
        rows = funnel_table(users.select(*[c.alias(name) for name, c in reached.items()]), STEP_LABELS,
                            keep_empty_steps=True, with_step_number=True)
        append_versions(rows, batch_id, f"{base}/published")

    run_available(flags.writeStream.outputMode("update").foreachBatch(publish), f"{base}/checkpoint")


def published_funnel(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest published funnel snapshot (four rows in step order)."""
    return latest_versions(spark, f"{target_dir.rstrip('/')}/published", ["step_number"],
                           ["step_number", "action_type", "users", "prev_step_users", "drop_percentage"]) \
        .orderBy("step_number").drop("step_number")


def streaming_funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-step shopping funnel kept up to date as actions stream in."""
    target = job_folder(spark, "streaming_funnel_overall")
    start_funnel(spark, data_dir, target)
    return published_funnel(spark, target)


def sessions_of(slots: DataFrame) -> DataFrame:
    """Browsing sessions from half-hour slots (user_id, slot, first_at, last_at, actions, reached_order)."""
    return number_sessions(slots).groupBy("user_id", "_session").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
        F.sum("actions").alias("actions"), F.bool_or("reached_order").alias("reached_order")).drop("_session")


def start_sessions(spark: SparkSession, source_dir: str, target_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Sessionize each user's actions (30-minute gap) and correct sessions that late rows change.

    The deliveries of an action differ in their arrival time only, so whichever
    comes first counts.  The state holds the action ids seen and a row per user
    and half hour.  Each batch writes anew the sessions of the users it touches.
    """
    base = target_dir.rstrip("/")
    ts = parse_event_time("action_timestamp")
    slots = (table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
             .select("user_id", "action_id", "action_type", ts.alias("ts"))
             .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .dropDuplicates(["action_id"])
             .groupBy("user_id", F.floor(F.unix_seconds("ts") / SESSION_GAP_SECONDS).alias("slot"))
             .agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), F.count(F.lit(1)).alias("actions"),
                  F.bool_or(F.col("action_type") == F.lit("order")).alias("reached_order")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch, batch_id, f"{base}/slots")
        touched = spark.read.parquet(f"{base}/slots").filter(F.col("_batch_id") == batch_id).select("user_id").distinct()
        current = latest_versions(spark, f"{base}/slots", ["user_id", "slot"],
                                  ["user_id", "slot", "first_at", "last_at", "actions", "reached_order"])
        append_versions(sessions_of(current.join(touched, "user_id", "left_semi")), batch_id, f"{base}/sessions")

    run_available(slots.writeStream.outputMode("update").foreachBatch(merge), f"{base}/checkpoint")


def session_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current sessions: those that the last batch with a row of the user wrote."""
    written = spark.read.parquet(f"{target_dir.rstrip('/')}/sessions")
    last = written.groupBy("user_id").agg(F.max("_batch_id").alias("_batch_id"))
    return written.join(last, ["user_id", "_batch_id"]).dropDuplicates(["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "actions", "reached_order")


def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsing sessions per user, ending after 30 minutes without activity."""
    target = job_folder(spark, "streaming_sessions")
    start_sessions(spark, data_dir, target)
    return session_table(spark, target)
