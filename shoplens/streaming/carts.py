"""Live cart reminders: products that a user left in the cart for a day without ordering them.

The stream's state holds the times at which each user put a product into the
cart and ordered it, so a batch gets the whole cart history of the users and
products it touches and of no others.  Each time a product was added may open a
cart; that openings table is kept by the month in which the reminder falls due.  As
the arrival clock moves on, only the months it passes and the months that late
rows touch are read, and the notices written are the differences to what was
already sent: new reminders, and withdrawals of those that a late row disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_event_time, utc_month
from shoplens.session import job_folder
from shoplens.streaming.common import append_versions, latest_of, move_clock, run_available, table_stream, written_versions

ADDED, ORDERED = "add_to_cart", "order"
REMIND_AFTER_HOURS = 24
CART = ["user_id", "product_id", "opened_at"]
OPENINGS = "user_id bigint, product_id bigint, opened_at timestamp, remind_at timestamp, waits boolean, due_month string"
NOTICES = "user_id bigint, product_id bigint, opened_at timestamp, remind_at timestamp, withdrawn boolean, due_month string"


def cart_openings(histories: DataFrame) -> DataFrame:
    """For each time a product was added, whether it opened a cart that was still waiting when its reminder fell due.

    ``histories`` has user_id, product_id, and the times ``added`` and ``ordered``
    (arrays).  An order closes everything added until then that no earlier order
    closed; what one order closes is one cart, opened by its earliest row.
    """
    added = histories.select("user_id", "product_id", "ordered", F.explode("added").alias("opened_at"))
    closed = added.withColumn("closed_at", F.array_min(F.filter("ordered", lambda t: t >= F.col("opened_at"))))
    first = F.min("opened_at").over(Window.partitionBy("user_id", "product_id", "closed_at"))
    remind_at = F.col("opened_at") + F.expr(f"INTERVAL {REMIND_AFTER_HOURS} HOURS")
    return closed.withColumns({"first": first, "remind_at": remind_at}).select(
        *CART, "remind_at",
        ((F.col("opened_at") == F.col("first")) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("remind_at")))).alias("waits"),
        utc_month("remind_at").alias("due_month"))


def start_cart_reminders(spark: SparkSession, source_dir: str, target_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Send reminders for everything that has arrived, and correct earlier ones; calling again resumes.

    The clock is the latest arrival so far.  Rows count however late they come,
    and repeated deliveries change nothing.
    """
    base = target_dir.rstrip("/")
    ts = parse_event_time("action_timestamp")
    of_cart = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & ts.isNotNull() & F.col("action_type").isin(ADDED, ORDERED)
    # All other rows only move the clock; they share the group without user and product.
    histories = (table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
                 .select(F.when(of_cart, F.col("user_id")).alias("user_id"), F.when(of_cart, F.col("product_id")).alias("product_id"),
                         F.when(of_cart & (F.col("action_type") == ADDED), ts).alias("added_at"),
                         F.when(of_cart & (F.col("action_type") == ORDERED), ts).alias("ordered_at"), "received_at")
                 .groupBy("user_id", "product_id")
                 .agg(F.collect_set("added_at").alias("added"), F.collect_set("ordered_at").alias("ordered"),
                      F.unix_micros(F.max("received_at")).alias("arrived")))

    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read three times
        try:
            _send(batch, batch_id)
        finally:
            batch.unpersist()

    def _send(batch: DataFrame, batch_id: int) -> None:
        openings = cart_openings(batch)
        append_versions(openings, batch_id, f"{base}/openings", partition_by="due_month")
        before, now = move_clock(batch.agg(F.max("arrived")).first()[0], batch_id, spark, f"{base}/clock")
        touched = [r.due_month for r in openings.select("due_month").distinct().collect()]
        passed = F.col("due_month").between(utc_month(F.timestamp_micros(F.lit(max(before, 0)))), utc_month(F.timestamp_micros(F.lit(max(now, 0)))))
        months = passed | F.col("due_month").isin(touched) if touched else passed
        due = latest_of(written_versions(spark, f"{base}/openings", OPENINGS).filter(months), CART) \
            .filter(F.col("waits") & (F.unix_micros("remind_at") <= now)).select(*CART, "remind_at", "due_month", F.lit(True).alias("due"))
        sent = latest_of(written_versions(spark, f"{base}/notices", NOTICES).filter(months & (F.col("_batch_id") < batch_id)), CART) \
            .filter(~F.col("withdrawn")).select(*CART, "remind_at", "due_month", F.lit(True).alias("sent"))
        changes = due.join(sent, [*CART, "remind_at", "due_month"], "full").filter(F.col("due").isNull() | F.col("sent").isNull())
        append_versions(changes.select(*CART, "remind_at", F.col("due").isNull().alias("withdrawn"), "due_month"),
                        batch_id, f"{base}/notices", partition_by="due_month")

    run_available(histories.writeStream.outputMode("update").foreachBatch(send), f"{base}/checkpoint")


def reminder_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The reminders that stand: sent and not withdrawn."""
    notices = written_versions(spark, f"{target_dir.rstrip('/')}/notices", NOTICES)
    return latest_of(notices, CART).filter(~F.col("withdrawn")).select(*CART, "remind_at")


def live_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders of products left in the cart for 24 hours, kept right as actions stream in."""
    target = job_folder(spark, "live_cart_reminders")
    start_cart_reminders(spark, data_dir, target)
    return reminder_table(spark, target)
