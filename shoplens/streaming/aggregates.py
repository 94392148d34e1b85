"""Streaming aggregations: hourly action counts, late arrivals, daily sales, campaign visits.

Native stateful operators do the work; their state lives in the checkpoint.
Jobs whose results keep changing write each batch's updated groups with the
batch id (``append_versions``) and read the latest version per key, which
is an upsert that a replayed batch cannot double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day, parse_event_time, utc_day, utc_month
from shoplens.functions.numbers import round_money, to_double
from shoplens.functions.pricing import STANDARD_PRICING
from shoplens.operators.sales import placed_rows
from shoplens.session import job_folder
from shoplens.sources.tables import read_raw
from shoplens.streaming.common import append_versions, latest_versions, move_clock, run_available, table_stream, written_versions

VISIT = "website_visit"
# How long after an hour ends its counts are closed, and the on-time bound of a row.
HOURLY_DELAY_SECONDS = 2 * 3600


def _delay_seconds(ts, received):
    return F.floor((F.unix_micros(received) - F.unix_micros(ts)) / F.lit(1_000_000)).cast("bigint")


# --- hourly action counts -------------------------------------------------

ON_TIME_SCHEMA = "action_id bigint, user_id bigint, action_type string, ts timestamp, hour timestamp, month string"


def _close_hours(spark: SparkSession, base: str, batch_id: int, after: int, until: int | None) -> None:
    """Write the counts of the hours whose closing time is later than ``after`` and not later than ``until``.

    Only the event months that hold such hours are read.
    """
    closes = F.unix_micros("hour") + (3600 + HOURLY_DELAY_SECONDS) * 1_000_000

    def month_of(micros: int):
        return utc_month(F.timestamp_micros(F.lit(micros - (3600 + HOURLY_DELAY_SECONDS) * 1_000_000)))

    rows = written_versions(spark, f"{base}/on_time", ON_TIME_SCHEMA).filter(closes > after)
    if after >= 0:
        rows = rows.filter(F.col("month") >= month_of(after))
    if until is not None:
        rows = rows.filter((closes <= until) & (F.col("month") <= month_of(until)))
    counts = rows.groupBy(F.col("hour").alias("window_start"), "action_type").agg(
        F.count_distinct("action_id").alias("actions"), F.count_distinct("user_id").alias("users"))
    append_versions(counts, batch_id, f"{base}/hourly")


def start_hourly_action_counts(spark: SparkSession, source_dir: str, target_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Count actions per event-time hour and type; emit each hour once, 2 hours after it ends.

    A row counts when its event time is valid and it arrived at most two hours
    after it.  So once the latest arrival is two hours past an hour's end, no row
    of that hour can come any more, and its counts are final; an event dated ahead
    of its arrival waits for its own hour and closes none.  On-time rows are kept
    by event month, late and unusable ones in a table of their own.
    """
    base = target_dir.rstrip("/")
    stream = table_stream(spark, source_dir, "user_actions", max_files_per_trigger) \
        .withColumn("ts", parse_event_time("action_timestamp"))
    on_time = F.col("ts").isNotNull() & \
        (F.unix_micros("received_at") - F.unix_micros("ts") <= F.lit(HOURLY_DELAY_SECONDS * 1_000_000))

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(on_time).select("action_id", "user_id", "action_type", "ts",
                                            F.timestamp_micros(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3_600_000_000).alias("hour"),
                                            utc_month("ts").alias("month"))
        append_versions(rows, batch_id, f"{base}/on_time", partition_by="month")
        latest = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        before, now = move_clock(latest, batch_id, spark, f"{base}/clock")
        _close_hours(spark, base, batch_id, before, now)

    run_available(stream.writeStream.foreachBatch(count), f"{base}/checkpoint_hourly")
    late = stream.filter(~on_time | F.col("ts").isNull()).drop("ts")
    run_available(late.writeStream.outputMode("append").format("parquet").option("path", f"{base}/late_rows"),
                  f"{base}/checkpoint_late")


def finish_hourly_action_counts(spark: SparkSession, target_dir: str) -> None:
    """Close the hours that are still open, once the input has ended for good."""
    base = target_dir.rstrip("/")
    last = written_versions(spark, f"{base}/clock", "clock bigint").agg(F.max("clock"), F.max("_batch_id")).first()
    if last[0] is not None:
        _close_hours(spark, base, last[1] + 1, last[0], None)


def hourly_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The closed hours; a batch that was replayed after a stop counts once."""
    written = written_versions(spark, f"{target_dir.rstrip('/')}/hourly",
                               "window_start timestamp, action_type string, actions bigint, users bigint")
    return written.dropDuplicates(["window_start", "action_type"]).drop("_batch_id")


def streaming_hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows of action counts per type, the last ones closed by the end of the input."""
    target = job_folder(spark, "streaming_hourly_action_counts")
    start_hourly_action_counts(spark, data_dir, target)
    finish_hourly_action_counts(spark, target)
    return hourly_table(spark, target)


# --- late arrivals --------------------------------------------------------

def start_late_arrivals(spark: SparkSession, source_dir: str, target_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    base = target_dir.rstrip("/")
    stream = table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
    ts = parse_event_time("action_timestamp")
    delay = _delay_seconds(ts, F.col("received_at"))
    counts = stream.groupBy(utc_day("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(ts.isNotNull() & (F.unix_micros("received_at") - F.unix_micros(ts) > F.lit(3600 * 1_000_000)))
        .alias("late_rows"),
        F.count_if(ts.isNull()).alias("unparsable_rows"),
        F.max(delay).alias("max_delay_seconds"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: append_versions(df, bid, f"{base}/versions"))
    run_available(writer, f"{base}/checkpoint")


def streaming_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, arrivals, rows more than an hour late, unparsable rows and the largest delay."""
    target = job_folder(spark, "streaming_late_arrivals")
    start_late_arrivals(spark, data_dir, target)
    return latest_versions(spark, f"{target}/versions", ["arrival_day"],
                           ["arrival_day", "arrivals", "late_rows", "unparsable_rows", "max_delay_seconds"])


# --- daily sales ----------------------------------------------------------

def start_daily_sales(spark: SparkSession, source_dir: str, target_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Keep per-day net sales of streamed order rows, priced with static products and offers.

    The stream only sums quantities per day, product and offer; those sums are
    priced once per batch, for the days it touches.
    """
    base = target_dir.rstrip("/")
    products = read_raw(spark, source_dir, "products").select(F.col("id").alias("product_id"), "price")
    offers = read_raw(spark, source_dir, "offers").select(F.col("id").alias("offer_id"), "offer_name")
    keys = ["day", "product_id", "offer_id"]
    sums = (placed_rows(table_stream(spark, source_dir, "order_rows", max_files_per_trigger))
            .withColumn("day", parse_day("date")).filter(F.col("day").isNotNull() & F.col("offer_id").isNotNull())
            .groupBy(*keys).agg(F.sum("quantity").alias("quantity"), F.count("quantity").alias("lines"),
                                F.count(F.lit(1)).alias("sales_rows")))

    def price(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch, batch_id, f"{base}/sums")
        touched = spark.read.parquet(f"{base}/sums").filter(F.col("_batch_id") == batch_id).select("day").distinct()
        current = latest_versions(spark, f"{base}/sums", keys, [*keys, "quantity", "lines", "sales_rows"])
        priced = current.join(touched, "day", "left_semi").join(products, "product_id").join(offers, "offer_id")
        gross = F.col("quantity").cast("decimal(20,0)") * F.col("price")
        net = STANDARD_PRICING.scaled_amount(gross, F.col("lines"), F.col("offer_name"))
        append_versions(priced.groupBy("day").agg(F.sum(net).alias("_net"), F.sum("sales_rows").alias("sales_rows")),
                        batch_id, f"{base}/versions")

    run_available(sums.writeStream.outputMode("update").foreachBatch(price), f"{base}/checkpoint")


def daily_sales_table(spark: SparkSession, target_dir: str) -> DataFrame:
    latest = latest_versions(spark, f"{target_dir.rstrip('/')}/versions", ["day"], ["day", "_net", "sales_rows"])
    return latest.select("day", to_double(round_money(STANDARD_PRICING.unscale(F.col("_net")))).alias("net_sales"),
                         "sales_rows")


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales and sales rows, upserted as order rows stream in."""
    target = job_folder(spark, "streaming_daily_sales")
    start_daily_sales(spark, data_dir, target)
    return daily_sales_table(spark, target)


# --- campaign visit counts ------------------------------------------------

def start_campaign_visit_counts(spark: SparkSession, source_dir: str, target_dir: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Running distinct visits, distinct visitors and first visit time per campaign.

    Visits are de-duplicated by action id, visitors by user, each within its
    campaign and however late a row comes; the state keeps those pairs.
    """
    base = target_dir.rstrip("/")
    visits = (table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
              .filter((F.col("action_type") == F.lit(VISIT)) & F.col("campaign_id").isNotNull())
              .withColumn("ts", parse_event_time("action_timestamp")))
    per_visit = (visits.dropDuplicates(["campaign_id", "action_id"])
                 .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("visits"),
                                             F.min("ts").alias("first_visit_at")))
    run_available(per_visit.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: append_versions(df, bid, f"{base}/visits")), f"{base}/checkpoint_visits")
    per_user = (visits.filter(F.col("user_id").isNotNull()).dropDuplicates(["campaign_id", "user_id"])
                .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("visitors")))
    run_available(per_user.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: append_versions(df, bid, f"{base}/visitors")), f"{base}/checkpoint_visitors")


def campaign_visit_table(spark: SparkSession, target_dir: str) -> DataFrame:
    base = target_dir.rstrip("/")
    v = latest_versions(spark, f"{base}/visits", ["campaign_id"], ["campaign_id", "visits", "first_visit_at"])
    u = latest_versions(spark, f"{base}/visitors", ["campaign_id"], ["campaign_id", "visitors"])
    return v.join(u, "campaign_id", "left").select(
        "campaign_id", "visits", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        "first_visit_at")


def streaming_campaign_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, distinct visits and visitors it brought in and the first visit time."""
    target = job_folder(spark, "streaming_campaign_visit_counts")
    start_campaign_visit_counts(spark, data_dir, target)
    return campaign_visit_table(spark, target)
