"""Continuous ingest of the action log into a deduplicated, day-partitioned table.

Each micro-batch parses event times, keeps the earliest-received delivery of
every action in the batch, drops actions the target table already holds and
appends the rest, partitioned by event day.  The target itself is the
de-duplication state: an action's deliveries share their event time, so the
check reads only the event-day partitions the batch touches.  Progress is in
the checkpoint; a batch replayed after a stop finds its rows already written
and appends nothing, so a restart neither loses nor duplicates rows.  Rows
whose timestamp text does not parse are also kept in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import parse_event_time, utc_day
from shoplens.plans.quality import first_deliveries
from shoplens.session import job_folder
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.streaming.common import path_exists, run_available, table_stream

INGEST_COLUMNS = ["action_id", "user_id", "action_type", "action_timestamp", "event_day",
                  "product_id", "campaign_id", "received_at"]


def _target_schema() -> T.StructType:
    fields = {f.name: f for f in RAW_SCHEMAS["user_actions"].fields}
    fields["action_timestamp"] = T.StructField("action_timestamp", T.TimestampType())
    fields["event_day"] = T.StructField("event_day", T.DateType())
    return T.StructType([fields[c] for c in INGEST_COLUMNS])


TARGET_SCHEMA = _target_schema()


def _empty_target(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TARGET_SCHEMA)


def _new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    first = first_deliveries(batch)
    ts = parse_event_time("action_timestamp")
    parsed = first.select("action_id", "user_id", "action_type", ts.alias("action_timestamp"),
                          utc_day(ts).alias("event_day"), "product_id", "campaign_id", "received_at")
    return parsed.join(existing.select("action_id"), "action_id", "left_anti").select(*INGEST_COLUMNS)


def _quarantine_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    bad = batch.filter(F.col("action_timestamp").isNotNull()
                       & parse_event_time("action_timestamp").isNull())
    return bad.join(existing, ["action_id", "received_at"], "left_anti")


def start_action_ingest(spark: SparkSession, source_dir: str, target_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Ingest everything available in ``source_dir`` into ``target_dir`` and stop.

    ``target_dir`` holds ``table`` (the ingested actions), ``quarantine``
    and ``checkpoint``; calling again resumes where the last run stopped.
    """
    table = f"{target_dir.rstrip('/')}/table"
    quarantine = f"{target_dir.rstrip('/')}/quarantine"
    if not path_exists(spark, table):
        _empty_target(spark).write.mode("errorifexists").partitionBy("event_day").parquet(table)
    if not path_exists(spark, quarantine):
        spark.createDataFrame([], RAW_SCHEMAS["user_actions"]).write.mode("errorifexists").parquet(quarantine)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read three times below
        try:
            _merge(batch)
        finally:
            batch.unpersist()

    def _merge(batch: DataFrame) -> None:
        days = [r.d for r in batch.select(utc_day(parse_event_time("action_timestamp")).alias("d"))
                .distinct().collect()]
        existing = spark.read.schema(TARGET_SCHEMA).parquet(table)
        known_days = [d for d in days if d is not None]
        cond = F.col("event_day").isin(known_days) if known_days else F.lit(False)
        if None in days:
            cond = cond | F.col("event_day").isNull()
        # Rows of a day go to one file, or to several if they are many, as a live batch is nearly all one day.
        (_new_rows(batch, existing.filter(cond)).hint("rebalance", "event_day")
         .write.mode("append").partitionBy("event_day").parquet(table))
        seen = spark.read.schema(RAW_SCHEMAS["user_actions"]).parquet(quarantine)
        _quarantine_rows(batch, seen.select("action_id", "received_at")) \
            .write.mode("append").parquet(quarantine)

    stream = table_stream(spark, source_dir, "user_actions", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), f"{target_dir.rstrip('/')}/checkpoint")


def ingested_actions(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(f"{target_dir.rstrip('/')}/table").select(*INGEST_COLUMNS)


def streaming_action_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the action log into a deduplicated table and return the table."""
    target = job_folder(spark, "streaming_action_ingest")
    start_action_ingest(spark, data_dir, target)
    return ingested_actions(spark, target)
