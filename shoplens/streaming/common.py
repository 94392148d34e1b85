"""Stream sources, running to completion, and idempotent table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.sources.schemas import RAW_SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir`` with its explicit schema.

    Whatever matches ``{name}*.parquet`` is picked up as it appears, single
    files as well as the files of a folder of that name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_versions(batch: DataFrame, batch_id: int, path: str, partition_by: str | None = None) -> None:
    """Append a batch's rows tagged with its id; a replayed batch writes the same rows again.

    Readers keep one copy per (key, batch id), so a replay after a crash
    never counts twice.
    """
    writer = batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def written_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an ``append_versions`` table with columns ``schema``; none before its first batch."""
    schema = f"{schema}, _batch_id bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def move_clock(batch_latest: int | None, batch_id: int, spark: SparkSession, path: str) -> tuple[int, int]:
    """The arrival clock before and after a batch, in microseconds; it never goes back.

    ``batch_latest`` is the latest arrival in the batch.  The clock is kept in a
    table at ``path``, so a restart goes on from it and a replay sees the same times.
    """
    before = written_versions(spark, path, "clock bigint").filter(F.col("_batch_id") < batch_id).agg(F.max("clock")).first()[0]
    before = -1 if before is None else before
    after = before if batch_latest is None else max(before, batch_latest)
    append_versions(spark.createDataFrame([(after,)], "clock bigint").coalesce(1), batch_id, path)
    return before, after


def latest_versions(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of an ``append_versions`` table, the latest batch's row per key."""
    return latest_of(spark.read.parquet(path), keys).select(*columns)


def latest_of(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc())
    return versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
