"""The warehouse load: all raw tables, cleaned in one repeatable run that accounts for every row.

Each run writes a complete set of tables to a new folder and, as its last
step, records that folder in ``{warehouse}/loads``.  Readers use the load
recorded last, so a run replaces the tables all at once, one that breaks off
changes nothing, and older loads stay until their owner removes them.  A loaded
folder has the layout of a cleaned one: every analysis can read it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.cleaning import TEXT_COLUMNS, failed_rows
from shoplens.plans.quality import REFERENCES, first_deliveries, referenced_values
from shoplens.session import job_folder, stored
from shoplens.sources.schemas import TABLE_NAMES
from shoplens.sources.sinks import write_parquet
from shoplens.sources.tables import ShopTables, clean_frame


def _loaded_counts(tables: ShopTables) -> dict[str, DataFrame]:
    """Of each loaded table, all rows and those with an id that its dimension lacks: loaded_rows and orphan_rows."""
    unknown = stored(referenced_values({name: tables.clean(name) for name in TABLE_NAMES}).filter(~F.col("known"))
                     .select("table_name", "column_name", "id"), "unknown-ids")
    loaded, counts = F.count(F.lit(1)).alias("loaded_rows"), {}
    for name in TABLE_NAMES:
        columns = [column for fact, column, _ in REFERENCES if fact == name]
        if not columns:
            counts[name] = tables.clean(name).agg(loaded).withColumn("orphan_rows", F.lit(0).cast("long"))
            continue
        rows = tables.clean(name).select(*columns)
        for column in columns:
            ids = unknown.filter((F.col("table_name") == name) & (F.col("column_name") == column))
            rows = rows.join(ids.select(F.col("id").alias(column), F.lit(True).alias(f"no_{column}")), column, "left")
        counts[name] = rows.agg(loaded, F.count_if(F.coalesce(*[F.col(f"no_{column}") for column in columns])).alias("orphan_rows"))
    return counts


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Load the seven raw tables into ``warehouse_dir`` and count each one's rows.

    Of each action the delivery that arrived first is loaded; the other tables keep
    all rows.  Texts that are no valid day or time become NULL, and their rows
    are also written, as they came, to ``quarantine``.  Returns per table:
    rows_read, loaded_rows, unparsable_rows and orphan_rows.
    """
    base = warehouse_dir.rstrip("/")
    load = f"load-{uuid.uuid4().hex[:12]}"
    path = f"{base}/{load}"
    source = ShopTables(spark, data_dir)
    for name in TABLE_NAMES:
        raw = source.raw(name)
        if name == "user_actions":
            raw = stored(first_deliveries(raw), "first-deliveries")
        write_parquet(clean_frame(name, raw), f"{path}/{name}")
        if name in TEXT_COLUMNS:
            write_parquet(failed_rows(raw, name), f"{path}/quarantine/{name}")
    loaded = ShopTables(spark, data_dir, cleaned_dir=path)
    counts = []
    for name, row in _loaded_counts(loaded).items():
        bad = spark.read.parquet(f"{path}/quarantine/{name}") if name in TEXT_COLUMNS else spark.range(0)
        for column, rows in {"rows_read": source.raw(name), "unparsable_rows": bad}.items():
            row = row.join(rows.agg(F.count(F.lit(1)).alias(column)))
        counts.append(row.select(F.lit(name).alias("table_name"), "rows_read", "loaded_rows", "unparsable_rows", "orphan_rows"))
    report = stored(reduce(DataFrame.unionByName, counts), "warehouse-report")
    spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at")) \
        .write.mode("append").parquet(f"{base}/loads")
    return report


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> ShopTables:
    """The tables of the last complete load, for any analysis to read."""
    base = warehouse_dir.rstrip("/")
    last = spark.read.parquet(f"{base}/loads").orderBy(F.desc("loaded_at")).first()
    return ShopTables(spark, base, cleaned_dir=f"{base}/{last['load']}")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables into a new warehouse and account for every row."""
    return load_warehouse(spark, data_dir, job_folder(spark, "warehouse"))
