"""History of the shopper and product dimensions from one full load to the next.

Each load is a full copy, most of it unchanged.  The history keeps a row per
version instead: an id with the values that it held over loads that follow each
other.  It is stored by appending: a run writes the versions that its loads
begin or end, and readers take the latest row of each version.  So an update
costs the current versions and the new loads, and nothing stored is rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import job_folder
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.tables import read_raw
from shoplens.streaming.common import append_versions, latest_of, written_versions

#: The table of loads of each dimension.
LOADS = {"shoppers": "shopper_loads", "products": "product_loads"}
VERSION = ["id", "valid_from"]
COLUMNS = ["table_name", "id", "valid_from", "valid_to", "name", "category", "price", "gender", "date_of_birth"]


def _values(loads_table: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[loads_table].fields if f.name not in ("id", "loaded_at")}


def versions_of(loads: DataFrame, values: list[str], current: DataFrame | None = None) -> DataFrame:
    """(id, valid_from, valid_to, values): the versions that the ``loads`` (id, loaded_at, values) form.

    ``current`` holds the versions of the load before the first of them, with
    valid_to NULL, which go on where the next load has the same values.  A version
    ends at the first load that lacks the id or holds other values.
    """
    times = (loads.select("loaded_at").distinct()  # one row per load
             .select("loaded_at", F.row_number().over(Window.orderBy("loaded_at")).alias("load"),
                     F.lead("loaded_at").over(Window.orderBy("loaded_at")).alias("next_at")))
    rows = loads.select("id", "loaded_at", *values).distinct().join(times, "loaded_at").withColumnRenamed("loaded_at", "since")
    if current is not None:
        first = times.filter("load = 1").select(F.col("loaded_at").alias("next_at"))
        rows = rows.unionByName(current.select("id", F.col("valid_from").alias("since"), F.lit(0).alias("load"), *values).join(first))
    by_id = Window.partitionBy("id").orderBy("load")
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.lag(v).over(by_id)) for v in values],
                  F.coalesce(F.lag("load").over(by_id) == F.col("load") - 1, F.lit(False)))
    numbered = rows.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("begins").over(by_id))
    return numbered.groupBy("id", "version").agg(
        F.min_by("since", "load").alias("valid_from"), F.max_by("next_at", "load").alias("valid_to"),
        *[F.first(v).alias(v) for v in values]).drop("version")


def stored_history(spark: SparkSession, history_dir: str, table: str) -> DataFrame:
    """(id, valid_from, valid_to, values) of the dimension ``table``; valid_to is NULL for the latest load's versions."""
    values = ", ".join(f"{name} {kind}" for name, kind in _values(LOADS[table]).items())
    written = written_versions(spark, f"{history_dir.rstrip('/')}/{table}", f"id bigint, valid_from timestamp, valid_to timestamp, {values}")
    return latest_of(written, VERSION).drop("_batch_id")


def update_history(spark: SparkSession, history_dir: str, table: str, loads: DataFrame) -> None:
    """Apply those of ``loads`` that are later than all applied before, one or many, in the order of their times.

    Applying a load again changes nothing, also after a run that was stopped halfway.
    """
    base, values = history_dir.rstrip("/"), list(_values(LOADS[table]))
    done = written_versions(spark, f"{base}/{table}_loads", "latest timestamp").agg(
        F.max("latest"), F.coalesce(F.max("_batch_id"), F.lit(0))).first()
    new = loads if done[0] is None else loads.filter(F.col("loaded_at") > F.lit(done[0]))
    latest = new.agg(F.max("loaded_at").alias("latest"))
    if latest.first()[0] is None:
        return
    run = done[1] + 1
    current = stored_history(spark, base, table).filter("valid_to IS NULL")
    versions = versions_of(new, values, None if done[0] is None else current)
    unchanged = current.select(*VERSION, F.lit(True).alias("unchanged"))
    changes = versions.join(unchanged, VERSION, "left").filter(F.col("unchanged").isNull() | F.col("valid_to").isNotNull())
    append_versions(changes.select(*VERSION, "valid_to", *values), run, f"{base}/{table}")
    append_versions(latest, run, f"{base}/{table}_loads")


def load_at(history: DataFrame, time) -> DataFrame:
    """The load that was current at ``time`` (a datetime or timestamp column), rebuilt from a stored history."""
    return history.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))) \
        .drop("valid_from", "valid_to")


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of shoppers and products over their past loads, from a history built of these loads."""
    target = job_folder(spark, "dimension_history")
    parts = []
    for table, loads in LOADS.items():
        update_history(spark, target, table, read_raw(spark, data_dir, loads))
        parts.append(stored_history(spark, target, table).withColumn("table_name", F.lit(table)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(*COLUMNS)
