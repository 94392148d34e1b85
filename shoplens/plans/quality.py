"""Data-quality reports over the raw tables: date validity, orphans, duplicates, redeliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_day
from shoplens.functions.numbers import percent
from shoplens.plans.cleaning import TEXT_COLUMNS, InvalidDatesError, parsed
from shoplens.session import job_folder
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.sinks import read_back, write_parquet
from shoplens.sources.tables import open_tables, read_raw


def date_validation_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Valid, missing and unparsable values of every text date or time column.

    One scan per table, reading only its text columns.  A strict run fails
    when any column has invalid values.
    """
    parts = []
    for table, cols in TEXT_COLUMNS.items():
        raw = read_raw(spark, data_dir, table)
        aggs = []
        for c, kind in cols:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                     F.count_if(parsed(c, kind).isNotNull()).alias(f"{c}__valid")]
        counted = raw.agg(F.count(F.lit(1)).alias("_total"), *aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_values"),
                                  F.col(f"{c}__valid").alias("valid_values")) for c, _ in cols])
        parts.append(counted.select(F.lit(table).alias("table_name"), F.col("_total").alias("total_rows"),
                                    F.inline(rows)))
    report = reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "total_rows", "null_values", "valid_values",
        (F.col("total_rows") - F.col("null_values") - F.col("valid_values")).alias("invalid_values"))
    if strict:
        bad = report.filter(F.col("invalid_values") > 0).select("table_name", "column_name").collect()
        if bad:
            raise InvalidDatesError("invalid date or time texts in " +
                                    ", ".join(f"{r.table_name}.{r.column_name}" for r in bad))
    return report


# Foreign keys checked for orphans: (fact table, column, dimension table).
REFERENCES = (
    ("order_rows", "user_id", "shoppers"),
    ("order_rows", "product_id", "products"),
    ("order_rows", "offer_id", "offers"),
    ("order_rows", "campaign_id", "campaigns"),
    ("user_actions", "user_id", "shoppers"),
    ("user_actions", "product_id", "products"),
    ("user_actions", "campaign_id", "campaigns"),
)


def referenced_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key (table_name, column_name, referenced_table), each distinct non-NULL id, its rows, and if it is known.

    Every table is read once.  Ids are counted before the join (combined
    map-side), so it sees one row per id, hot ids included.
    """
    counts = []
    for fact in dict.fromkeys(fact for fact, _, _ in REFERENCES):
        ids = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(dim).alias("referenced_table"), F.col(col).alias("id"))
                        for name, col, dim in REFERENCES if name == fact])
        counts.append(tables[fact].select(F.lit(fact).alias("table_name"), F.inline(ids)).filter("id is not null")
                      .groupBy("table_name", "column_name", "referenced_table", "id").agg(F.count(F.lit(1)).alias("n")))
    known = [tables[dim].select(F.lit(dim).alias("referenced_table"), "id") for dim in dict.fromkeys(d for _, _, d in REFERENCES)]
    known = reduce(DataFrame.unionByName, known).distinct().withColumn("known", F.lit(True))
    return reduce(DataFrame.unionByName, counts).join(known, ["referenced_table", "id"], "left") \
        .withColumn("known", F.col("known").isNotNull())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key, non-NULL rows, rows whose id is not in the dimension, and distinct such ids."""
    keys = ["table_name", "column_name", "referenced_table"]
    found = referenced_values({name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}).groupBy(*keys).agg(
        F.sum("n").alias("non_null_rows"), F.sum(F.when(~F.col("known"), F.col("n"))).alias("orphan_rows"),
        F.count_if(~F.col("known")).alias("orphan_values"))
    # A column without any id has a row too.
    return (spark.createDataFrame(REFERENCES, "table_name string, column_name string, referenced_table string")
            .join(found, keys, "left").na.fill(0))


def order_log_sides(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each (user_id, product_id, day) with an order: in_log if the site logged it, in_orders if it was booked."""
    logged = actions.filter(F.col("action_type") == F.lit("order")).select(
        "user_id", "product_id", utc_day("action_timestamp").alias("day"), F.lit(True).alias("in_log"), F.lit(False).alias("in_orders"))
    booked = orders.select("user_id", "product_id", F.col("date").alias("day"),
                           F.lit(False).alias("in_log"), F.lit(True).alias("in_orders"))
    key = ["user_id", "product_id", "day"]
    return logged.unionByName(booked).dropna(subset=key).groupBy(*key).agg(
        F.bool_or("in_log").alias("in_log"), F.bool_or("in_orders").alias("in_orders"))


def write_order_log_reconciliation(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write all combinations of user, product and day to folders by ``found_in``, and count them per day.

    ``{output_dir}/found_in=log`` and ``found_in=orders`` hold those that the
    other side lacks, ``found_in=both`` the matched ones.
    """
    t = open_tables(spark, data_dir)
    found_in = F.when(F.col("in_log") & F.col("in_orders"), "both").when(F.col("in_log"), "log").otherwise("orders")
    sides = order_log_sides(t.actions, t.orders).select("user_id", "product_id", "day", found_in.alias("found_in"))
    write_parquet(sides, output_dir, partition_by=["found_in"])
    count = lambda side: F.count_if(F.col("found_in") == side)
    per_day = read_back(spark, output_dir).groupBy("day").agg(
        count("both").alias("matched"), count("log").alias("only_in_log"), count("orders").alias("only_in_orders"))
    return per_day.withColumn("log_match_rate", percent("matched", F.col("matched") + F.col("only_in_log")))


def order_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the site's order actions matched with booked order rows, and what only one side has."""
    return write_order_log_reconciliation(spark, data_dir, job_folder(spark, "order_log_reconciliation"))


ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["order_rows"].fields]


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows occurring more than once, identical in every column (NULLs equal), with their count."""
    rows = read_raw(spark, data_dir, "order_rows")
    return (rows.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


ACTION_COLUMNS = [f.name for f in RAW_SCHEMAS["user_actions"].fields]


def first_deliveries(actions: DataFrame) -> DataFrame:
    """One row per action_id: the delivery with the smallest received_at, in the columns that ``actions`` has.

    A minimum over a struct led by received_at combines map-side, so an
    action delivered many times never gathers its copies in one place.  Minima of
    structs with text are found by sorting, before and after the shuffle.
    """
    columns = [c for c in ACTION_COLUMNS if c in actions.columns]
    others = [c for c in columns if c not in ("action_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("_first")
    return (actions.groupBy("action_id").agg(first)
            .select("action_id", *[F.col(f"_first.{c}").alias(c) for c in others], "_first.received_at")
            .select(*columns))


def write_dedup_user_actions(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    write_parquet(first_deliveries(read_raw(spark, data_dir, "user_actions")), output_dir)
    return read_back(spark, output_dir, ACTION_COLUMNS)


def dedup_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first-arrived delivery of each action and write the deduplicated log."""
    return write_dedup_user_actions(spark, data_dir, job_folder(spark, "dedup_user_actions"))
