"""Loading the shop's tables.

``ShopTables`` hands out each table lazily.  ``raw(name)`` is the table as
delivered; ``clean(name)`` is the same rows with text dates and times parsed
strictly (invalid text becomes NULL), which is what the analyses read.  A
``ShopTables`` can also be opened over tables that a cleaning run already
wrote, in which case ``clean(name)`` simply scans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day, parse_event_time
from shoplens.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table, ``{data_dir}/{name}.parquet``, with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_frame(name: str, raw: DataFrame) -> DataFrame:
    """The cleaning transform of one raw table: same rows, parsed dates and times."""
    if name == "campaigns":
        return raw.withColumns({"start_date": parse_day("start_date"),
                                "end_date": parse_day("end_date")})
    if name == "calendar_days":
        day = parse_day("date")
        return raw.select(day.alias("date"), F.date_format(day, "yyyy-MM-dd").alias("day_text"))
    if name == "shoppers":
        return raw.withColumn("date_of_birth", parse_day("date_of_birth"))
    if name == "order_rows":
        return raw.withColumn("date", parse_day("date"))
    if name == "user_actions":
        return raw.withColumn("action_timestamp", parse_event_time("action_timestamp"))
    return raw


class ShopTables:
    """Lazy access to the seven tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cleaned_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cleaned_dir = cleaned_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def clean(self, name: str) -> DataFrame:
        if self.cleaned_dir is not None:
            return (self.spark.read.schema(CLEAN_SCHEMAS[name])
                    .parquet(f"{self.cleaned_dir.rstrip('/')}/{name}"))
        return clean_frame(name, self.raw(name))

    # Shorthands for the cleaned tables the analyses read.
    @property
    def offers(self) -> DataFrame:
        return self.clean("offers")

    @property
    def campaigns(self) -> DataFrame:
        return self.clean("campaigns")

    @property
    def calendar(self) -> DataFrame:
        return self.clean("calendar_days")

    @property
    def shoppers(self) -> DataFrame:
        return self.clean("shoppers")

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def orders(self) -> DataFrame:
        return self.clean("order_rows")

    @property
    def actions(self) -> DataFrame:
        return self.clean("user_actions")


def open_tables(spark: SparkSession, source: str | ShopTables) -> ShopTables:
    """``source`` as tables: a data folder of raw tables, or an open ``ShopTables``."""
    return source if isinstance(source, ShopTables) else ShopTables(spark, source)
