"""Cleaning jobs: retype text dates and event times and write the cleaned tables.

Every raw row is kept; a text that is not a valid date or time becomes NULL.
Rows whose non-NULL text failed to parse are also written, with the raw
text, to a quarantine folder, and a strict run fails instead of writing when
any such row exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day, parse_event_time
from shoplens.session import job_folder
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.sinks import read_back, write_parquet
from shoplens.sources.tables import clean_frame, read_raw

DAY = "day"
TIME = "time"

# The text columns of each raw table that cleaning retypes, and their kind.
TEXT_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "campaigns": (("start_date", DAY), ("end_date", DAY)),
    "calendar_days": (("date", DAY),),
    "shoppers": (("date_of_birth", DAY),),
    "order_rows": (("date", DAY),),
    "user_actions": (("action_timestamp", TIME),),
}


class InvalidDatesError(ValueError):
    """Raised by a strict cleaning run when a date or time text does not parse."""


def parsed(column: str, kind: str) -> Column:
    return parse_day(column) if kind == DAY else parse_event_time(column)


def failed_rows(raw: DataFrame, name: str) -> DataFrame:
    """Raw rows with at least one non-NULL text that failed to parse, and which columns failed."""
    checks = [(c, F.col(c).isNotNull() & parsed(c, kind).isNull()) for c, kind in TEXT_COLUMNS[name]]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(c)) for c, cond in checks]))
    return raw.withColumn("failed_columns", failed).filter(F.size("failed_columns") > 0)


@dataclass(frozen=True)
class CleaningResult:
    cleaned_path: str
    quarantine_path: str


def clean_table(spark: SparkSession, data_dir: str, name: str, output_dir: str,
                strict: bool = False) -> CleaningResult:
    """Clean one raw table into ``{output_dir}/{name}`` and quarantine its failures.

    The quarantine is written first; it is small, so a strict run checks it
    and stops before the full table is written.
    """
    raw = read_raw(spark, data_dir, name)
    cleaned_path = f"{output_dir.rstrip('/')}/{name}"
    quarantine_path = f"{output_dir.rstrip('/')}/quarantine/{name}"
    write_parquet(failed_rows(raw, name), quarantine_path)
    if strict:
        bad = spark.read.parquet(quarantine_path).limit(1).count()
        if bad:
            raise InvalidDatesError(f"{name}: date or time texts failed to parse; see {quarantine_path}")
    write_parquet(clean_frame(name, raw), cleaned_path)
    return CleaningResult(cleaned_path, quarantine_path)


def _clean_job(spark: SparkSession, data_dir: str, name: str, output_dir: str | None,
               strict: bool) -> DataFrame:
    out = output_dir or job_folder(spark, f"clean_{name}")
    result = clean_table(spark, data_dir, name, out, strict)
    return read_back(spark, result.cleaned_path)


def clean_order_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Retype the order day to a DATE, keeping every raw row, and write the cleaned table."""
    return _clean_job(spark, data_dir, "order_rows", output_dir, strict)


def clean_user_actions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Retype action times to UTC TIMESTAMPs (microseconds kept) and write the cleaned log."""
    return _clean_job(spark, data_dir, "user_actions", output_dir, strict)


def clean_shoppers(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Retype shoppers' birth dates to DATEs and write the cleaned user dimension."""
    return _clean_job(spark, data_dir, "shoppers", output_dir, strict)


def clean_campaigns(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    strict: bool = False) -> DataFrame:
    """Retype campaign start and end dates to DATEs and write the cleaned campaigns."""
    return _clean_job(spark, data_dir, "campaigns", output_dir, strict)


def clean_calendar_days(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Retype calendar days to DATEs with their ISO text and write the cleaned calendar."""
    return _clean_job(spark, data_dir, "calendar_days", output_dir, strict)


def clean_all(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False) -> str:
    """Clean every table into ``output_dir`` (tables without text dates are copied as they are)."""
    for name in RAW_SCHEMAS:
        if name in TEXT_COLUMNS:
            clean_table(spark, data_dir, name, output_dir, strict)
        else:
            write_parquet(read_raw(spark, data_dir, name), f"{output_dir.rstrip('/')}/{name}")
    return output_dir
