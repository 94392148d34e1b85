"""The corpus tables, and helpers shared by the operators over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``{data_dir}/{name}.parquet``, a file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels no model may see; a NULL id is held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_share(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of the keys, always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(1 << 30) * share
