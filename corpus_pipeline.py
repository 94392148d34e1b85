"""From raw documents to training sequences, in stages that each pass a table on to the next.

``STAGES`` lists them in order.  A stage takes the session, the documents that
its predecessor kept, and the folder of the corpus tables.  All stages but the
last return the columns they were given, so any of them can be left out or
repeated:

1. quality: documents that the classifier rejects go.
2. site lines: lines that recur across a site go, the documents stay.
3. near copies: one document of each group stays.
4. secrets: passwords, keys and random strings are masked.
5. packing: token sequences that never cross documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, jaccard, packing, quality_model, secrets, site_lines
from shoplens.llm.corpus import read_table
from shoplens.session import stored


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with n_chars, where there is one, counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score well enough with a classifier learned from ``labels``."""
    return quality_model.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across their source."""
    return _with_text_of(site_lines.drop_site_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return _with_text_of(secrets.redact(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token sequences of all documents."""
    return packing.pack(docs, bpe.read_ranks())


STAGES = [
    ("quality", drop_poor_documents),
    ("site lines", drop_recurring_lines),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
