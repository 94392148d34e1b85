"""Packing by power-of-two decomposition: training sequences that never cross documents.

A document's tokens, closed by an end token, are cut into as many full
sequences as they fill, and the rest into pieces whose lengths are the binary
digits of what is left.  Each piece is a sequence of its own.  Sequences of
one length form a bucket, from which a trainer draws whole batches, so nothing
is padded and no attention runs from one document into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import binary_column, encoder, read_ranks
from shoplens.llm.corpus import read_table
from shoplens.llm.wordhash import pieces, utf8


def binary_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, length) of each piece, the longest first; ``longest`` is a power of two."""
    powers = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    counts = (tokens[:, None] & powers) > 0
    counts = counts.astype(np.int64)
    counts[:, 0] = tokens // longest
    flat = counts.reshape(-1)
    return np.repeat(np.repeat(np.arange(len(tokens)), len(powers)), flat), np.repeat(np.tile(powers, len(tokens)), flat)


def pack(docs: DataFrame, rank_file: bytes, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset, bucket.

    ``docs`` has doc_id (long) and text.  ``start`` counts the document's
    tokens before the piece, ``doc_tokens`` all of them with ``end_id`` at the
    end.  ``ids`` are little-endian unsigned 32-bit integers; ``bucket`` is the
    binary logarithm of ``length``.  A NULL or empty text is the end token
    alone.  Repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                ids, first = encoder(shared.value).encode(*utf8(batch.column("text")))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                tokens = np.diff(first) + 1
                document, length = binary_lengths(tokens, longest)
                ends = np.concatenate(([0], np.cumsum(length)))
                begin = np.cumsum(tokens) - tokens
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(document)), pa.array(ends[:-1] - begin[document]),
                     pa.array(length), pa.array(tokens[document]), binary_column(ids, ends * 4)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
                             "bucket": F.log2("length").cast("int")})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all ``documents``, with a checksum of their ids."""
    return pack(read_table(spark, data_dir, "documents"), read_ranks()) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                "bucket")
