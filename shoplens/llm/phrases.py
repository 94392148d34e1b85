"""Phrases of two to four words that occur together more often than their parts suggest, per language.

Texts are parsed into chunks that depend on their words only: a chunk ends where
the hash of a window of words meets a condition, and the next one starts with
that window.  Copied passages are thus cut alike wherever they stand, so each
different chunk is kept once, with its frequency in the parse, and phrases are
counted inside the different chunks, weighted by it.  Chunks overlap by a window,
so each phrase lies whole in a chunk; one that starts in a window which the next
chunk begins with is counted there only.

Counting goes from short phrases to long ones.  A phrase occurs no more often
than its parts, so longer phrases are only sent on where all their parts are
frequent.  Tasks know the frequent ones from a bit map of fixed size: a bit set
by another phrase costs some needless counting, never a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.llm.wordhash import mix, pieces, span_hashes, spans, utf8, words
from shoplens.session import stored

LONGEST = 4
WINDOW = LONGEST - 1        # words by which chunks overlap
CHUNK_WORDS = 32            # words from one chunk to the next, on average
MAP_BITS = 1 << 26          # of the map of frequent phrases
PIECE = 4 << 20             # bytes of text that are counted together

BREAKS = b".,;:!?\n\x0b\x0c\r"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IN_WORD = ~IS_BREAK & ~np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FACTORS = mix(np.arange(1, LONGEST + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _text_column(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column of the byte spans data[starts:ends]."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[spans(starts, ends - starts)])) \
        .cast(pa.string())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each text, and whether a chunk is the last of its text."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            data, offsets = utf8(batch.column("text"))
            data = LOWER[data]
            starts, ends, first = words(data, offsets, IN_WORD)
            hashes = span_hashes(data, starts, ends)
            rolled = np.zeros(max(0, len(hashes) - WINDOW + 1), np.uint64)
            for k in range(WINDOW):
                rolled += hashes[k:k + len(rolled)] * _FACTORS[k]
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            begin = np.flatnonzero(mix(rolled) % np.uint64(CHUNK_WORDS) == 0)
            begin = begin[text[begin] == text[begin + WINDOW - 1]]  # the window lies in one text
            begin = np.union1d(begin, first[:-1][np.diff(first) > 0])
            last = np.diff(text[begin], append=-1) != 0
            end = np.where(last, first[text[begin] + 1], np.append(begin[1:], 0) + WINDOW)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text[begin])), _text_column(data, starts[begin], ends[end - 1]), pa.array(last)],
                ["lang", "chunk", "last"])


def _count(batches: Iterator[pa.RecordBatch], sizes: Sequence[int], part: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, key, times) of the phrases of ``sizes`` words whose ``part``-word parts are all in the map ``frequent``."""
    for whole in batches:
        for batch in pieces(whole, "chunk", PIECE):
            data, offsets = utf8(batch.column("chunk"))
            starts, ends, first = words(data, offsets, IN_WORD)
            chunk = np.repeat(np.arange(batch.num_rows), np.diff(first))
            # Words are numbered by the run without a break that they stand in.
            run = np.cumsum(IS_BREAK[data])[starts] + chunk
            owned = first[1:] - np.where(batch.column("last").to_numpy(zero_copy_only=False), 0, WINDOW)
            owned = np.arange(len(starts)) < owned[chunk]
            hashes = span_hashes(data, starts, ends)
            # The words with one blank after each.
            data = data[np.minimum(spans(starts, ends - starts + 1), len(data) - 1)]
            ends = np.cumsum(ends - starts + 1) - 1
            data[ends] = 32
            starts = np.append(0, ends[:-1] + 1)
            names, edges = utf8(batch.column("lang"))
            lang = span_hashes(names, edges[:-1], edges[1:])[chunk]
            times = batch.column("times").to_numpy()[chunk]

            def keys(size: int) -> np.ndarray:
                """The key of the phrase of ``size`` words from each word on."""
                key = lang[:max(0, len(lang) - size + 1)] + np.uint64(size)
                for k in range(size):
                    key = key + hashes[k:k + len(key)] * _FACTORS[k]
                return mix(key)

            if frequent is not None:
                place = keys(part) % np.uint64(MAP_BITS)
                known = (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
            for size in sizes:
                key = keys(size)
                whole_phrase = owned[:len(key)] & (run[:len(key)] == run[size - 1:])
                if frequent is not None:
                    for k in range(size - part + 1):
                        whole_phrase &= known[k:k + len(key)]
                at = np.flatnonzero(whole_phrase)
                key, example, which = np.unique(key[at], return_index=True, return_inverse=True)
                example = at[example]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(chunk[example])), _text_column(data, starts[example], ends[example + size - 1]),
                     pa.array(key.view(np.int64)), pa.array(np.bincount(which, times[at], len(key)).astype(np.int64))],
                    ["lang", "phrase", "key", "times"])


def _frequent_map(phrases: DataFrame) -> np.ndarray:
    """The bit map of the phrases' keys."""
    place = F.pmod("key", F.lit(MAP_BITS))  # the key's lowest bits, whatever its sign
    found = (phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(MAP_BITS // 64, np.uint64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) of all phrases of up to four words that occur ``least`` times, and (lang, n), all words."""
    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_parse, "lang string, chunk string, last boolean")
    chunks = stored(parsed.groupBy("lang", "chunk", "last").agg(F.count(F.lit(1)).alias("times")), "phrase-chunks")

    def counted(sizes: Sequence[int], part: int = 0, of: DataFrame | None = None) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(None if of is None else _frequent_map(of))
        rows = chunks.mapInArrow(lambda batches: _count(batches, sizes, part, shared.value), "lang string, phrase string, key long, times long")
        return rows.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("times").alias("f"))

    single = stored(counted([1]), "phrase-words")
    totals = single.groupBy("lang").agg(F.sum("f").alias("n"))
    single = single.filter(F.col("f") >= least)
    pairs = stored(counted([2], 1, single).filter(F.col("f") >= least), "phrase-pairs")
    longer = counted([3, 4], 2, pairs).filter(F.col("f") >= least)
    found = single.unionAll(pairs).unionAll(longer).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "f")
    return stored(found, "phrases"), totals


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, k: int = 2000, least: int = 30, covered_percent: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``k`` best phrases of each language.

    ``docs`` has text and lang; other columns are ignored.  A NULL lang is
    ``und``, and a NULL or blank text has no words.  Words are lower-cased (A-Z)
    and parted by blanks and tabs; no phrase spans a mark of ``BREAKS``.  Phrases
    have two to four words and occur ``least`` times or more (a), overlapping and
    repeated texts counted each time.  Cut in two, a phrase whose parts occur l
    and r times scores floor(2,000,000 a / (l + r)); its lowest-scoring cut counts,
    the first of equal ones.  A phrase that stands inside a longer one in
    ``covered_percent`` of its occurrences or more is left to that one.  Equal
    scores rank by a, then by phrase.
    """
    found, totals = phrase_counts(docs, least)
    phrases = found.filter("size > 1").withColumn("words", F.split("phrase", " "))
    inner = (phrases.filter("size > 2").select("lang", "f", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("width"))
             .select("lang", "f", "words", "width", F.explode(F.expr("sequence(1, size - width + 1)")).alias("at"))
             .groupBy("lang", _part(F.col("at"), F.col("width")).alias("phrase")).agg(F.max("f").alias("longer")))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    exact = "decimal(25,0)"
    score = F.expr(f"cast(f as {exact}) * 2000000 div (cast(l as {exact}) + cast(r as {exact}))")
    scored = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
              .select("lang", "phrase", "f", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size")).alias("right"))
              .join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .groupBy("lang", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer").cast(exact) * 100 < F.col("f").cast(exact) * covered_percent)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("f"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
