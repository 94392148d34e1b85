"""Lines that recur across the pages of a site: removing them, and judging what is left.

Both operators work on one table: how many different pages of a host contain
each line.  Exact copies of a page count once, so a page that was copied often
doesn't turn its own lines into boilerplate.  Counts combine before they are
shuffled, and only hashes are.  A host can have no more than (lines per page /
ratio) boilerplate lines, so they fit one row per host, which goes back to the
texts by an ordinary join on the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
SITE_SHARE = 0.015  # see boilerplate_lines


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def line_key(line: Column) -> Column:
    """Hash of a line without its case and outer blanks; NULL for a blank line."""
    plain = F.lower(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    return F.when(plain != "", F.xxhash64(plain))


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n", -1)


def boilerplate_lines(docs: DataFrame, ratio: float = SITE_SHARE, min_pages: int = 5) -> DataFrame:
    """(host, boilerplate): the keys of lines on more than ``ratio`` of a host's pages, and on ``min_pages`` at least.

    ``docs`` has source and text; ``host`` is a hash of source, so that NULL is a host too.

    Few notices are on every page: most belong to one section or one template,
    so to a few percent of a large site.  Short ordinary lines ("Yes.") recur
    by chance, on up to about one percent.  The default of 1.5 percent lies between.
    On small hosts ``min_pages`` decides.
    """
    pages = docs.filter("text is not null").select(F.xxhash64("source").alias("host"), F.xxhash64("text").alias("page"), "text")
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("total"))
    keys = F.array_distinct(F.filter(F.transform(_lines(), line_key), lambda k: k.isNotNull()))
    counts = (pages.select("host", "page", F.explode(keys).alias("line"))
              .groupBy("host", "line").agg(F.count_distinct("page").alias("n_pages"))
              .filter(F.col("n_pages") >= min_pages))
    found = counts.join(totals, "host").filter(F.col("n_pages") > ratio * F.col("total"))
    return found.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def with_boilerplate(docs: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """``docs`` with the column _boilerplate: the line keys to drop from each row, or NULL."""
    found = stored(boilerplate_lines(docs, ratio, min_pages), "site-lines").toDF("_host", "_boilerplate")
    return docs.withColumn("_host", F.xxhash64("source")).join(found, "_host", "left").drop("_host")


def drop_site_lines(docs: DataFrame, ratio: float = SITE_SHARE, min_pages: int = 5) -> DataFrame:
    """``docs`` without the boilerplate lines of their host, and the column lines_removed.

    ``docs`` has text and source; other columns stay, an older lines_removed is
    replaced.  A line is boilerplate if more than ``ratio`` of its host's
    different pages contain it, and ``min_pages`` at least.  Blank lines stay.
    NULL texts stay NULL, and NULL is a host like any other.
    """
    kept = F.filter(_lines(), lambda line: ~F.coalesce(F.array_contains("_boilerplate", line_key(line)), F.lit(False)))
    rows = with_boilerplate(docs, ratio, min_pages).withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    return rows.withColumns({
        "lines_removed": F.coalesce(F.size(_lines()) - F.size("_kept"), F.lit(0)),
        "text": F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")),
    }).drop("_kept", "_boilerplate")


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the boilerplate lines of their source: doc_id, source, text, lines_removed."""
    return drop_site_lines(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "lines_removed")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in windows of ``REPEAT_WORDS`` words that occur twice or more."""
    windows = F.when(F.size(words) >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(by_hash: Column) -> Column:
        twice = F.filter(by_hash, lambda w, i: F.coalesce(F.get(by_hash, i - 1)["h"] == w["h"], F.lit(False))
                         | F.coalesce(F.get(by_hash, i + 1)["h"] == w["h"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        let(F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at")))), repeated)).otherwise(0))


def judge_documents(docs: DataFrame, ratio: float = SITE_SHARE, min_pages: int = 5, min_words: int = 20,
                    max_repeated: int = 30, min_left: int = 50) -> DataFrame:
    """Line and word rules for every document of ``docs`` (doc_id, text, source).

    Counts n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one) and n_repeat_words (words in 8-word windows found
    twice or more).  ``base_failed``: fewer than ``min_words`` words, or more
    than ``max_repeated`` percent of them repeated.  ``words_left`` counts the
    words outside lines that recur on the host (see ``boilerplate_lines``); a
    document is ``kept`` if it didn't fail and isn't depleted, with
    ``min_words`` words and ``min_left`` percent of them left.  NULL and empty
    texts have no words.  There is one row per row of ``docs``.
    """
    rows = with_boilerplate(docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")), ratio, min_pages)
    lines = F.filter(_lines(), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    removed = F.when(F.col("_boilerplate").isNull(), 0).otherwise(F.aggregate(
        F.filter(_lines(), lambda line: F.coalesce(F.array_contains("_boilerplate", line_key(line)), F.lit(False))),
        F.lit(0), lambda n, line: n + F.size(_words(line))))
    # split also cuts at line breaks, so words of lines and words of the text are the same.
    counted = rows.select(
        "doc_id",
        let(_words(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), _words_in_repeats(words).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        removed.cast("long").alias("removed"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("removed")
    return (counted.select("doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "removed")
            .withColumns({"base_failed": failed, "words_left": left})
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= min_words)
                        & (100 * F.col("words_left") >= min_left * F.col("n_words"))).drop("removed"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line and word rules applied to all ``documents``."""
    return judge_documents(read_table(spark, data_dir, "documents"))
