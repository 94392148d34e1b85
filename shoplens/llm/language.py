"""Language of a text by words first, backing off to character n-grams.

Each word the model knows adds its log frequency in every language.  A word
it doesn't know is judged by its character n-grams: the longest ones that the
model has seen, and progressively shorter ones while there are none.  The
model comes from a bounded sample of labelled documents; the words of that
sample are counted by Spark.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import held_out, read_table, sample_share

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
REMEMBERED_WORDS = 400_000  # a worker forgets unseen words beyond these and judges them anew
UNDETERMINED = "und"


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each key in each language."""
    if not counts:
        return {}
    table = np.array(list(counts.values()))
    table = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    return dict(zip(counts, table))


class LanguageModel:
    """Languages, and the log frequencies of words and character n-grams in each."""

    def __init__(self, word_counts: list[tuple[str, str, int]]):
        self.languages = sorted({language for language, _, _ in word_counts})
        place = {language: k for k, language in enumerate(self.languages)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place)))
        grams = [defaultdict(lambda: np.zeros(len(place))) for _ in range(LONGEST_GRAM)]
        for language, word, count in word_counts:
            words[word][place[language]] += count
            for n in range(1, LONGEST_GRAM + 1):
                for gram, times in Counter(self.grams(word, n)).items():
                    grams[n - 1][gram][place[language]] += times * math.sqrt(count)
        self.words = _log_frequencies(words)
        self.by_length = [_log_frequencies(g) for g in grams]

    @staticmethod
    def grams(word: str, n: int) -> list[str]:
        padded = f" {word} " if n > 1 else word
        return [padded[i:i + n] for i in range(len(padded) - n + 1)]

    def back_off(self, word: str) -> np.ndarray:
        """Mean log frequency of the longest n-grams of ``word`` that are known; zeros if none is."""
        for n in range(LONGEST_GRAM, 0, -1):
            known = self.by_length[n - 1]
            found = [known[gram] for gram in self.grams(word, n) if gram in known]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


class _Judge(dict):
    """Word -> row of ``rows``; words met for the first time are judged and remembered.  Row 0 is for no letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)
        self.start()

    def start(self) -> None:
        self.clear()
        self.used = 1
        for word, logs in self.model.words.items():
            self._add(word, logs)

    def _add(self, word: str, logs: np.ndarray) -> int:
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[self.used] = logs
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def __missing__(self, word: str) -> int:
        if not any(c.isalpha() for c in word):
            return 0
        return self._add(word, self.model.back_off(word))

    def predict(self, text: str | None) -> tuple[str, float]:
        rows = np.array(list(map(self.__getitem__, WORD.findall((text or "").lower()))), np.int64)
        if not self.model.languages or not rows.any():
            return UNDETERMINED, 0.0
        logs = self.rows[rows].sum(axis=0, dtype=np.float64)
        if self.used > REMEMBERED_WORDS:
            self.start()
        best = int(np.argmax(logs))
        return self.model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def fit_language_model(docs: DataFrame, docs_per_language: int = 2000, words_per_language: int = 25_000) -> LanguageModel:
    """A model of all languages in ``docs`` (doc_id, text, lang).

    It learns from about ``docs_per_language`` documents of each language, and
    keeps each one's ``words_per_language`` commonest words, so a rare language
    is learned like any other; rows without text or lang don't count.
    """
    docs = docs.filter("text is not null and lang is not null")
    shares = docs.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(docs_per_language) / F.count(F.lit(1))).alias("share"))
    counts = (docs.join(shares, "lang").filter(sample_share(F.col("doc_id"), F.col("share")))
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
              .groupBy("lang", "word").count())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    kept = counts.withColumn("place", place).filter(F.col("place") <= words_per_language).orderBy("lang", "place")
    return LanguageModel([(r["lang"], r["word"], r["count"]) for r in kept.collect()])


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """struct(lang_pred, score) of a text column.

    ``score`` is the share of the predicted language in the likelihoods of
    all.  NULL, empty and letterless texts, and any text if the model has no
    language, are ``und`` with score 0.  Ties go to the first language by name.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.words, model.by_length))
    judges: list[_Judge] = []

    def predict(texts: pa.Array) -> pa.Array:
        if not judges:
            known = LanguageModel([])
            known.languages, known.words, known.by_length = shared.value
            judges.append(_Judge(known))
        found = [judges[0].predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(spark, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
