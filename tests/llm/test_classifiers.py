"""Language and quality on held-out documents, and on odd rows made up for the test."""

import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language, quality_model


def test_languages_of_held_out_documents(spark, data_root):
    want = {r["doc_id"]: r["lang"] for r in
            pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = language.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(want)
    judged = [r.lang_pred == want[r.doc_id] for r in rows if r.held_out and want[r.doc_id]]
    assert np.mean(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_languages_and_no_labels(spark):
    # Made-up words: 250 languages, the last with a single document among many of the first.
    rows = [(i, f"wa{i % 249}a wb{i % 249}b", f"l{i % 249}") for i in range(1000)] + [(5000, "zufo kyri", "rare"), (5001, "zufo kyri", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, words_per_language=2)
    found = docs.filter("lang is null").select(language.language_of(spark, model).alias("f")).first()
    assert found.f.lang_pred == "rare"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = unlabelled.select(language.language_of(spark, language.fit_language_model(unlabelled)).alias("f")).distinct().collect()
    assert [tuple(r.f) for r in found] == [("und", 0.0)]


def test_quality_of_held_out_documents(spark, data_root):
    want = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pylist()}
    rows = quality_model.document_quality(spark, f"{data_root}/sf0.1").collect()
    good = [r.score for r in rows if r.held_out and want.get(r.doc_id) == 1]
    bad = [r.score for r in rows if r.held_out and want.get(r.doc_id) == 0]
    wins = np.mean(np.array(good)[:, None] > np.array(bad)[None, :])
    print("area under the curve", wins, "kept good", np.mean(np.array(good) >= 0.3), "kept bad", np.mean(np.array(bad) >= 0.3))
    assert wins > 0.97
    assert np.mean(np.array(good) >= 0.3) > 0.98


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", None),
            (5, "12 ½ !!", "en"), (None, "the dog", None), (1, "the cat and the dog", "en"), (7, "漢字", None), (8, "the " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = language.fit_language_model(docs)
    found = docs.select("doc_id", language.language_of(spark, model).alias("f")).select("doc_id", "f.*").collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und", "en", "en", "en", "en"]
    assert found[0].score > 0.5 and found[2].score == 0
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    trained = quality_model.fit_quality_model(docs, labels)
    scores = [r[0] for r in docs.select(quality_model.quality_score(trained)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert scores[2] == pytest.approx(scores[3])
    nothing = quality_model.fit_quality_model(docs.limit(0), labels)
    assert {r[0] for r in docs.select(quality_model.quality_score(nothing)).collect()} == {0.5}
    assert docs.limit(0).select(quality_model.quality_score(trained)).count() == 0
    assert language.fit_language_model(docs.limit(0)).languages == []


def test_gradients():
    rnd = np.random.default_rng(1)
    first, labels = np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 1.0])
    x = rnd.normal(size=(9, 5))
    weights = [rnd.normal(size=s) for s in [(6, 4), (4, 3), (4, 3), (3,), (5,)]]

    def loss():
        p = quality_model._forward(tuple(weights), x, first)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for w, gradient in zip(weights, quality_model._gradients(tuple(weights), x, first, labels)):
        for at in np.ndindex(w.shape):
            w[at] += 1e-5
            up = loss()
            w[at] -= 2e-5
            down = loss()
            w[at] += 1e-5
            assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_counting_passages_needs_little_memory():
    data = np.frombuffer(b"Some plain words, made up to fill a text. " * 50_000, np.uint8)
    offsets = np.array([0, 700, 700, len(data)])
    quality_model.passage_features(data[:100], np.array([0, 100]))
    tracemalloc.start()
    features, first = quality_model.passage_features(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist()[:3] == [0, 2, 3] and len(features) == first[-1]
    assert peak < 40 * len(data)
