"""The corpus pipeline on rows made up for the test, the password included."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(3)
    words = "the river town old was stone and its house light over of green road with".split()
    good = [". ".join(" ".join(rnd.choices(words, k=12)).capitalize() for _ in range(8)) + "." for _ in range(60)]
    poor = [" ".join(rnd.choices(["$$", "##", "%|%", "<>", "&&*"], k=90)) for _ in range(60)]
    texts = [f"Share this page\n{t}" for t in good] + poor + [f"Share this page\n{good[1]} password=abcdefgh1234"]
    rows = [(i, t, "en", "site", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.filter("n_chars <> length(text)").count() == 0
        kept.append({r.doc_id: r.text for r in docs.collect()})
    quality, lines, copies, secrets = kept
    assert set(quality) == {*range(60), 120}
    assert set(lines) == set(quality) and not any("Share this page" in t for t in lines.values())
    assert set(copies) == set(range(60))
    assert secrets == copies
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(60))
    assert corpus_pipeline.mask_secrets(spark, spark.createDataFrame([(1, texts[-1])], "doc_id long, text string"), "") \
        .first().text.endswith("[SECRET]")


def test_empty_and_missing_values(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0)], schema)
    for docs, most in ((odd, 3), (odd.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path)).cache()
            assert docs.count() <= most
            assert most == 0 or docs.count() > 0
