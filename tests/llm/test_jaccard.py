"""Near copies against a brute-force comparison of all pairs, on rows made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import jaccard

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, width):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = WORDS.findall((text or "").translate(fold))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _brute_force(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def _corpus(seed):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ÜBER", "a b"]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two\n", "x" * 5000]
    passage = " ".join(rnd.choices(vocabulary, k=25))
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([4, 9, 12, 30, 60, 150, 400]))
        for _ in range(rnd.choice([1, 2, 6, 12])):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2, 5])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy) + (" " + passage if rnd.random() < 0.2 else ""))
    rnd.shuffle(texts)
    return list(enumerate(texts, start=7))


@pytest.mark.parametrize("width,percent,block", [(3, 90, 1024), (5, 80, 1024), (3, 90, 5)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    rows = _corpus(width * block)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard.near_duplicate_groups(docs, width, percent).collect()}
    assert got == _brute_force(rows, width, percent)


def test_odd_rows(spark):
    text = "the same words again and again in one line of text"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None), (5, text.upper())],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in jaccard.near_duplicate_groups(docs, 3, 90).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3)]
    assert jaccard.near_duplicate_groups(docs.limit(0), 3, 90).count() == 0


def test_every_fragment_count_leaves_a_shared_signature():
    # Two sets at the threshold share a signature whatever their size.
    import numpy as np
    rnd = np.random.default_rng(5)
    for n in (6, 9, 10, 19, 20, 40, 90, 333, 1000, 5000):
        for percent in (80, 90):
            for _ in range(20):
                x = np.unique(rnd.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
                cut = (100 - percent) * len(x) // 100
                y = np.delete(x, rnd.choice(len(x), cut, replace=False))
                assert cut == 0 or set(jaccard.signatures(x, percent)) & set(jaccard.signatures(y, percent))


def test_one_document_of_each_group_stays(spark):
    text = "the same words again and again in one line of text"
    docs = spark.createDataFrame([(4, text), (9, text), (2, "another text"), (1, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in jaccard.keep_one_of_each_group(docs).collect()) == [1, 2, 4]


def test_different_texts_stay_whatever_their_ids(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    rows = [(None, first), (None, second), (None, second.upper()), (None, third), (7, third), (None, " "), (None, None),
            (5, "one text"), (5, "quite another"), (5, "quite another"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text if r.text is None else r.text.lower()) for r in jaccard.keep_one_of_each_group(docs).collect()]
    want = [(None, first), (None, second), (7, third), (None, " "), (None, None), (5, "one text"), (5, "quite another"), (5, "")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_overlaps_are_summed_over_fragments(monkeypatch):
    import numpy as np
    rnd = np.random.default_rng(8)
    sets = [np.unique(rnd.integers(0, 300, n)).astype(np.uint64) for n in (0, 5, 90, *[150] * 30)]
    fragments = []
    count_pairs = jaccard._shared_by_pair
    monkeypatch.setattr(jaccard, "FRAGMENT_WIDTH", 20)
    monkeypatch.setattr(jaccard, "_shared_by_pair", lambda *a: fragments.append(len(set(a[0]))) or count_pairs(*a))
    for some in (sets, sets[:12]):  # n-grams in many sets, and in few only
        got = jaccard._overlaps(np.concatenate(some), np.repeat(np.arange(len(some)), [len(x) for x in some]), len(some))
        for a, x in enumerate(some):
            assert all(got[a, b] == len(np.intersect1d(x, y)) for b, y in enumerate(some) if a != b)
    assert len(fragments) > 10 and max(fragments) == 20


def test_copies_of_a_text_sign_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(text,)] * 50 + [("another text",), ("",), (None,)], "text string")
    got = [(r.set_id, r.signature) for r in jaccard._signed_sets(rows, 3, 90).collect()]
    assert len(got) == len(set(got))
    assert len({set_id for set_id, _ in got}) == 2


def test_signatures_are_shuffled_once(spark):
    rows = spark.createDataFrame([("one text",), ("another text",)], "text string")
    by_signature = jaccard._signed_sets(rows, 3, 90).groupBy("signature").count()
    assert by_signature._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("sizes", [(980, 1020, 1100), (2000, 2040, 2300), (4000, 4090, 4600), (8100, 9000)])
def test_profiles_tell_long_texts_apart_and_keep_near_copies_together(sizes):
    """Sets that share a signature, of sizes around a change of the profile's width: only near copies are connected."""
    rnd = np.random.default_rng(5)
    sets = []
    for size in sizes * 5:
        one = rnd.integers(0, 1 << 64, size, dtype=np.uint64)
        longer = np.concatenate([one[size // 20:], rnd.integers(0, 1 << 64, size // 7, dtype=np.uint64)])
        sets += [np.sort(one), np.sort(longer)]
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    batch = pa.RecordBatch.from_pydict({
        "signature": [7] * len(sets), "set_id": order, "n_shingles": [len(sets[i]) for i in order],
        "profile": [jaccard._profile(sets[i]) for i in order]})
    edges = {tuple(sorted((a, b))) for out in jaccard._candidates(iter([batch]), 80) for a, b in zip(*out.to_pydict().values())}
    assert edges == {(i, i + 1) for i in range(0, len(sets), 2)}


def test_only_texts_with_a_possible_copy_are_sent_to_be_compared(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id) as text", "xxhash64(concat('text ', id)) as text_hash")
    members = rows.filter("doc_id % 500 = 0").select("text_hash")
    sent = {r.doc_id for r in jaccard._listed(rows, members).collect()}
    assert sent >= set(range(0, 5000, 500)) and len(sent) < 30
