"""Token counts against the public tokenizer library, on texts made up for the test and on the corpus."""

import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import token_counts
from shoplens.llm.bpe import read_ranks

ODD = ["", " ", "a", "don't DON'T we're we'r we'ree 's's ''s !'s they'll they'l 'l 've' 'v", "x\n\ny\t\x0bz", "123 4 ½Ⅷ", "é É é ΑΣ ΣΑΣ İI",
       "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext", "'", "'r", "漢字かな 🙂🙂 --- ...!?", "aaaaaaa aaa aaaa",
       "the" * 900, "ab" * 700 + " " * 900 + "z" * 300, "\x00\x1c\x1d\x85x  y​z"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def counter():
    return token_counts.Counter(read_ranks(name="word_bpe_49k.json"))


def _expected(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _noise(alphabet, count, longest, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(alphabet, k=rnd.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("texts", [
    ODD, _noise("  \n''''stmdrevl.,AZ09éß漢🙂", 4000, 40, 3), _noise("ab", 2000, 30, 4), _noise("theinaros", 4000, 30, 5)],
    ids=["odd", "marks", "repeats", "letters"])
def test_counts_match_the_library(library, counter, texts):
    wrong = [(t, got, want) for t, got, want in zip(texts, counter.counts(pa.array(texts)).tolist(), _expected(library, texts)) if got != want]
    assert not wrong, wrong[:5]


def test_corpus_and_forgotten_states(library, data_root, monkeypatch):
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"]).column(0).to_pylist()
    monkeypatch.setattr(token_counts, "MOST_STATES", 1000)
    monkeypatch.setattr(token_counts, "WORDS_AT_ONCE", 1 << 12)
    counter = token_counts.Counter(read_ranks(name="word_bpe_49k.json"))
    assert counter.counts(pa.array(texts)).tolist() == _expected(library, texts)


def test_a_character_of_each_kind(library, counter):
    # Characters that this Python's Unicode version doesn't know may be known to the library.
    texts = [f"a{chr(c)}b" for c in range(0x3100) if unicodedata.category(chr(c)) != "Cn"]
    got = counter.counts(pa.array(texts))
    assert (got == np.array(_expected(library, texts))).mean() > 0.999


def test_rows_nulls_and_limit(spark, library):
    rows = [(i, t) for i, t in enumerate([*ODD, None])] + [(None, "no id"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = token_counts.count_tokens(docs, read_ranks(name="word_bpe_49k.json"), limit=5).collect()
    want = [(i, len((t or "").encode()), n, n > 5) for (i, t), n in zip(rows, _expected(library, [t for _, t in rows]))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert token_counts.count_tokens(docs.limit(0), read_ranks(name="word_bpe_49k.json")).count() == 0
