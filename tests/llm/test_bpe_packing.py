"""Token ids against the public tokenizer libraries, on texts made up for the test and on the corpus."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, packing
from shoplens.llm.wordhash import utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  ", "a", " a", "a ", "don't", "'s", "it's 'street' ''s we'll we'LL 'd'd", "x\n\ny \n z\t\tq", "é ü ß 漢字かな 🙂🙂",
       "  a b​c", "12ab½ Ⅷ", "<|endoftext|> <|endoftext|>", "a'\n's", "é éé",
       "the" * 3000, "ab" * 700 + " " * 900, "\x00\x1c\x1d x", "'", "they'", "'l 'll'l 'r"]


@pytest.fixture(scope="module")
def library():
    encoder = bpe.Encoder(bpe.read_ranks())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def _encoded(encoder, texts):
    ids, first = encoder.encode(*utf8(pa.array(texts, pa.string())))
    return [ids[a:b].tolist() for a, b in zip(first, first[1:])]


def test_ids_match_the_library(library, data_root):
    rnd = random.Random(3)
    letters = "  \n\t'''stmdrevl.,AZ09éß漢🙂 "
    noise = ["".join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(3000)]
    corpus = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"]).column(0).to_pylist()
    encoder = bpe.Encoder(bpe.read_ranks())
    for texts in (ODD, noise, corpus[:500], corpus[500:], ODD):
        got = _encoded(encoder, texts)
        for text, ids in zip(texts, got):
            assert ids == library.encode_ordinary(text or ""), repr(text[:80])


def test_words_whose_power_sums_agree(library):
    # A letter pattern in which sums weighted by powers of any one base agree modulo 2^64.
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    both = [pattern, pattern.translate(str.maketrans("ab", "ba"))]
    assert _encoded(bpe.Encoder(bpe.read_ranks()), both) == [library.encode_ordinary(t) for t in both]


def test_round_trip_and_nulls(spark, library):
    rows = [(i, t) for i, t in enumerate([*ODD, None])] + [(None, "no id"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    ranks = bpe.read_ranks()
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    assert sorted(bytes(r.decoded).decode() for r in got) == sorted(t or "" for _, t in rows)
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_pieces_cover_each_document_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*ODD, None, "some words " * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, bpe.read_ranks()).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ids = [x for r in own for x in struct.unpack(f"<{r.length}I", r.ids)]
        assert ids == want
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in own)
        assert {r.doc_tokens for r in own} == {len(want)}
    assert packing.pack(docs.limit(0), bpe.read_ranks()).count() == 0
