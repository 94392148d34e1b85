"""Collocations against plain counting of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import phrases


def _expected(rows, k, least, covered):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^ \t]+", piece)
            n[lang] += len(own)
            f.update((lang, tuple(own[i:i + size])) for size in range(1, 5) for i in range(len(own) - size + 1))
    frequent = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in frequent.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                longer[lang, p[i:i + size]] = max(longer[lang, p[i:i + size]], a)
    out = []
    for lang in n:
        scored = []
        for (_, p), a in ((key, a) for key, a in frequent.items() if key[0] == lang and 100 * longer[key] < covered * a):
            score, cut = min((2_000_000 * a // (f[lang, p[:c]] + f[lang, p[c:]]), c) for c in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[lang, p[:cut]], f[lang, p[cut:]]))
        out += [(lang, r + 1, p.decode(), -a, left, right, n[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_against_plain_counting(spark):
    rnd = random.Random(7)
    vocabulary = ["the", "The", "a", "of", "été", "漢字", "x-y", "rain", "fall", "(big", "data)", " "]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ! ", "\r\n"]
    rows = [("".join(rnd.choice(vocabulary) + rnd.choice(gaps) for _ in range(rnd.choice([5, 30, 200]))), rnd.choice(["en", "en", "fr", None])) for _ in range(300)]
    rows += [rows[0]] * 40 + [("a a a a a a a a a a", "en"), ("", "en"), (None, "fr"), (" .,. ", None), ("word", "de"), ("of rain " * 900, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash"))
    got = sorted(map(tuple, phrases.collocations(docs, 150, 10).collect()))
    assert got == _expected(rows, 150, 10, 80)
    assert {r[1] for r in got} == set(range(1, 151))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
