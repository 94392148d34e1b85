"""Site lines and document rules against plain Python, on rows made up for the test."""

import random
import re

import pyarrow.parquet as pq

from shoplens.llm import site_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def _check(rows, want):
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got in want[r.doc_id]
        assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert not (r.base_failed and r.kept)


def test_counts_match_plain_python(spark, data_root, odd_dir):
    rnd = random.Random(2)
    made = [None, "", "\n\n", " a\n\ta \nA", "é|ü é|ü\x0b#\x85x", "w " * 3000, "a b c d e f g h a b c d e f g h i"]
    made += [" ".join(rnd.choices("abc\n", k=rnd.randrange(60))) for _ in range(60)]
    rows = list(enumerate(made)) + [(None, "x y"), (3, "again and again")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, source string, kept int")
    want = {}
    for i, t in rows:
        want.setdefault(i, set()).add(_counts(t))
    got = site_lines.judge_documents(docs).collect()
    assert len(got) == len(rows)
    _check(got, want)
    want = {}
    for r in pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        want.setdefault(r["doc_id"], set()).add(_counts(r["text"]))
    _check(site_lines.document_verdicts(spark, odd_dir).collect(), want)
    assert site_lines.judge_documents(docs.limit(0)).count() == 0


def test_lines_on_many_pages_of_one_host_go(spark):
    # Made-up pages: a banner on every page of site a and one page of b, and a page of a copied 50 times.
    rows = [(i, f"Banner  text\n\npage {i} has its own words\n banner  TEXT ", "a") for i in range(40)]
    rows += [(100 + i, "Banner  text\nother site", "b") for i in range(1)] + [(200 + i, "copied page\nall of it", "a") for i in range(50)]
    rows += [(300, None, "a"), (301, "", None), (None, "Banner  text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in site_lines.drop_site_lines(docs).collect()}
    assert got[5] == ("\npage 5 has its own words", 2)
    assert got[100] == ("Banner  text\nother site", 0)
    assert got[210] == ("copied page\nall of it", 0)
    assert got[300] == (None, 0) and got[301] == ("", 0) and got[None] == ("", 1)
    assert site_lines.drop_site_lines(docs.limit(0)).count() == 0


def test_lines_of_a_section_go_and_short_ordinary_lines_stay(spark):
    # Made-up pages of one large site: a notice on 3 % of them, and short answers that recur by chance on 1 %.
    rows = [(i, f"page {i} has its own words" + ("\nPart of the travel section" if i % 100 < 3 else "")
             + ("\nYes." if i % 100 == 1 else "\nNo." if i % 100 == 50 else ""), "large") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in site_lines.drop_site_lines(docs).collect()}
    assert got == {i: (t.replace("\nPart of the travel section", ""), int(i % 100 < 3)) for i, t, _ in rows}


def test_depleted_documents_are_rejected(spark):
    # Made-up pages of which one site repeats a long line everywhere.
    shared = " ".join(f"s{i}" for i in range(30))
    rows = [(i, shared + "\n" + " ".join(f"p{i}x{k}" for k in range(5 if i % 2 else 60)), "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.words_left, r.base_failed, r.kept) for r in site_lines.judge_documents(docs).collect()}
    assert got[1] == (5, False, False) and got[2] == (60, False, True)


def test_documents_depleted_by_lines_of_a_section_are_rejected(spark):
    # Made-up pages of one large site, of which 3 % repeat a long line.
    shared, own = (" ".join(f"{c}{i}" for i in range(30)) for c in "so")
    rows = [(i, f"{own} {i}" if i % 100 > 2 else f"{shared}\npage {i}", "large") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.words_left, r.kept) for r in site_lines.judge_documents(docs).collect()}
    assert got == {i: (31, True) if i % 100 > 2 else (2, False) for i in range(1000)}
