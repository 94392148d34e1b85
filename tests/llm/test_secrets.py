"""Secrets against Python's own patterns.  All credentials here are made up for the test."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from shoplens.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _base(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    names = ["assign", "access", "hex"]
    said = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans))
    return tuple(sum(k == n for _, k, _ in spans) for n in range(3)), hashlib.sha256(said.encode()).hexdigest(), said


def test_known_forms_on_the_corpus(spark, odd_dir):
    want = {}
    for r in pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        want.setdefault(r["doc_id"], set()).add(_base(r["text"])[:2])
    rows = secrets.document_secrets(spark, odd_dir).collect()
    for r in rows:
        assert ((r.n_assign, r.n_access, r.n_hex), r.base_sha256) in want[r.doc_id]
    assert sum(r.n_assign + r.n_hex for r in rows) > 0


def test_made_up_secrets(spark):
    rnd = random.Random(4)
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_strings = ["".join(rnd.choices(mixed, k=40)) for _ in range(200)]
    patterned = ["Ab1" * 14, "AAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaa000000000"] * 20
    texts = [None, "", "🙂 password: hunter2hunter2 é", "PASSWORD=secret:abcdefghij token = short", "AKIA" + "A1" * 8 + " AKIAshort",
             "x" + "0123456789abcdef" * 3, "api_key='abc.def-123=' api-key=abcdefghijk", "secret=" + "f" * 40,
             "token:" + "ab" * 2000, "a longwordwithoutanydigitsinitatallreally https://example.com/some/path/to/page-12"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + ["key " + s for s in random_strings + patterned])],
                                 "doc_id long, text string, secrets string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    names = ["assign", "access", "hex"]
    for i, text in enumerate(texts):
        assert ",".join(f"{names[k]}:{a}:{b}" for a, k, b in found[i]) == _base(text)[2]
    start = len(texts)
    caught = [bool(found[i]) for i in range(start, start + len(random_strings))]
    assert sum(caught) >= 0.9 * len(caught)
    assert not any(found[i] for i in range(start + len(random_strings), len(found)))
    clean = {r.doc_id: r for r in secrets.redact(docs).collect()}
    assert clean[2].text == "🙂 [SECRET] é" and clean[0].text is None and clean[1].text == "" and clean[2].secrets == "x"
    assert clean[7].text == "[SECRET]"
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_of_one_case(spark):
    rnd = random.Random(6)
    low32, low36 = "abcdefghijklmnopqrstuvwxyz234567", "abcdefghijklmnopqrstuvwxyz0123456789"
    made = ["".join(rnd.choices(letters, k=40)) for letters in (low32, low36, low36.upper()) for _ in range(100)]
    ordinary = ["xy1" * 14, "zz9" * 14, "x" * 36 + "1", "averylongwordwithoutanydigitsinit"] * 20
    docs = spark.createDataFrame([(i, f"key {s}") for i, s in enumerate(made + ordinary)], "doc_id long, text string")
    masked = {r.doc_id for r in secrets.redact(docs).collect() if r.text == "key [SECRET]"}
    for start in (0, 100, 200):
        assert len(masked & set(range(start, start + 100))) >= 90
    assert not masked & set(range(300, 300 + len(ordinary)))


def test_ordinary_strings_are_left_alone(spark):
    """At most one percent of joined words and link paths is reported, and 95 % of random keys among them."""
    rnd = random.Random(7)
    words = ("best places visit rome travel guide summer winter recipe kitchen garden history science music video player update release version "
             "system network account profile manager service request handler factory builder string stream reader index table query result "
             "weekly market price order customer review window color image gallery wedding fashion health doctor research university "
             "haus strasse schule wetter nachrichten maison voiture semaine histoire ciudad tiempo noticias trabajo").split()
    some = lambda low, high: rnd.choices(words, k=rnd.randint(low, high))
    kinds = {
        "path": lambda: f"/{rnd.randint(1999, 2026)}/{rnd.randint(1, 12):02}/" + "-".join(w.capitalize() for w in some(3, 7)),
        "capitals": lambda: "".join(w.capitalize() for w in some(4, 8)) + str(rnd.randint(1, 2026)),
        "joined": lambda: "".join(some(4, 8)) + str(rnd.randint(1, 2026)),
        "hyphens": lambda: "-".join(some(4, 8)),
        "key": lambda: "".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)),
    }
    rows = [(kind, f"see {make()} there") for kind, make in kinds.items() for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "kind string, text string")).filter("size(secrets) > 0")
    reported = {r.kind: r["count"] for r in found.groupBy("kind").count().collect()}
    assert reported.pop("key") >= 285
    assert all(n <= 3 for n in reported.values()), reported
    # Alone, without a key among them, ordinary strings give no report at all.
    alone = spark.createDataFrame([r for r in rows if r[0] != "key"], "kind string, text string")
    assert secrets.find_secrets(alone).filter("size(secrets) > 0").count() <= 2
