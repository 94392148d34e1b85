"""Archives written and read back, with pages made up for the test."""

import hashlib

from shoplens.llm import warc
from shoplens.session import job_folder


def test_round_trip(spark, tmp_path):
    long = "<p>é 🙂</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30
    rows = [(1, "http://a.example/x", long), (5, "http://a.example/y", long), (3, None, long), (4, "http://b.example", "short"),
            (6, "http://b.example", "short"), (7, "http://c.example\r\nX: y", None), (8, "http://c.example", ""), (9, "u", "x" * 3_000_000),
            (5, "http://a.example/y", long), (None, "http://n.example", long), (None, "http://n.example", "z" * 1000)]
    source = str(tmp_path / "pages.parquet")
    spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string") \
        .write.parquet(source)
    got = warc.page_captures(spark, str(tmp_path)).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page != 5
        want.append((page or 0, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 5 if revisit else 0))
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in got) == sorted(want)

    path = job_folder(spark, "archives-test")
    warc.write_archives(spark.read.parquet(source), path)
    captures = warc.assemble(warc.read_records(spark, path)).collect()
    assert len(captures) == len(rows) and all(c.request and c.metadata for c in captures)
    payloads = sorted(bytes(c.response.payload).decode() for c in captures if c.response.record_type == "response")
    assert payloads == sorted([long, long, "short", "short", "", "", "x" * 3_000_000, "z" * 1000])


def test_empty_table_and_lone_response(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.page_captures(spark, str(tmp_path)).count() == 0
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 6\r\n\r\n\r\n\r\nhi\r\n\r\n"
    assert [r["payload"] for r in warc.parse_records(record * 2)] == [b"hi", b"hi"]
