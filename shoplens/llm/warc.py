"""Web archives: writing captures as WARC records, reading them back, and assembling transactions.

A capture is a transaction of three records: the response (or a revisit of an
earlier equal one), the request and the metadata.  The last two name the first
in WARC-Concurrent-To.  Readers get single records in any order; joining them
through that identifier gives one nested row per capture.

Archives are written by Spark's text writer, so they go wherever tables can: a
record is text that ends in CR LF CR LF, the last LF being the line's end.
They are read as whole files, each bounded by the number of captures in it,
and parsed as a stream by the stated lengths, whatever the payload holds.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.session import job_folder, stored

SMALLEST_REVISIT = 1000     # bytes of a payload that is worth a revisit record
CAPTURES_PER_FILE = 2000
BATCH_BYTES = 4 << 20
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record up to the CR before its last LF; headers without a value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def _name(kind: str, capture: Column) -> Column:
    """A stable record identifier of one capture."""
    digest = F.md5(F.concat(F.lit(kind), capture).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files to the new folder ``path``.

    The payload is the html in UTF-8; NULL is empty.  Of pages with equal
    payloads of ``SMALLEST_REVISIT`` bytes or more, that with the largest
    page_id is written in full and the others revisit it; rows repeated with
    that same id are all written in full.  ``pages`` must be a scan of stored
    files, since captures are numbered by their place in it.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("html"), F.sha1(body.cast("binary")).alias("digest"),
                        F.octet_length(body).cast("long").alias("size"),
                        F.monotonically_increasing_id().cast("string").alias("capture"))
    copies = (rows.filter(F.col("size") >= SMALLEST_REVISIT).groupBy("digest", "size")
              .agg(F.max(F.struct("page_id", "capture")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1 and first.page_id is not null").select("digest", "size", "first"))
    rows = rows.join(stored(copies, "warc-copies"), ["digest", "size"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    uri = F.regexp_replace("url", r"[\r\n]", "")
    date, response = F.lit(captured), _name("response", F.col("capture"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    common = [("WARC-Target-URI", uri), ("WARC-Date", date)]
    full = _record([("WARC-Type", F.lit("response")), ("WARC-Record-ID", response), *common, ("WARC-Payload-Digest", digest),
                    ("Content-Type", F.lit("application/http; msgtype=response"))], F.concat(http, F.col("html")))
    again = _record([("WARC-Type", F.lit("revisit")), ("WARC-Record-ID", response), *common, ("WARC-Payload-Digest", digest),
                     ("WARC-Refers-To", _name("response", F.col("first.capture"))),
                     ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                     ("Content-Type", F.lit("application/http; msgtype=response"))], http)
    host = F.regexp_extract(uri, "^[a-zA-Z]+://([^/?#]*)", 1)
    request = _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", _name("request", F.col("capture"))), *common,
                       ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET / HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit("\r\n\r\n")))
    facts = F.concat(F.coalesce(F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
                     F.lit("payloadBytes: "), F.col("size").cast("string"), F.lit("\r\n"))
    metadata = _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _name("metadata", F.col("capture"))), *common,
                        ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))], facts)
    text = F.concat_ws("\n", F.when(revisit, again).otherwise(full), request, metadata)
    (rows.select(text.alias("value")).write.option("maxRecordsPerFile", CAPTURES_PER_FILE)
     .option("compression", "gzip").text(path))


class _Unzipped(io.RawIOBase):
    """The content of gzip members one after the other, as a stream."""

    def __init__(self, data: bytes):
        self.rest, self.inflate = data, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.inflate.eof:
                self.rest = self.inflate.unused_data
                self.inflate = zlib.decompressobj(31)
            if not self.rest:
                return 0
            part = self.inflate.decompress(self.rest, len(buffer))
            self.rest = self.inflate.unconsumed_tail if not self.inflate.eof else b"" if not self.inflate.unused_data else self.rest
            if part:
                buffer[:len(part)] = part
                return len(part)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Named fields up to an empty line; names in lower case."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_records(archive: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not, in the columns of ``RECORD``."""
    stream = io.BufferedReader(_Unzipped(archive), 1 << 16) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while (version := stream.readline()):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        record = {"record_type": head["warc-type"], "record_id": head["warc-record-id"],
                  "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
                  "target_uri": head.get("warc-target-uri"), "payload_digest": None, "payload_bytes": None,
                  "fields": None, "payload": None}
        if head["warc-type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            record |= {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
                       "payload": payload if payloads else None}
        elif head["warc-type"] == "revisit":
            record["payload_digest"] = head["warc-payload-digest"].removeprefix("sha1:")
        elif head["warc-type"] == "metadata":
            record["fields"] = list(_fields(io.BytesIO(block)).items())
        yield record


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, one row each; ``payloads=False`` leaves the payloads out."""
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in parse_records(content.as_py(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, response, request, metadata.

    ``response`` is the response or revisit record; ``request`` and
    ``metadata`` are those that name it in concurrent_to, NULL if there is none.
    """
    main = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "record_id", F.struct("record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response"))
    beside = records.filter("concurrent_to is not null")
    request = beside.filter("record_type = 'request'").select(
        F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("request_id"), "target_uri").alias("request"))
    metadata = beside.filter("record_type = 'metadata'").select(
        F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("metadata_id"), "fields").alias("metadata"))
    return main.join(request, "record_id", "left").join(metadata, "record_id", "left")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to archives, read them back, and describe each page's capture."""
    path = job_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    # The records without payloads are small; storing them saves parsing the archives for each join.
    captures = assemble(stored(read_records(spark, path, payloads=False), "warc-records"))
    facts = captures.select("record_id", F.col("metadata.fields")["pageid"].cast("long").alias("page_id"),
                            F.col("metadata.fields")["payloadbytes"].cast("long").alias("payload_bytes"), "response", "request.request_id")
    referred = facts.select(F.col("record_id").alias("referred"), F.col("page_id").alias("refers_to"))
    return (facts.join(referred, F.col("response.refers_to") == F.col("referred"), "left")
            .select("page_id", F.coalesce("response.payload_bytes", "payload_bytes").alias("payload_bytes"),
                    "response.payload_digest", "response.record_type", "refers_to", "response.target_uri"))
