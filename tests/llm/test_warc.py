"""Web archives: an exact round trip of made-up pages, and captures from records in any order."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from trajspark.llm import warc
from trajspark.session import run_dir

SCHEMA = "page_id long, url string, html string, digest string, key string"
PAGES = [
    (1, "https://a.example/x", "<p>one</p>"),
    (2, "https://a.example/é y", "<p>one</p>"),
    (3, None, None),
    (4, "https://b.example/\r\nfake: header", ""),
    (5, "u", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (6, "u", "é漢字\n" * 90_000),
    (7, "u", "<p>one</p>"),
    (8, "u", "\r\n\r\n"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], SCHEMA).repartition(3)
    path = run_dir(spark, "archives")
    warc.write_archives(pages, path, rows_per_file=2)
    records = warc.read_archives(spark, path)
    assert records.count() == 3 * len(PAGES)
    rows = warc.assemble_captures(records).collect()
    found = {int(r.metadata.text.split()[1]): r for r in rows}
    assert len(rows) == len(found) == len(PAGES)
    first = {}
    for page_id, url, html in PAGES:
        payload, r = (html or "").encode(), found[page_id]
        assert r.payload_bytes == len(payload)
        assert r.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.response.payload_digest == f"sha1:{r.digest}"
        assert r.response.type == ("revisit" if payload in first else "response")
        assert (r.origin and int(r.origin.text.split()[1])) == first.get(payload)
        assert r.request.text == "" and r.request.target_uri == r.response.target_uri
        first.setdefault(payload, page_id)
    stored = {bytes(r.payload) for r in records.where("type = 'response'").collect()}
    assert stored == {(html or "").encode() for _, _, html in PAGES}


def test_small_payloads_are_not_revisits(spark):
    path = run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*p, "x", "y") for p in PAGES], SCHEMA), path, min_revisit_bytes=100)
    assert warc.read_archives(spark, path).where("type = 'revisit'").count() == 0


def test_archive_forms():
    one = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    for data in (one * 3, gzip.compress(one * 3), gzip.compress(one) * 3):
        assert [x for x in warc.parse_archive(data)] == [({"warc-type": "response", "content-length": "5"}, b"ab\r\nc")] * 3
    assert list(warc.parse_archive(b"")) == []
    for broken in (one[:-7], one[:20], b"no archive\r\n\r\n"):
        with pytest.raises(ValueError):
            list(warc.parse_archive(broken))


def test_missing_parts(spark):
    rows = [("r1", "response", None, None, b"x"), ("v1", "revisit", None, "gone", b""), ("m1", "metadata", "v1", None, b"m"), ("q1", "request", "none", None, b"")]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to string, refers_to string, payload binary")
    for name in ("target_uri", "date", "content_type", "payload_digest"):
        records = records.withColumn(name, F.lit(None).cast("string"))
    got = {r.response.record_id: r for r in warc.assemble_captures(records).collect()}
    assert set(got) == {"r1", "v1"}
    assert got["r1"].metadata is None and got["r1"].payload_bytes == 1
    assert got["v1"].metadata.text == "m" and got["v1"].payload_bytes is None and got["v1"].origin is None


def test_empty_table(spark):
    path = run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.assemble_captures(warc.read_archives(spark, path)).collect() == []
