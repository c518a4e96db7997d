"""Web archives: write page captures as WARC records, read archives back and put each capture together again.

A capture is three records: the request, the response (or a revisit, when an earlier capture has the same payload)
and metadata. Request and metadata name the response in WARC-Concurrent-To; joining on that gives one nested row per
capture. Archives are plain or gzip-compressed WARC 1.1 files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajspark.llm.tables import settle

END = "\r\n"
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "content_type string, payload_digest string, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 as upper-case base 32: each 5 hex digits are 4 characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * n, 5), 16, 32), 4, "0") for n in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, key: Column) -> Column:
    """A URN of UUID form, made from the kind of record and the capture's key."""
    digest = F.md5(F.concat_ws("|", F.lit(kind), key))
    cuts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value. Line ends inside a value become spaces."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit(f"{name}: "), clean, F.lit(END)))


def record(kind: Column, own_id: Column, content_type: str, block: Column, more: list[Column]) -> Column:
    """A whole record but for the two line ends that close it."""
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        header("WARC-Type", kind),
        header("WARC-Record-ID", own_id),
        *more,
        header("Content-Type", F.lit(content_type)),
        header("Content-Length", F.octet_length(block)),
        F.lit(END),
        block,
    )


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z", rows_per_file: int = 5_000,
) -> None:
    """Write one capture per page to gzip-compressed archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is stored as a
    response; the others are revisits that carry only its record id and digest. A null id counts as larger than any
    other, and of repeated ids one row is the smallest. Every row is a capture of its own, also when it repeats another.
    A null html is an empty payload, a null url leaves its header out, an empty table gives archives without records.
    """
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    # written once, so a row keeps its number when a task runs again
    pages = settle(pages, "pages")
    key = F.concat_ws("/", "digest", "row")
    smallest = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    pages = pages.join(pages.groupBy("digest").agg(smallest.alias("first_row")), "digest")
    again = (F.octet_length("html") >= min_revisit_bytes) & (F.col("row") != F.col("first_row"))
    response = record_id("response", key)
    uri, at = header("WARC-Target-URI", F.col("url")), header("WARC-Date", F.lit(date))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    about = header("WARC-Concurrent-To", response)
    refers = F.when(again, record_id("response", F.concat_ws("/", "digest", "first_row")))
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    get = F.concat(F.lit("GET "), F.regexp_replace(F.coalesce("url", F.lit("/")), r"\s+", "%20"), F.lit(f" HTTP/1.1{END}{END}"))
    fields = F.concat(header("page-id", F.col("id")), F.lit("fetched-by: archive-writer" + END))
    records = F.array(
        record(
            F.when(again, "revisit").otherwise("response"), response, "application/http; msgtype=response",
            F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html"))),
            [at, uri, digest, header("WARC-Refers-To", refers)],
        ),
        record(F.lit("request"), record_id("request", key), "application/http; msgtype=request", get, [at, uri, about]),
        record(F.lit("metadata"), record_id("metadata", key), "application/warc-fields", fields, [at, uri, about]),
    )
    (
        pages.select(F.explode(records).alias("value"))
        .write.option("lineSep", END + END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * rows_per_file)
        .text(path)
    )


def unpacked(data: bytes) -> Iterator[bytes]:
    """The bytes of an archive in parts; gzip archives may have one member per file or one per record."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    while data:
        member = zlib.decompressobj(31)
        while data and not member.eof:
            yield member.decompress(data, 1 << 22)
            data = member.unconsumed_tail or member.unused_data
            if member.eof:
                break
        data = member.unused_data


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, one record in memory at a time."""
    held = bytearray()
    parts = unpacked(data)

    def fill(size: int) -> bool:
        while len(held) < size and (part := next(parts, None)) is not None:
            held.extend(part)
        return len(held) >= size

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return
        lines = held[:end].decode("utf-8", "replace").strip().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        stop = end + 4 + int(headers["content-length"])
        if not fill(stop):
            raise ValueError("the archive ends inside a record")
        yield headers, bytes(held[end + 4 : stop])
        fill(stop + 4)
        del held[: stop + 4]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder. The payload of HTTP records is what follows the HTTP headers."""
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [x.split()[0] for x in RECORD.split(", ")]
    keys = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date", "content-type", "warc-payload-digest")
    schema = pa.schema([(x, pa.string()) for x in names[:-1]] + [(names[-1], pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                for headers, block in parse_archive(content.as_py()):
                    if headers.get("content-type", "").startswith("application/http"):
                        block = block.partition(b"\r\n\r\n")[2]
                    rows.append([*map(headers.get, keys), block])
                    size += len(block) + 500
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``response``, ``request`` and ``metadata``, ``payload_bytes``, ``digest``, ``origin``.

    A request or metadata record belongs to the record that it names in WARC-Concurrent-To; a capture without one has
    a null struct there. A revisit has the size and digest of the response it refers to, and that capture's metadata
    as ``origin``; null if the response is missing. ``digest`` is computed from the payload read, not taken from the
    headers. Records that repeat an id count once.
    """
    answer = F.col("type").isin("response", "revisit")
    fields = ("record_id", "type", "refers_to", "target_uri", "date", "payload_digest")
    payload = F.col("payload")
    measured = F.struct(F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("digest"))
    parts = records.select(
        F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture"),
        F.when(answer, "response").otherwise(F.col("type")).alias("role"),
        F.struct(*fields, F.when(~answer, payload.cast("string")).alias("text")).alias("record"),
        F.when(F.col("type") == "response", measured).alias("measured"),
    )
    roles = [F.min(F.when(F.col("role") == x, F.col("record"))).alias(x) for x in ("response", "request", "metadata")]
    captures = parts.groupBy("capture").agg(*roles, F.min("measured").alias("measured")).where("response is not null")
    captures = settle(captures, "captures")
    stored = captures.where("measured is not null").select(
        F.col("capture").alias("stored_id"), F.col("measured").alias("stored"), F.col("metadata").alias("origin")
    )
    found = F.coalesce("measured", "stored")
    return captures.join(stored, F.col("response.refers_to") == F.col("stored_id"), "left").select(
        "response", "request", "metadata", found["bytes"].alias("payload_bytes"), found["digest"].alias("digest"), "origin"
    )
