"""Writing pages to WARC archives and reading captures back from them.

A capture is three records: the request, the response (or a revisit, if an equal payload was stored
before) and metadata. They may lie anywhere in the archives; the reader joins them through their
concurrent-to identifiers and returns one nested row per capture.

An archive is plain text between its record separators, so Spark's text writer makes the files, on
any storage that Spark can write. Reading follows the content lengths, whatever a payload holds.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcast.llm.text import SLICE_BYTES, SLICE_ROWS, checkpointed

# Records of one archive file. A task writes its own files, so none holds more than one task reads of the pages.
RECORDS_PER_FILE = 10_000
CRLF = "\r\n"
_RECORD = "type string, record_id string, concurrent_to string, target_uri string, refers_to string, digest string, length long, payload binary, fields map<string,string>"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: 15 hexadecimal digits are 12 of base 32."""
    digits = F.concat(
        *(F.lpad(F.conv(F.substring(F.sha1(data), at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10)))
    )
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, record_id: Column, content_type: str, content: Column, date: str, *headers: tuple[str, Column]) -> Column:
    """One record without the separator after it. A header whose value is null is left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(date)), *headers, ("Content-Type", F.lit(content_type))]
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        *(F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(CRLF)), F.lit("")) for name, value in lines),
        F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit(CRLF + CRLF), content,
    )


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every page as a capture to gzipped archives in the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest page id is stored
    as a response and the others as revisits of it. A null page has an empty payload. Control
    characters and spaces in a url are percent-encoded. ``date`` stands in each record's WARC-Date.
    Rows that repeat id, url and page are one capture. Other columns are ignored.
    """
    url = F.col(url_col)
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), url.alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    rows = rows.withColumns({"digest": base32_sha1(payload), "length": F.octet_length("html")})
    rows = rows.withColumn("key", F.sha2(F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), "digest", "url"), 256))
    # Only keys and digests are shuffled to find the copies; pages are joined with the copies found.
    narrow = rows.where(F.col("length") >= least_bytes).select("digest", "page_id", "key")
    firsts = narrow.groupBy("digest").agg(F.min(F.struct("page_id", "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = narrow.join(firsts, "digest").where("key <> first.key").select("key", F.col("first.key").alias("first_key"), F.col("first.page_id").alias("first_page")).distinct()
    rows = rows.join(checkpointed(copies), "key", "left")

    def urn(key: str, part: str) -> Column:
        digest = F.md5(F.concat(F.col(key), F.lit(part)))
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))

    revisit, main = F.col("first_key").isNotNull(), urn("key", "response")
    target = ("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("length").cast("string"), F.lit(CRLF + CRLF))
    records = F.array(
        _record(F.lit("request"), urn("key", "request"), "application/http; msgtype=request", F.lit(f"GET / HTTP/1.1{CRLF}{CRLF}"), date, target, ("WARC-Concurrent-To", main)),
        _record(
            F.when(revisit, "revisit").otherwise("response"), main, "application/http; msgtype=response",
            F.when(revisit, http).otherwise(F.concat(http, F.col("html"))), date, target,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Refers-To", F.when(revisit, urn("first_key", "response"))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ),
        _record(
            F.lit("metadata"), urn("key", "metadata"), "application/warc-fields",
            F.concat_ws(CRLF, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("payload-length: "), F.col("length").cast("string")), F.concat(F.lit("refers-to-page-id: "), F.col("first_page").cast("string"))),
            date, target, ("WARC-Concurrent-To", main),
        ),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and content of every record of an uncompressed archive, read one by one."""
    while line := archive.readline():
        if line.startswith(b"WARC/"):
            headers = {}
            while line := archive.readline().strip():
                name, _, value = line.decode().partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, archive.read(int(headers["content-length"]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of archives, in batches bounded by rows and bytes: an archive is never unpacked as a whole."""
    names = ["type", "record_id", "concurrent_to", "target_uri", "refers_to", "digest", "length", "payload", "fields"]
    kinds = [*[pa.string()] * 6, pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            archive = BytesIO(data)
            rows, held = [], 0
            for h, body in parse_records(gzip.open(archive) if data[:2] == b"\x1f\x8b" else archive):
                payload, fields = None, []
                if h["warc-type"] == "response":
                    payload = body.partition(b"\r\n\r\n")[2]
                elif h["warc-type"] == "metadata":
                    fields = [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in body.decode().split(CRLF) if x)]
                digest = h.get("warc-payload-digest", "").removeprefix("sha1:") if payload is None else b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((h["warc-type"], h["warc-record-id"], h.get("warc-concurrent-to"), h.get("warc-target-uri"), h.get("warc-refers-to"), digest, None if payload is None else len(payload), payload, fields))
                held += len(body)
                if len(rows) == SLICE_ROWS or held > SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the archives of a folder, assembled from its records.

    Columns: ``target_uri``, ``request`` (its record id), ``response`` (record id, type, digest and
    length of the full payload, the payload itself unless it is a revisit, the record it refers to)
    and ``metadata`` (its fields). The digest of a response is computed from the payload that was
    read. A capture without a request or metadata record has null there; records that repeat an
    identifier count once, and an empty folder of archives gives no rows.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, _RECORD)
    main = records.where("type IN ('response', 'revisit')").dropDuplicates(["record_id"])
    beside = records.where("type IN ('request', 'metadata')").groupBy("concurrent_to").agg(
        F.max(F.when(F.col("type") == "request", F.col("record_id"))).alias("request"),
        F.any_value(F.when(F.col("type") == "metadata", F.col("fields")), True).alias("metadata"),
    )
    length = F.coalesce("length", F.col("metadata")["payload-length"].cast("long"))
    return main.drop("concurrent_to", "fields").join(beside, main.record_id == beside.concurrent_to, "left").select(
        "target_uri", "request", F.struct("record_id", "type", "digest", length.alias("length"), "payload", "refers_to").alias("response"), "metadata"
    )
