"""Web pages in WARC archives, and a reader that hands out payloads in chunks.

A payload seen before is written as a revisit record that names the record
holding it. Reading never holds a whole record: payloads arrive as rows of
record id and chunk number, each with the digest of everything up to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.staging import stage

CRLF = "\r\n"
# Payload bytes per row, and per batch of rows.
CHUNK, BATCH = 1 << 20, 1 << 23
CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                    ("sha1", pa.string()), ("intact", pa.bool_())])


def _base32(hex_digest: Column) -> Column:
    """A 40-digit hexadecimal digest in base 32, as archives write it."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives in ``folder``.

    Among equal payloads of at least ``least_bytes`` the one with the largest
    ``page_id`` is a response and the others revisit it; all else is a
    response. A NULL payload is empty, a NULL ``url`` leaves its field out.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", payload.alias("payload"), F.sha1(F.encode(payload, "UTF-8")).alias("sha1"),
                          F.octet_length(payload).alias("size"))
    sizes = marked.where(F.col("size") >= least_bytes).select("page_id", "sha1")
    shared = (sizes.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
              .where(F.col("n") > 1).drop("n"))
    # Small rows, written before the join with the pages themselves so that a very common payload can be split.
    revisits = stage(sizes.join(shared, "sha1").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
                     .select("page_id", "sha1", "first_id").distinct(), "revisits")
    records = (marked.join(revisits, marked.page_id.eqNullSafe(revisits.page_id) & (marked.sha1 == revisits.sha1), "left")
               .select(marked.page_id, "url", "payload", marked.sha1, "size", "first_id"))

    again = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    refers = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            f"{CRLF}WARC-Refers-To: "), _record_id(F.col("first_id")), F.lit(CRLF))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF), F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit(CRLF),
        F.lit("WARC-Record-ID: "), _record_id(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: {date}{CRLF}"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit(CRLF)), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("sha1")), F.lit(CRLF), F.when(again, refers).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string"), F.lit(CRLF * 2))
    # A record ends with two line breaks, which the text writer adds.
    records.select(F.concat(header, block)).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def _fields(file: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    found = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def record_chunks(file: gzip.GzipFile, chunk: int = CHUNK) -> Iterator[dict]:
    """Rows of ``CHUNKS`` for every record of an open archive; an empty payload has one empty chunk."""
    while version := file.readline():
        if not version.strip():
            continue
        head = _fields(file)
        left, http = int(head["content-length"]), {}
        if head.get("content-type", "").startswith("application/http"):
            start = file.tell()
            file.readline()
            http = _fields(file)
            left -= file.tell() - start
        kind = head["warc-type"]
        declared = head.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(declared).hex() if len(declared) == 32 else None
        row = {"record_id": head["warc-record-id"], "record_type": kind, "refers_to": head.get("warc-refers-to")}
        if kind == "revisit":
            file.read(left)
            yield row | {"chunk": 0, "last": True, "data": b"", "payload_bytes": int(http.get("content-length", 0)),
                         "sha1": stated, "intact": None}
            continue
        digest, n, size = hashlib.sha1(), 0, 0
        while True:
            data = file.read(min(chunk, left))
            if left and not data:
                raise EOFError(f"{row['record_id']} is cut off")
            left -= len(data)
            size += len(data)
            digest.update(data)
            so_far = digest.hexdigest()
            yield row | {"chunk": n, "last": not left, "data": data, "payload_bytes": size, "sha1": so_far,
                         "intact": None if left or stated is None else so_far == stated}
            n += 1
            if not left:
                break


def read_warc(spark: SparkSession, folder: str, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of all gzipped archives in ``folder``.

    ``payload_bytes`` and ``sha1`` cover the payload up to and with this
    chunk, so the ``last`` one tells those of the whole; there ``intact`` says
    whether the archive's own digest agrees. A revisit has one empty chunk
    with the size and digest of the payload that it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with system.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows, size = [], 0
                    for row in record_chunks(file, chunk):
                        rows.append(row)
                        size += len(row["data"]) + 500
                        if size >= BATCH:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return files.mapInArrow(run, "record_id string, record_type string, refers_to string, chunk bigint, last boolean, "
                                 "data binary, payload_bytes bigint, sha1 string, intact boolean")
