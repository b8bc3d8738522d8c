"""Web archives (WARC 1.1) that hold every payload once.

Records with equal payloads keep one response; the others become revisit
records that name it. Only headers are shuffled to find equal payloads: each
payload's digest, size and record id. The archives are written by Spark's own
committed writer, so lost executors leave no partial files, and read back as a
stream of CRLF-separated lines, so a reader never holds a whole file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import tables
from tweetsift.operators.joins import join_checked
from tweetsift.sinks.scratch import new_work_dir

CRLF = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"

# Digits of conv(..., 16, 32) and of base32, in order.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: 160 bits are four groups of eight digits."""
    digest = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), _DIGITS, _BASE32)


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest``, ``refers_to`` and ``refers_to_uri`` to records.

    ``records`` has ``id``, ``uri`` and ``payload`` (binary). Of the records
    with equal payloads of at least ``min_bytes``, that with the smallest id
    has no ``refers_to``; the others refer to it. Rows that repeat that id and
    payload count as the same response. A null id never is the one referred to,
    and a null payload is an empty one.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    records = records.withColumn("digest", base32_sha1(F.col("payload")))
    header = F.when(F.col("id").isNotNull(), F.struct("id", "uri"))
    originals = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(header).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    revisit = ~F.col("first.id").eqNullSafe(F.col("id")) & (F.octet_length("payload") >= min_bytes)
    return (
        join_checked(records, originals, ["digest"], "left")
        .withColumn("refers_to", F.when(revisit, F.col("first.id")))
        .withColumn("refers_to_uri", F.when(revisit, F.col("first.uri")))
        .drop("first")
    )


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value. Line breaks in a value
    would end the header, so they are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), key.cast("string"), F.lit(">"))


def record_text(records: DataFrame) -> DataFrame:
    """Each marked record as WARC text, with headers of its own: type, id,
    date, digest, reference and length are written anew."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        _header("Content-Length", size),
        F.lit(CRLF),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit(CRLF),
        http,
    )
    # The writer's line separator adds the second of the two closing CRLFs.
    record = F.concat(head.cast("binary"), body, F.lit(CRLF.encode()))
    return records.select(record.cast("string").alias("value"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write marked records as gzip archives into a new folder."""
    record_text(records).write.option("lineSep", CRLF).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of a folder of gzip archives.

    ``payload`` is null for revisits; ``payload_bytes`` is the full payload's
    size for both. A record cut short by the end of its file is skipped.
    """
    lines = spark.read.option("lineSep", CRLF).text(path)
    return lines.select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file")
    ).mapInArrow(_parse_lines, RECORD_SCHEMA)


def _parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            *((n, pa.string()) for n in ("record_type", "record_id", "target_uri")),
            *((n, pa.string()) for n in ("payload_digest", "refers_to")),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )
    parser = None
    current = None
    for batch in batches:
        rows = []
        for line, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if file != current:
                if not file.endswith(".gz"):
                    raise ValueError(f"not a gzip archive: {file}")
                parser, current = _RecordParser(), file
            record = parser.feed(line)
            if record and record["record_type"] in ("response", "revisit"):
                rows.append(record)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class _RecordParser:
    """Puts records together from an archive's CRLF-separated lines."""

    def __init__(self):
        self._headers: dict[str, str] = {}
        self._block: list[bytes] | None = None
        self._missing = 0

    def feed(self, line: bytes) -> dict | None:
        """Take the next line; returns a record when it is complete."""
        if self._block is None:
            if line:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self._headers[name.lower()] = value.strip()
            elif self._headers:
                self._block = []
                self._missing = int(self._headers["content-length"])
            return None
        self._block.append(line)
        self._missing -= len(line)
        if self._missing > 0:
            self._missing -= len(CRLF)
            return None
        return self._finish()

    def _finish(self) -> dict:
        # When the block ends with a line break, its last line is empty.
        block, headers = CRLF.encode().join(self._block), self._headers
        self._headers, self._block = {}, None
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["warc-type"] == "revisit"
        size = next(
            (int(h[15:]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")),
            len(payload),
        )
        return {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"].strip("<>"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "payload_bytes": size if revisit else len(payload),
            "payload": None if revisit else payload,
        }


def deduplicated_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived with equal payloads stored once, read back: one row
    per page with its record type and the page it refers to."""
    records = tables.pages(spark, folder).select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    )
    path = new_work_dir(spark, "archive")
    write_archives(mark_revisits(records), path)
    page = lambda c: F.replace(F.col(c), F.lit(RECORD_ID), F.lit("")).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
