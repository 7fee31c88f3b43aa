"""Conversion of web archives from the older ARC format to WARC.

An ARC file opens with a version block that names the fields of its header
lines. Version 1 lines have five fields, version 2 lines ten. Every line declares
the length of the content that follows. WARC asks for more than ARC recorded, so
identifiers, timestamps, record types and digests are derived from what is there.

Archives are rows of ``path`` and ``content``, as Spark's ``binaryFile`` source
reads them. WARC files are written by Spark's text writer: a record ends with two
line breaks, which serve as the writer's line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Records in a WARC file, so that a reader can take in a whole file.
RECORDS_PER_FILE = 2000
#: Smaller payloads are always kept in full.
LEAST_REVISIT_BYTES = 100

#: Fields of a header line after the URL, by the version of the archive.
FIELDS = {
    b"1": ["ip", "date", "content_type", "length"],
    b"2": ["ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}

ARC_SCHEMA = (
    "url string, ip string, warc_date string, content_type string, record_id string, "
    "http_head binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_SCHEMA = "headers map<string,string>, http_head string, payload binary"


def _timestamp(date: str) -> str:
    """``yyyyMMddHHmmss`` as WARC writes it. Older files may stop after the day."""
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def parse_arc(content: bytes, path: str) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    A record's identifier comes from its path and its place there, so that equal records differ in it.
    """
    file, fields = io.BytesIO(content), None
    while line := file.readline():
        place = file.tell()
        if not line.strip():
            continue
        # A URL may hold spaces, so the fixed fields are counted from the end.
        if fields is None:
            block = file.read(int(line.rsplit(b" ", 1)[1]))
            fields = FIELDS[block.split(b" ", 1)[0]]
            continue
        url, *values = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
        record = dict(zip(fields, (v.decode("latin-1") for v in values)))
        block = file.read(int(record["length"]))
        head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        digest = hashlib.sha256(body).hexdigest()
        name = f"{path} {place} {url!r} {record['date']} {digest}"
        yield {
            "url": url.decode("utf-8", "replace"),
            "ip": record["ip"],
            "warc_date": _timestamp(record["date"]),
            "content_type": record["content_type"],
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, name).urn,
            "http_head": head,
            "payload": body,
            "payload_bytes": len(body),
            "payload_digest": digest,
        }


def parse_warc(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file. The block of an HTTP record is divided into head and payload."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip()] = value.strip()
        block = file.read(int(headers["Content-Length"]))
        is_http = headers["Content-Type"].startswith("application/http")
        head, _, body = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        yield {"headers": headers, "http_head": head.decode("latin-1"), "payload": body}


def _in_batches(records: Iterator[dict], rows: int = 200) -> Iterator[pd.DataFrame]:
    batch = []
    for record in records:
        batch.append(record)
        if len(batch) == rows:
            yield pd.DataFrame(batch)
            batch = []
    if batch:
        yield pd.DataFrame(batch)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of all ARC files, with the identifier, time and digest that WARC asks for.

    Each ``path`` has to be unique. A file without records gives no rows.
    """

    def run(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _in_batches(parse_arc(content, path))

    return archives.select("path", "content").mapInPandas(run, ARC_SCHEMA)


def with_revisits(records: DataFrame, order: str) -> DataFrame:
    """Adds ``original``: for a repeated payload, the record with the smallest ``order`` that has it.

    It is null for that record itself and for payloads below the least size. Null
    orders come last, and equal ones are told apart by ``record_id``. One row for each
    input row. The comparison shuffles digests, not payloads.
    """
    long = records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    place = F.struct(F.col(order).isNull(), order, "record_id")
    first = (
        long.groupBy("payload_digest")
        .agg(F.min_by(F.struct("record_id", "url", "warc_date"), place).alias("source"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("its_digest"), "source")
    )
    repeats = (
        long.select("record_id", "payload_digest")
        .join(first, F.col("payload_digest") == F.col("its_digest"))
        .where(F.col("record_id") != F.col("source.record_id"))
        .select(F.col("record_id").alias("its_id"), F.col("source").alias("original"))
    )
    return records.join(repeats, F.col("record_id") == F.col("its_id"), "left").drop("its_id")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(END))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files: a response or resource in full, a revisit without its payload."""
    is_http, is_revisit = F.length("http_head") > 0, F.col("original").isNotNull()
    kind = F.when(is_revisit, "revisit").when(is_http, "response").otherwise("resource")
    head = F.when(is_http, F.concat("http_head", F.lit(END * 2).cast("binary"))).otherwise(F.lit(b""))
    block = F.when(is_revisit, head).otherwise(F.concat(head, F.col("payload")))
    digest = F.concat(F.lit("sha256:"), F.col("payload_digest"))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        _header("WARC-Date", F.col("warc_date")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", digest),
        F.when(
            is_revisit,
            F.concat(
                _header("WARC-Profile", profile),
                _header("WARC-Refers-To", F.concat(F.lit("<"), F.col("original.record_id"), F.lit(">"))),
                _header("WARC-Refers-To-Target-URI", F.col("original.url")),
                _header("WARC-Refers-To-Date", F.col("original.warc_date")),
            ),
        ).otherwise(""),
        _header("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        _header("Content-Length", F.length(block).cast("string")),
        F.lit(END),
    )
    (
        records.select(F.concat(lines.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", END * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder."""

    def run(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                with gzip.open(io.BytesIO(content)) as file:
                    yield from _in_batches(parse_warc(file))

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(run, WARC_SCHEMA)


def with_sources(records: DataFrame) -> DataFrame:
    """Adds ``source``, for a revisit the record that it refers to, else null.

    Takes the columns ``record_id`` and ``refers_to_id``, and any others, which ``source``
    has too. One row for each input row.
    """
    sources = records.select(F.col("record_id").alias("its_id"), F.struct(*records.columns).alias("source"))
    return records.join(sources, F.col("refers_to_id") == F.col("its_id"), "left").drop("its_id")
