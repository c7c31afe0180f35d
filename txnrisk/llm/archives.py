"""Conversion of legacy ARC web archives to WARC.

An ARC file is a run of records: one header line, whose fields depend on the version
(URL, address, date, type and length; version 2 adds result code, checksum, location,
offset and file name before the length), then as many bytes as the line declares. The
version is named in the block that opens a file. Headers are found by the declared
lengths alone, so content may look like a header line.

Each record gets what WARC asks for and ARC lacks: an identifier derived from its
content and place, an ISO date, a record type, and digests of block and payload.
Of equal payloads of at least ``SHARED_BYTES`` bytes one becomes a ``response``, the
others ``revisit`` records that refer to it and keep only their HTTP header.

Archives are read whole by one task each, as usual for files of up to about a
gigabyte; they may be gzipped, also record by record. A file that ends within a record,
or has a header line that can't be read, raises an error that names the file.
Empty folders and payloads are fine.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_BYTES = 1000
BATCH_BYTES = 8 << 20
RECORDS_PER_FILE = 5_000
"""Keeps WARC files small enough to be read whole, also where pages take 100 KB."""
RECORD_END = "\r\n\r\n"
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _open(content: bytes) -> BinaryIO:
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def _read(file: BinaryIO, size: int, name: str) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"{name} ends within a record")
    return data


def parse_arc(file: BinaryIO, name: str) -> Iterator[tuple[str, str, str, str, bytes]]:
    """URL, address, date, content type and content of every record."""
    fields = 5
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4 if line.startswith(b"filedesc:") else fields - 1)
        if len(parts) < 5 or not parts[-1].isdigit():
            raise ValueError(f"{name} has an unreadable header line: {line[:200]!r}")
        content = _read(file, int(parts[-1]), name)
        if line.startswith(b"filedesc:"):
            fields = 10 if content.startswith(b"2") else 5
        else:
            yield parts[0], parts[1], parts[2], parts[3], content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header, with the blank line after it, and payload; other protocols have no header."""
    if content.startswith(b"HTTP/"):
        ends = [(at, len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := content.find(end)) >= 0]
        if ends:
            at, size = min(ends)
            return content[:at + size], content[at + size:]
    return b"", content


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _files(spark: SparkSession, path: str, parse: Callable[[BinaryIO, str], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``parse`` finds in the files of a folder."""
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in schema.split(", ")])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(*files.columns):
                rows, size = [], 0
                for row in parse(_open(content.as_py()), name.as_py()):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files in a folder, with the WARC fields that follow from each alone."""

    def parse(file: BinaryIO, name: str) -> Iterator[tuple]:
        for number, (url, address, date, kind, content) in enumerate(parse_arc(file, name)):
            head, payload = split_http(content)
            block = sha1_label(content)
            identifier = uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {number} {url} {date} {block}")
            yield (f"<urn:uuid:{identifier}>", url, address, date, kind, head, sha1_label(head), block,
                   sha1_label(payload), len(payload), payload if payloads else b"")

    return _files(spark, path, parse, (
        "record_id string, url string, address string, date string, content_type string, head binary, head_digest string, "
        "block_digest string, payload_digest string, payload_bytes long, payload binary"))


def write_warc(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Convert a folder of ARC files to a new folder of gzipped WARC files.

    Of equal payloads, the record with the largest ``rank``, by default the latest, stays a response.
    ``rank`` may use the columns of ``read_arc`` except ``payload``.
    """
    rank = F.col("date") if rank is None else rank
    shared = read_arc(spark, arc_path, payloads=False).where(F.col("payload_bytes") >= SHARED_BYTES)
    first = shared.groupBy("payload_digest", "payload_bytes").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(rank.alias("rank"), "record_id", "url", "date")).alias("first"))
    first = first.where("n > 1").select("payload_digest", "payload_bytes", F.col("first.record_id").alias("first_id"),
                                        F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date"))
    records = read_arc(spark, arc_path).join(first, ["payload_digest", "payload_bytes"], "left")
    revisit = F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False))
    http = F.length("head") > 0
    iso = lambda date: F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    line = lambda name, value, when=None: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) if when is None else F.when(
        when, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", iso(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("address")),
        line("WARC-Block-Digest", F.when(revisit, F.col("head_digest")).otherwise(F.col("block_digest"))),
        line("WARC-Payload-Digest", F.col("payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        line("WARC-Refers-To", F.col("first_id"), revisit),
        line("WARC-Refers-To-Target-URI", F.col("first_url"), revisit),
        line("WARC-Refers-To-Date", iso(F.col("first_date")), revisit),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", (F.length("head") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), F.col("head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    # the text writer puts bytes as they are, and the end of a WARC record after each
    records.select(record.cast("string").alias("value")).write.options(
        lineSep=RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, **FAST_GZIP).text(warc_path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder. Payloads are held against their digests."""

    def parse(file: BinaryIO, name: str) -> Iterator[tuple]:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{name} has no WARC record where one should start: {version[:200]!r}")
            fields = {}
            while (line := file.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                fields[key.lower()] = value.strip()
            head, payload = split_http(_read(file, int(fields["content-length"]), name))
            _read(file, len(RECORD_END), name)
            label, size = fields["warc-payload-digest"], int(fields["x-payload-length"])
            if fields["warc-type"] != "revisit" and (sha1_label(payload), len(payload)) != (label, size):
                raise ValueError(f"{name}: the payload of {fields['warc-record-id']} differs from its digest")
            yield (fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], head,
                   base64.b32decode(label.removeprefix("sha1:")).hex(), size, fields.get("warc-refers-to"))

    return _files(spark, path, parse, (
        "record_id string, record_type string, url string, date string, head binary, payload_digest string, "
        "payload_bytes long, refers_to string"))


def link_revisits(records: DataFrame, key: str) -> DataFrame:
    """What ``read_warc`` returns, with ``original``: the column ``key`` of the response that a revisit refers to."""
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col(key).alias("original"))
    return records.join(responses, "refers_to", "left")
