"""Web archives (WARC files) in which repeated payloads are stored once.

Every page becomes one record. Of pages with equal payloads the one with the
largest id keeps its content as a ``response``; the others become ``revisit``
records that name it. Only digests and ids are shuffled to decide this. Records are
composed by Spark expressions and written by Spark's text writer, whose line
separator is the blank line that ends a record, so archives land on any file system
Spark can reach and a repeated task replaces its own file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table
from quarry.worker import ship_module

#: Records a file may hold; a reader holds one compressed file in memory.
RECORDS_PER_FILE = 5_000
RECORDS_PER_BATCH = 500
NEWLINE, BLANK_LINE = "\r\n", "\r\n\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, record_type string, target_uri string, written_at string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: ``conv`` writes base 32 with the digits 0-9A-V, which are
    then exchanged for the alphabet A-Z2-7."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to``:
    the page whose equal payload stands for this one's, null for pages that keep their own.

    A null ``html`` is an empty payload. Payloads under ``min_bytes`` are never shared.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"),
                           payload_digest(payload).alias("payload_digest"))
    shared = (records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    is_revisit = (F.col("page_id") != F.col("original")) & (F.col("payload_bytes") >= min_bytes)
    return (records.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(is_revisit, F.col("original"))).drop("original"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE)), F.lit(""))


def _urn(page: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write the records of :func:`resolve_revisits` as gzipped WARC files under ``path``.

    Every record gets a new date and id. Line breaks in an address are percent-encoded;
    a null address is left out.
    """
    revisit = F.col("refers_to").isNotNull()
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.col("payload_bytes").cast("string")), F.lit(NEWLINE))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", uri),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", length.cast("string")), F.lit(NEWLINE),
        http, F.when(revisit, "").otherwise(F.col("payload")))
    (records.select(record.alias("value")).write.option("lineSep", BLANK_LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(archive: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to the next blank line, by lower-case name."""
    found = {}
    while (line := archive.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one gzipped archive, as rows of :data:`RECORD_SCHEMA`.

    Raises if a payload does not match its digest.
    """
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():
            warc = _headers(archive)
            block = io.BytesIO(archive.read(int(warc["content-length"])))
            archive.read(len(BLANK_LINE))
            block.readline()
            http = _headers(block)
            digest, payload = warc["warc-payload-digest"].removeprefix("sha1:"), None
            if warc["warc-type"] == "response":
                payload = block.read()
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload in {warc['warc-record-id']}")
            yield (_page(warc.get("warc-record-id")), warc["warc-type"], warc.get("warc-target-uri"), warc["warc-date"],
                   _page(warc.get("warc-refers-to")), digest, int(http["content-length"]), payload)


def _reader(columns: list[str], keep: list[int]) -> Callable:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_archive(content):
                    rows.append([record[k] for k in keep])
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)
    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``; a revisit's payload is null."""
    ship_module(__name__)
    fields = RECORD_SCHEMA.split(", ")[:None if with_payload else -1]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_reader([f.split()[0] for f in fields], list(range(len(fields)))), ", ".join(fields))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all crawled pages, then list the records as read back from the archives."""
    path = scratch_path(spark, "archives")
    write_archives(resolve_revisits(read_table(spark, base, "pages")), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")
