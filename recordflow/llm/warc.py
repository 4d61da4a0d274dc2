"""Deduplicated WARC archives of pages.

Only headers are shuffled by payload digest: the record with the smallest page id
of each digest keeps its payload, the others become revisit records that refer to
it. Spark's own text writer makes the files, one record per line with the blank
lines that end a WARC record as line separator, so archives can lie in any store
that Spark writes, and a lost executor's file is written again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.llm import tables
from recordflow.session import new_run_dir

# Payloads under this size are stored again: a revisit record would save nothing.
MIN_REVISIT_BYTES = 0
# Records per archive file, as a reader takes one file at a time.
FILE_RECORDS = 5_000

END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"([\w-]+): ?(.*?)\r\n")


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: 20 bits, five hexadecimal
    digits, are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), at, 5), 16, 32), 4, "0")
              for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, payload_digest and ``refers_to``:
    the smallest page id with an equal payload, or null where it is the page's own,
    where the payload has fewer than ``min_bytes`` bytes, or where no page with it has an id."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("payload_digest", base32_sha1(F.col("payload")))
    headers = tables.write_once(rows.where(F.octet_length("payload") >= min_bytes)
                                .select("page_id", "payload_digest").distinct(), "headers")
    firsts = headers.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    revisits = (headers.join(firsts, "payload_digest").where(~F.col("first_id").eqNullSafe(F.col("page_id")))
                .select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"),
                        F.col("first_id").alias("refers_to")))
    # Payloads go by page, so that one page stored a million times fills no single task.
    same = rows.page_id.eqNullSafe(revisits.id) & (rows.payload_digest == revisits.digest)
    return rows.join(revisits, same, "left").drop("id", "digest")


def write_archives(resolved: DataFrame, path: str, date: datetime) -> None:
    """Write one gzipped WARC file per task, with response records whole and revisit
    records without their payload."""
    head = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    # Line breaks in an address would end its header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        head("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        head("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page, F.lit(">"))),
        head("WARC-Date", F.lit(date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        head("WARC-Target-URI", url),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            head("WARC-Profile", F.lit(_PROFILE)),
            head("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))
        )).otherwise(""),
        head("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)
    (resolved.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; lengths decide where a record ends."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n", at) + 2
        if not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        end = content.index(b"\r\n\r\n", at) + 4
        fields = {name.decode(): value.decode() for name, value in _FIELD.findall(content, start, end)}
        at = end + int(fields["Content-Length"])
        yield fields, content[end:at]
        at += len(END)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import gzip

    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in parse_records(gzip.decompress(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(_FIELD.findall(http + b"\r\n")[-1][1])
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], length,
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                             number(fields.get("WARC-Refers-To")),
                             payload.decode() if fields["WARC-Type"] == "response" else None))
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives; a revisit record's payload is null."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_records, "page_id long, url string, payload_bytes long, payload_digest string, "
                                      "record_type string, refers_to long, payload string")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of all pages, from the deduplicated archives written for them.

    A null page is an empty payload, a null address an empty one. Pages without an id
    are archived and refer to an equal page that has one; a repeated row is a response
    again if its first is. Other columns are not read."""
    path = new_run_dir(spark, "archives")
    write_archives(resolve_revisits(tables.read(spark, folder, "pages")), path, datetime.now(timezone.utc))
    return read_archives(spark, path).drop("payload", "url")
