"""Web archives in which pages with equal payloads are stored once.

Only headers are shuffled to find repeats: the digest of each payload and the id of its page. Of
records with equal payloads, one keeps it; the others become revisit records that refer to it.
Records are text, so Spark's text sink writes them, with the empty lines that end a record as its
line separator.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import NO_ID, column

#: Payloads of fewer bytes are always stored: a revisit record would save nothing.
LEAST_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for each row of ``pages`` to compressed archives in the folder ``path``.

    Among equal payloads of at least ``least_bytes`` bytes, one of the rows with the largest id is a
    response and the rest are revisits. A null payload is empty; a null id comes before all others.
    """
    body = F.coalesce(column(html), F.lit(""))
    address = F.regexp_replace(F.coalesce(column(url), F.lit("about:blank")), r"[\r\n]", "%0A")
    rows = pages.select(F.coalesce(column(page_id).cast("long"), F.lit(NO_ID)).alias("id"), address.alias("url"), body.alias("body"), F.sha1(body).alias("digest"))
    headers = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest", "id").count()
    first = headers.groupBy("digest").agg(F.max("id").alias("first"), F.sum("count").alias("copies")).where("copies > 1")
    repeats = headers.join(first, "digest").select("digest", "id", "first")
    # Rows that are equal in id and payload are told apart by their number.
    number = F.row_number().over(Window.partitionBy("id", "digest").orderBy(F.lit(1)))
    rows = rows.join(repeats, ["id", "digest"], "left").withColumn("number", number)
    revisit = F.col("first").isNotNull() & ((F.col("first") != F.col("id")) | (F.col("number") > 1))
    name = lambda page, n: F.concat(F.lit("<urn:page:"), page, F.lit(":"), n, F.lit(">\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("body"), F.lit("\r\n\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.concat(F.lit(f"revisit\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("first"), F.lit(1)))).otherwise(F.lit("response\r\n")),
        F.lit("WARC-Record-ID: "),
        name(F.col("id"), F.when(revisit | F.col("first").isNull(), F.concat(F.col("digest"), F.lit("-"), F.col("number"))).otherwise(F.lit("1"))),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("body")),
        F.lit("\r\n\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("body")),
    )
    rows.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 10_000).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one uncompressed archive, with the fields of ``RECORD``."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in content[at:end].split(b"\r\n")[1:])
        start = end + 4
        at = start + int(fields[b"Content-Length"])
        head = content.index(b"\r\n\r\n", start)
        size = int(content[start:head].rsplit(b"Content-Length: ", 1)[1])
        page = lambda field: None if (n := int(fields[field].split(b":")[2])) == NO_ID else n
        kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
        payload = content[head + 4 : at] if kind == "response" else None
        if payload is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {fields[b'WARC-Record-ID']} does not match its header")
        yield page(b"WARC-Record-ID"), fields[b"WARC-Target-URI"].decode(), kind, page(b"WARC-Refers-To") if kind == "revisit" else None, digest, size, payload
        at += 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, each payload checked against its header.

    Revisits have no payload; without ``payloads`` the column is null throughout.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows = [r if payloads else (*r[:-1], None) for r in parse_archive(gzip.decompress(content.as_py()))]
                for k in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[k : k + 1000], strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, RECORD)
