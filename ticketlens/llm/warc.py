"""Web archives that store equal payloads once.

A page is archived as a ``response`` record with its HTML as payload.  Where
several pages have the same payload, only the one with the largest id keeps it;
the others become ``revisit`` records that refer to it by record id and digest.

Archives are written by Spark's text writer: each record ends with two CR LF
pairs, which serve as the line separator.  They are read back by content length,
so payloads may hold any characters, that separator included.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RECORD_ID = "urn:page:"
#: Rows written to one archive file; keeps files small enough to be read whole.
RECORDS_PER_FILE = 5000

HEADER_SCHEMA = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32: each 5 hexadecimal digits are 4 base32 digits."""
    sha = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolved_headers(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of every page; ``refers_to`` is null for originals.

    Only headers are shuffled by digest.  The originals are found by a partly
    pre-aggregated maximum, and a digest that very many pages share can be
    split in the join, as it meets one row.
    """
    headers = pages.select("page_id", payload_digest(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("original"))
    return headers.join(originals, "digest").select(
        "page_id", "digest", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``page_id, url, html`` below ``folder`` as gzip-compressed archives.

    A null payload is empty, a null address is left out of the header.
    """
    decided = pages.join(resolved_headers(pages), "page_id")
    payload = F.when(F.col("refers_to").isNull(), F.coalesce("html", F.lit(""))).otherwise(F.lit(""))
    original = F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">\r\n"))
    address = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\n"),
        F.coalesce(address, F.lit("")), F.coalesce(original, F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    (decided.withColumn("payload", payload).select(F.concat(header, F.col("payload")).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of one uncompressed archive."""
    at, gap = 0, END.encode()
    while at < len(data):
        stop = data.index(gap, at)
        lines = data[at:stop].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = stop + len(gap)
        end = start + int(headers["Content-Length"])
        yield headers, data[start:end]
        at = end + len(gap)


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(RECORD_ID))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record; length and digest of a response are taken from its payload anew."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for headers, payload in parse_records(gzip.decompress(content)):
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = (headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    rows.append((_page(headers["WARC-Record-ID"]), headers["WARC-Type"], digest,
                                 None if revisit else len(payload), _page(headers["WARC-Refers-To"]) if revisit else None))
                made = pd.DataFrame(rows, columns=["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to"])
                yield made.astype({"payload_bytes": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(read, HEADER_SCHEMA)


def read_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives below ``folder``, revisits with the payload length of the response they refer to."""
    records = read_headers(spark, folder)
    lengths = records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("digest")).agg(
        F.max("payload_bytes").alias("length"))
    return records.join(lengths, F.col("payload_digest") == F.col("digest"), "left").select(
        "page_id", F.coalesce("payload_bytes", "length").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
