"""WARC archives in which repeated payloads are stored once.

Pages with equal payloads are found by shuffling their digests, not their
payloads.  The first page of each payload becomes a ``response`` record, the
others become ``revisit`` records that refer to it.  Archives are written by
Spark's text writer, whose line separator is the end of a WARC record, and so
go to any storage that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalclean.llm.common import read_table
from vitalclean.workspace import fresh_path, materialize

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payload bytes per archive file; a file is read by one task.
FILE_BYTES = 16_000_000


def base32(sha1: Column) -> Column:
    """Base32 text of a SHA-1 in hex: every five hex digits are four base32 digits."""
    groups = [F.lpad(F.conv(F.substring(sha1, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), string.digits + string.ascii_uppercase[:22], string.ascii_uppercase + "234567")


def uuid_of(row: Column) -> Column:
    """A record id of its own for each value of ``row``."""
    uuid = F.regexp_replace(F.md5(row.cast("string")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def find_revisits(heads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``record_id`` of each record whose payload another one holds, and ``refers_to``, that one's id.

    Of payloads that are equal and have at least ``least_bytes`` bytes, the
    one with the smallest ``page_id`` (null ones last, and one of repeated
    rows) is the original.
    """
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "record_id")
    heads = heads.where(F.col("bytes") >= least_bytes)
    firsts = heads.groupBy("sha1").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = firsts.select("sha1", F.col("first.record_id").alias("refers_to"))
    return heads.join(firsts, "sha1").where("record_id <> refers_to").select("record_id", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (``row``, ``page_id``, ``url``, ``html``) into new gzip files in ``path``.

    ``row`` is a value of its own for every row that is the same whenever the
    pages are read: they are read once for their digests and once to write
    them, so that payloads are moved only once.  A null ``html`` is an empty
    payload.  The archives are WARC 1.1.  The page's id goes into the field
    ``X-Page-ID``, which is left out for a null one.  White space in a URL is
    percent-encoded.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(uuid_of(F.col("row")).alias("record_id"), "page_id", "url", payload.alias("payload"))
    bytes_, sha1 = F.octet_length("payload"), F.sha1(F.col("payload").cast("binary"))
    heads = materialize(pages.select("record_id", "page_id", bytes_.alias("bytes"), sha1.alias("sha1")), "heads")
    revisits = materialize(find_revisits(heads, least_bytes), "revisits")
    files = max(math.ceil((heads.agg(F.sum("bytes")).first()[0] or 0) / FILE_BYTES), 1)
    rows = pages.repartition(files, "record_id").join(revisits, "record_id", "left")

    fresh = F.col("refers_to").isNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\s\p{Cntrl}]", "%20")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", bytes_),
        F.lit("\r\n"),
    )
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(fresh, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", now),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(sha1))),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(~fresh, PROFILE)),
        line("X-Page-ID", F.col("page_id")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(http) + F.when(fresh, bytes_).otherwise(0)),
        F.lit("\r\n"),
        http,
        F.when(fresh, F.col("payload")).otherwise(""),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and HTTP body of each record of an archive."""
    at = 0
    while (stop := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:stop].decode("utf-8").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, at = stop + 4, stop + 4 + int(fields["content-length"])
        yield fields, data[data.index(b"\r\n\r\n", start, at) + 4 : at]
        at += len(END)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of gzip archives in ``path``, payloads checked against their digests."""
    columns = ["record_id", "page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    schema = "record_id string, page_id long, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, body in parse_archive(zlib.decompress(content, 31)):
                    digest, whole = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
                    if whole and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                    page = fields.get("x-page-id")
                    row = (fields["warc-record-id"], int(page) if page else None, fields["warc-target-uri"], fields["warc-type"])
                    row += (fields.get("warc-refers-to"), digest, len(body) if whole else None)
                    rows.append((*row, body if whole else None) if with_payload else row)
                out = pd.DataFrame(rows, columns=columns + ["payload"] * with_payload)
                yield out.astype({"page_id": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, schema + ", payload binary" * with_payload)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with revisits completed from the responses that they refer to.

    Adds ``refers_to_page``; a revisit whose response isn't there keeps nulls.
    """
    added = [c for c in ("payload_bytes", "payload") if c in records.columns]
    originals = records.where("record_type = 'response'")
    originals = originals.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("refers_to_page"),
        *[F.col(c).alias(f"original_{c}") for c in added],
    )
    joined = records.join(originals, "refers_to", "left")
    whole = {c: F.coalesce(c, f"original_{c}") for c in added}
    return joined.withColumns(whole).select(*records.columns, "refers_to_page")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written as archives and read back."""
    path = fresh_path(spark, "archives")
    row = F.concat_ws("/", "_metadata.file_path", "_metadata.row_index")
    write_archives(read_table(spark, tables, "pages").select(row.alias("row"), "page_id", "url", "html"), path)
    records = resolve_revisits(materialize(read_archives(spark, path), "records"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to")
    )
