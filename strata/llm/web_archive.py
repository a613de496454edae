"""WARC archives of web pages: written from a table, read back as captures.

A page is written as three records that share one transaction: the request, the
response (or a revisit, where an earlier record holds the same payload) and a
metadata record.  Request and metadata name the response they belong to in
``WARC-Concurrent-To``; reading joins the records of a transaction through it
into one nested row per capture.

Archives are ordinary Spark text output with the record separator as line end,
so writing is committed by Spark like any table and survives lost executors.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.url_filter import url_host, url_path

LEAST_REVISIT_BYTES = 1000
PAGES_PER_FILE = 500
_END = "\r\n\r\n"
_RECORD = pa.schema(
    [
        ("kind", pa.string()),
        ("record_id", pa.string()),
        ("concurrent_to", pa.string()),
        ("target_uri", pa.string()),
        ("digest", pa.string()),
        ("http_length", pa.int64()),
        ("payload", pa.binary()),
        ("fields", pa.map_(pa.string(), pa.string())),
    ]
)
_RECORD_DDL = (
    "kind string, record_id string, concurrent_to string, target_uri string, digest string,"
    " http_length long, payload binary, fields map<string,string>"
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record(kind: Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", record_id),
        *headers,
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archive(
    pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write one transaction per row of ``pages`` as gzipped WARC files under the new folder ``folder``.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the row with the
    largest id is written in full and the others as revisits of it; a null id
    counts as the smallest.  Null pages have an empty payload.  Line breaks in a
    URL are percent-encoded.  ``date`` is the capture time (ISO 8601, UTC).
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    name = lambda id_, url, digest, kind: F.concat(
        F.lit("<urn:sha256:"), F.sha2(F.to_json(F.struct(id_, url, digest, F.lit(kind))), 256), F.lit(">")
    )
    rows = rows.withColumn("response_id", name(F.col("id"), F.col("url"), F.col("digest"), "response"))
    originals = (
        rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "response_id")).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    rows = rows.join(originals, "digest", "left").withColumn("revisit", ~F.col("original.id").eqNullSafe(F.col("id")) & F.col("original").isNotNull())
    original = F.when(F.col("revisit"), F.col("original"))
    about = [_header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.lit(date))]
    belongs = _header("WARC-Concurrent-To", F.col("response_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.col("response_id"),
        about
        + [
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            _header("WARC-Refers-To", original["response_id"]),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
        ],
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))),
    )
    path = F.when(url_path(F.col("url")) == "", "/").otherwise(url_path(F.col("url")))
    request = _record(
        F.lit("request"),
        name(F.col("id"), F.col("url"), F.col("digest"), "request"),
        about + [belongs, F.lit("Content-Type: application/http; msgtype=request\r\n")],
        F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), url_host(F.col("url")), F.lit(_END)),
    )
    metadata = _record(
        F.lit("metadata"),
        name(F.col("id"), F.col("url"), F.col("digest"), "metadata"),
        about + [belongs, F.lit("Content-Type: application/warc-fields\r\n")],
        F.concat(_header("page-id", F.col("id").cast("string")), _header("refers-to-page", original["id"].cast("string"))),
    )
    (
        rows.select(F.concat_ws(_END, request, response, metadata).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(folder)
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n") if b":" in line)
    return {name.strip().decode().lower(): value.strip().decode() for name, _, value in lines}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed WARC file, cut by their lengths, not by their content."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        body = archive.index(b"\r\n\r\n", at) + 4
        head = _fields(archive[at : body - 4])
        at = body + int(head["content-length"])
        block, kind = archive[body:at], head["warc-type"]
        http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", None)
        yield {
            "kind": kind,
            "record_id": head.get("warc-record-id"),
            "concurrent_to": head.get("warc-concurrent-to"),
            "target_uri": head.get("warc-target-uri"),
            "digest": re.sub("^sha1:", "", head["warc-payload-digest"]) if "warc-payload-digest" in head else None,
            "http_length": int(_fields(http).get("content-length", len(payload))) if payload is not None else None,
            "payload": payload if kind == "response" else None,
            "fields": list(_fields(block).items()) if kind == "metadata" else None,
        }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            archive = content.as_py()
            archive = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
            held, size = [], 0
            for record in parse_records(archive):
                held.append(record)
                size += len(record["payload"] or b"")
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(held, _RECORD)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _RECORD)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture of the archives in ``folder``: ``target_uri`` and the
    nested ``request``, ``response`` and ``metadata`` records (null where missing).

    ``response.kind`` is ``response`` or ``revisit``; a revisit has no payload,
    but its digest and ``http_length`` are those of the full payload.  Pages that
    were written more than once with equal id, URL and content come back as often.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, _RECORD_DDL)
    part = lambda kinds, *columns: F.max(F.when(F.col("kind").isin(*kinds), F.struct(*columns)))
    answers = ("response", "revisit")
    return (
        records.withColumn("fields", F.to_json("fields"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
        .agg(
            F.max("target_uri").alias("target_uri"),
            part(["request"], "record_id").alias("request"),
            part(answers, "record_id", "kind", "digest", "http_length", "payload").alias("response"),
            part(["metadata"], "record_id", "fields").alias("metadata"),
            F.greatest(F.count_if(F.col("kind").isin(*answers)), F.lit(1)).alias("times"),
        )
        .withColumn("metadata", F.col("metadata").withField("fields", F.from_json("metadata.fields", "map<string,string>")))
        .withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
        .drop("capture", "times", "time")
    )
