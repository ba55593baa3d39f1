"""Web archives: writing captures as WARC files, reading the records back, and joining them to captures.

Spark's text writer ends each row with a separator; with the blank lines that
end a WARC record as separator, its files are WARC files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import SLICE_BYTES, fresh_folder, saved
from atelier.sources.tables import read_table

CRLF = "\r\n"
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "type string, record_id string, concurrent_to string, headers map<string,string>, block binary"


def _record(kind: Column | str, record_id: Column, block: Column, **headers: Column | str) -> Column:
    """One record without its final blank lines; NULL headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{k.replace("_", "-"): v for k, v in headers.items()}}
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v) for k, v in named.items()]
    return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit(CRLF)), block)


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  records_per_file: int = 60_000) -> None:
    """Write a request, a response (or revisit) and a metadata record for every page.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is stored, and the others are revisits of it. Equal rows with that
    id are all stored. NULL html is an empty payload; a NULL id counts as smallest.
    """
    page = pages.select(F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), "[\r\n]", "").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    page = page.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    originals = (page.where(F.col("size") >= REVISIT_BYTES).groupBy(F.col("digest").alias("_digest"))
                 .agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    joined = page.join(originals, page.digest == originals._digest, "left").withColumn("capture", F.expr("uuid()"))
    revisit = F.coalesce(F.col("_original") > F.col("page_id"), F.col("_original").isNotNull() & F.col("page_id").isNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    own = lambda end: F.concat(F.lit("<urn:uuid:"), F.substring("capture", 1, 35), F.lit(end), F.lit(">"))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    host = F.coalesce(F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.nullif(F.regexp_extract("url", "^[a-z]+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    common = {"WARC_Date": date, "WARC_Target_URI": F.col("url")}
    records = F.array(
        _record("request", own("1"), F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2)),
                WARC_Concurrent_To=own("0"), Content_Type="application/http;msgtype=request", **common),
        _record(F.when(revisit, "revisit").otherwise("response"), own("0"),
                F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
                WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Profile=F.when(revisit, F.lit(REVISIT_PROFILE)),
                Content_Type="application/http;msgtype=response", **common),
        _record("metadata", own("2"), F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)),
                WARC_Concurrent_To=own("0"), Content_Type="application/warc-fields", **common))
    (joined.select(F.explode(records).alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, plain or gzip, read as a stream."""
    stream = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_archive(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of the given types: ``type``, ``record_id``, ``concurrent_to``, ``headers`` and ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.string()
        types = [text, text, text, pa.map_(text, text), pa.binary()]
        names = ["type", "record_id", "concurrent_to", "headers", "block"]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_records(content.as_py()):
                    if headers.get("warc-type") not in kinds:
                        continue
                    rows.append((headers["warc-type"], headers.get("warc-record-id"), headers.get("warc-concurrent-to"),
                                 list(headers.items()), block))
                    size += len(block) + 500
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # One file at a time: a batch of files could outgrow memory.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, RECORDS)


def assemble(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: ``request``, ``response`` (or revisit), ``payload`` and all ``metadata`` records.

    Requests and metadata name the response they belong to. A response without
    them keeps NULL and an empty list. The payload is what follows the HTTP header.
    """
    record = F.struct("record_id", "headers", "block")
    about = (read_archive(spark, path, ("request", "metadata")).where("concurrent_to IS NOT NULL").groupBy("concurrent_to")
             .agg(F.first(F.when(F.col("type") == "request", F.struct("record_id", "block")), ignorenulls=True).alias("request"),
                  F.collect_list(F.when(F.col("type") == "metadata", F.struct("record_id", "block"))).alias("metadata")))
    answers = read_archive(spark, path, ("response", "revisit")).select("type", "record_id", record.alias("response"))
    joined = answers.join(about, answers.record_id == about.concurrent_to, "left")
    head = F.instr(F.col("response.block").cast("string"), CRLF * 2)  # the header is ASCII, so characters are bytes
    payload = F.when(head > 0, F.substring("response.block", head + 4, F.octet_length("response.block"))).otherwise(F.lit(b""))
    return joined.select("type", "request", "response", "metadata", payload.alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and report each capture's full payload and what it refers to."""
    path = fresh_folder(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    field = F.regexp_extract(F.col("metadata")[0]["block"].cast("string"), "pageId: *([^\r\n]*)", 1)
    captures = saved(assemble(spark, path).select(
        F.nullif(field, F.lit("")).cast("long").alias("page_id"), "type", F.octet_length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"), F.regexp_extract(F.col("response.headers")["warc-payload-digest"], "sha1:(.*)", 1).alias("digest")), "captures")
    # A revisit has no payload of its own; the response with its digest has it.
    stored = (captures.where("type = 'response'").groupBy("digest")
              .agg(F.max("page_id").alias("_page"), F.max("size").alias("_size"), F.max("sha1").alias("_sha1")))
    revisits = captures.where("type = 'revisit'").join(stored, "digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (captures.where("type = 'response'").select("page_id", "size", "sha1", "type", F.lit(None).cast("long")).toDF(*columns)
            .unionByName(revisits.select("page_id", "_size", "_sha1", "type", "_page").toDF(*columns)))
