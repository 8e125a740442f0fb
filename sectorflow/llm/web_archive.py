"""Write web pages as a deduplicated WARC archive and read the archive back.

Only narrow header rows are shuffled by payload digest.  Of pages with equal payloads the
smallest page_id keeps its response record; the others become revisit records that refer to it
and carry no payload.  Records are written with Spark's text writer, so a lost executor leaves
no partial file, and read back as a stream of records per file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import read_table, stored
from sectorflow.session import work_dir

#: Smallest payload, in bytes, that a revisit record may stand for.
MIN_PAYLOAD = 0
#: Payload bytes in an archive file, on average; a file is read back by one task.
FILE_BYTES = 64 << 20
END = "\r\n"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: each 10 of the 40 hex digits make 8."""
    parts = (F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def find_revisits(pages: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """(page_id, payload_digest, first_id, first_url) of the pages that repeat an earlier payload.

    ``pages`` has page_id, url, payload_digest and payload_bytes.  The originals are a written
    table, so the join can split a digest that very many pages share.
    """
    heads = stored(pages.select("page_id", "url", "payload_digest", "payload_bytes")
                   .where((F.col("payload_bytes") >= min_payload) & F.col("page_id").isNotNull()), "warc-headers")
    firsts = stored(heads.groupBy("payload_digest").agg(F.min(F.struct("page_id", "url")).alias("first"),
                                                        F.max("page_id").alias("last"))
                    .where("last > first.page_id")
                    .selectExpr("payload_digest", "first.page_id as first_id", "first.url as first_url"), "warc-originals")
    return (heads.join(firsts, "payload_digest").where("page_id > first_id")
            .select("page_id", "payload_digest", "first_id", "first_url").distinct())


def write_archive(pages: DataFrame, path: str, written_at: str | None = None,
                  min_payload: int = MIN_PAYLOAD, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of (page_id, url, html) as gzip files in the folder ``path``.

    A null html is an empty payload and a null url leaves its header out.  Rows without page_id
    are always responses, as are exact repeats of an original row.  Other columns are ignored.
    ``written_at`` is the records' date, by default the time of the call.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        base32_sha1(html.cast("binary")).alias("payload_digest"),
                        F.octet_length(html).cast("long").alias("payload_bytes"))
    date = written_at or spark.sql("select date_format(to_utc_timestamp(current_timestamp(), current_timezone()), "
                                   "\"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    revisits = find_revisits(rows, min_payload)
    rows = rows.join(revisits, ["page_id", "payload_digest"], "left")
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0

    def header(name: str, value: Column) -> Column:
        clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
        return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(END)), F.lit(""))

    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    header("Content-Length", F.col("payload_bytes")), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first_id", F.lit(">")))),
        header("WARC-Refers-To-Target-URI", F.col("first_url")),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        header("Content-Length", length), F.lit(END), http, F.when(revisit, "").otherwise(F.col("html")))
    (rows.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(file_bytes // (size + 500)))).text(path))


def records_in(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an open archive file."""
    def headers(lines: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.lower()] = value.strip()
        return found

    while version := stream.readline():
        if version.strip():
            outer = headers(stream)
            block = io.BytesIO(stream.read(int(outer["content-length"])))
            block.readline()
            yield outer, headers(block), block.read()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html) of each record.

    Length and digest of a response are taken from the payload itself; those of a revisit,
    whose html is null, from its headers.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "html": pa.string()}
    schema = pa.schema(list(kinds.items()))

    def number(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for outer, inner, payload in records_in(gzip.open(io.BytesIO(content.as_buffer()))):
                    full = outer["warc-type"] == "response"
                    rows.append(dict(zip(kinds, (
                        number(outer["warc-record-id"]), outer.get("warc-target-uri"),
                        len(payload) if full else int(inner["content-length"]),
                        base64.b32encode(hashlib.sha1(payload).digest()).decode() if full
                        else outer["warc-payload-digest"].removeprefix("sha1:"),
                        outer["warc-type"], number(outer.get("warc-refers-to")),
                        payload.decode("utf-8", "replace") if full else None))))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, html string")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder and list the records read back."""
    path = work_dir(spark, "warc")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).drop("html", "url")
