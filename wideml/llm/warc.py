"""Write pages as WARC archives and assemble captures from archives.

Each page becomes three records: the request, the response, and metadata. The
request and the metadata name the response they belong to in
``WARC-Concurrent-To``; reading joins the records through these identifiers.
Pages whose payload another page already has become revisits, which name that
page's response and hold no payload of their own.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideml.llm.joins import join_hot

# Records per archive file: bounds what a reading task holds at once.
FILE_RECORDS = 4000
# Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000

_HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Concurrent-To", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To")


def _record(kind: str | Column, name: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """A whole record but for its last line feed. Fields with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name)]
    lines += [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def _name(kind: str, page: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(f":{kind}>"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write three WARC records for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, that with the
    largest ``page_id`` is the response and the others revisit it. A null
    ``html`` is an empty payload. Line breaks in a URL are dropped. The files
    are gzip archives of at most ``FILE_RECORDS`` records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), html.alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    long = pages.where(F.octet_length("html") >= REVISIT_BYTES)
    kept = long.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = join_hot(pages, kept, "digest", "left")
    page, again = F.col("page_id"), F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    response = _name("response", page)
    url = {"WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    request = _record("request", _name("request", page), {"WARC-Concurrent-To": response, **url}, "application/http;msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("")), F.lit(" HTTP/1.1\r\n\r\n")))
    answer = _record(F.when(again, "revisit").otherwise("response"), response,
                     {**url, **digest, "WARC-Refers-To": F.when(again, _name("response", F.col("first")))}, "application/http;msgtype=response",
                     F.concat(F.lit(_HTTP_OK), F.when(again, "").otherwise(F.col("html"))))
    about = _record("metadata", _name("metadata", page), {"WARC-Concurrent-To": response, **url}, "application/warc-fields",
                    F.concat(F.lit("page-id: "), F.coalesce(page.cast("string"), F.lit("")), F.lit("\r\npayload-bytes: "),
                             F.octet_length("html").cast("string"), F.lit("\r\n")))
    records = pages.select(F.explode(F.array(request, answer, about)).alias("value"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["type", "id", "concurrent_to", "url", "digest", "refers_to", "block"]
    for batch in batches:
        for content in batch.column("content"):
            rows = [(*(fields.get(f) for f in _FIELDS), block) for fields, block in parse_records(gzip.decompress(content.as_py()))]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.string()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, one row each."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_rows, "type string, id string, concurrent_to string, url string, digest string, refers_to string, block binary")


def capture_fields(records: DataFrame) -> DataFrame:
    """The fields of :func:`captures` as plain columns, so that a reader of some doesn't move the payloads.

    ``digest`` and ``payload_bytes`` are those that the archive states.
    ``read_digest`` and ``read_bytes`` are computed from the payload itself;
    revisits, which hold none, have the stated ones there.
    """
    def beside(kind: str, block: Column) -> DataFrame:
        return records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("id"), block.alias(kind)).dropDuplicates(["id"])

    text = F.col("block").cast("string")

    def number(field: str) -> Column:
        return F.regexp_extract(text, rf"(?m)^{field}: ([0-9-]+)", 1).try_cast("long")

    metadata = F.struct(number("page-id").alias("page_id"), number("payload-bytes").alias("payload_bytes"))
    payload = F.when(F.col("type") == "response", F.expr(f"substring(block, {len(_HTTP_OK) + 1})"))
    answer = records.where("type IN ('response', 'revisit')").select(
        "id", "url", "type", "refers_to", F.substring_index("digest", ":", -1).alias("digest"), payload.alias("payload"),
        F.sha1(payload).alias("own_digest"), F.octet_length(payload).cast("long").alias("own_bytes"))
    joined = answer.join(beside("request", text), "id", "left").join(beside("metadata", metadata), "id", "left")
    target = F.regexp_extract("refers_to", "capture:(-?[0-9]+):", 1).try_cast("long")
    return joined.select(
        "url", "request", "type", "digest", target.alias("refers_to"), "payload",
        F.col("metadata.page_id").alias("page_id"), F.col("metadata.payload_bytes").alias("payload_bytes"),
        F.coalesce("own_digest", "digest").alias("read_digest"), F.coalesce("own_bytes", "metadata.payload_bytes").alias("read_bytes"))


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with its request and metadata.

    Returns ``page_id``, ``url``, ``request``, ``response`` (``type``, ``digest``,
    ``refers_to`` and, but for revisits, ``payload``) and ``metadata``
    (``payload_bytes``). Records that repeat an identifier are one record.
    A response without request or metadata has nulls there.
    """
    return capture_fields(records).select(
        "page_id", "url", "request", F.struct("type", "digest", "refers_to", "payload").alias("response"), F.struct("payload_bytes").alias("metadata"))
