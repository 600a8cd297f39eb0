"""WARC archives: write page captures as linked records, read archives back, and assemble one row per capture."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civix.llm.shared import match, store

_LINE = "\r\n"
_RECORD_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Bytes in one archive file at most, before compression; only a single larger capture exceeds them.
ARCHIVE_BYTES = 128 << 20

#: Captures of up to these sizes are written together, so that each file can hold a fixed number of them.
CAPTURE_SIZES = (16 << 10, 256 << 10, 4 << 20, 64 << 20)

RECORD = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, payload_digest string, "
          "payload_bytes long, fields map<string,string>, payload binary")


def payload_digest(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: each 5 hex digits are 4 base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(head: dict[str, Column | str], block: Column) -> Column:
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v), F.lit(_LINE)) for name, v in head.items()]
    return F.concat(F.lit("WARC/1.1" + _LINE), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit(_RECORD_END), block)


def write_captures(pages: DataFrame, target: str, captured_at: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a request, a response or revisit, and a metadata record for every page (page_id, url, html) to ``target``.

    Of pages with equal payloads, the one with the largest page_id is a full response, and the others revisit it
    without storing the payload again; empty payloads are equal too. A null html is an empty payload, a null url an
    empty target address, and control characters or spaces in an address are written as %20. Pages repeated under
    the largest page_id are all full responses. Other columns are not written. ``captured_at`` is an ISO 8601 UTC time.

    No file holds more than ``archive_bytes`` before compression, unless it is a single capture. To that end the
    captures are written in one pass for each of the ``CAPTURE_SIZES`` that occurs.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
                         html.alias("html"), payload_digest(html).alias("digest"))
    groups = store(pages.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.max_by("url", "page_id").alias("first_url"), F.count(F.lit(1)).alias("copies")), "payloads")
    total = groups.agg(F.sum("copies")).first()[0] or 0
    again = F.col("page_id") < F.col("first_id")
    captures = (match(pages, groups.where("copies > 1"), ["digest"], "left", "copies", total)
                .select("page_id", "url", "html", "digest", F.coalesce(again, F.lit(False)).alias("again"), "first_id", "first_url",
                        *[F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias(k) for k in ("own", "asked", "noted")]))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_RECORD_END))
    host = F.regexp_extract("url", "://([^/?#]*)", 1)
    path = F.regexp_extract("url", "://[^/?#]*([^#]*)", 1)
    shared = {"WARC-Date": captured_at, "WARC-Target-URI": F.col("url")}
    request = _record({"WARC-Type": "request", "WARC-Record-ID": F.col("asked"), "WARC-Concurrent-To": F.col("own"), **shared,
                       "Content-Type": "application/http;msgtype=request"},
                      F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                               F.lit(f" HTTP/1.1{_LINE}Host: "), host, F.lit(_RECORD_END)))
    answer = {"WARC-Record-ID": F.col("own"), **shared, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
              "Content-Type": "application/http;msgtype=response"}
    response = F.when(F.col("again"), _record(
        {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
         "WARC-Refers-To-Target-URI": F.col("first_url"), "WARC-Refers-To-Date": captured_at, **answer}, http)
    ).otherwise(_record({"WARC-Type": "response", **answer}, F.concat(http, F.col("html"))))
    page = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_LINE)), F.lit(""))
    source = F.when(F.col("again"), F.concat(F.lit("refers-to-page: "), F.col("first_id").cast("string"), F.lit(_LINE))).otherwise("")
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": F.col("noted"), "WARC-Concurrent-To": F.col("own"), **shared,
                        "Content-Type": "application/warc-fields"}, F.concat(page, source))
    stored = F.when(F.col("again"), 0).otherwise(F.octet_length("html"))
    # Three records repeat the address up to seven times; their other headers take less than 2 KB.
    size = stored + 7 * F.greatest(F.octet_length("url"), F.coalesce(F.octet_length("first_url"), F.lit(0))) + 2048
    size_class = sum((F.when(size > limit, 1).otherwise(0) for limit in CAPTURE_SIZES), F.lit(0))
    captures = captures.withColumn("size_class", size_class)
    found = sorted(r.size_class for r in captures.select("size_class").distinct().collect()) or [0]
    for at in found:
        a_file = max(1, archive_bytes // CAPTURE_SIZES[at]) if at < len(CAPTURE_SIZES) else 1
        # A record ends with two line breaks, so Spark's text writer, told to end its lines so, writes valid archives.
        (captures.where(F.col("size_class") == at).select(F.explode(F.array(request, response, metadata)).alias("value"))
         .write.mode("errorifexists" if at == found[0] else "append").option("lineSep", _RECORD_END).option("compression", "gzip")
         .option("maxRecordsPerFile", 3 * a_file).text(target))


class _Reader:
    """Reads a gzip file's bytes piece by piece."""

    def __init__(self, data: bytes):
        self.data, self.at, self.held = data, 0, bytearray()
        self.unzip = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unzip.eof:
            rest, self.unzip = self.unzip.unused_data, zlib.decompressobj(31)
            if rest:
                self.held += self.unzip.decompress(rest)
                return True
        if self.at >= len(self.data):
            return False
        self.held += self.unzip.decompress(self.data[self.at:self.at + (1 << 18)])
        self.at += 1 << 18
        return True

    def take(self, n: int) -> bytes:
        while len(self.held) < n and self._more():
            pass
        taken = bytes(self.held[:n])
        del self.held[:n]
        return taken

    def head(self) -> bytes:
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            if not self._more():
                return b""
        return self.take(end + 4)


def _fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(_LINE))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def parse_records(data: bytes, types: tuple[str, ...], with_payload: bool) -> Iterator[dict]:
    """The records of the named types in one gzip archive. Raises ValueError on a record cut short."""
    reader = _Reader(data)
    while head := reader.head():
        fields = _fields(head)
        named = dict(fields)
        size = int(named["content-length"])
        block = reader.take(size)
        if len(block) < size:
            raise ValueError(f"record {named.get('warc-record-id')} is cut short")
        reader.take(4)
        kind = named["warc-type"]
        if kind not in types:
            continue
        row = {"record_id": named["warc-record-id"], "record_type": kind, "concurrent_to": [v for k, v in fields if k == "warc-concurrent-to"],
               "target_uri": named.get("warc-target-uri"), "payload_digest": None, "payload_bytes": None, "fields": [], "payload": None}
        if kind == "metadata":
            row["fields"] = list(dict(_fields(block)).items())
        else:
            http, _, payload = block.partition(b"\r\n\r\n")
            row["fields"] = list(dict(_fields(http)).items())
            if kind == "response":
                row |= {"payload_bytes": len(payload), "payload": payload if with_payload else None,
                        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
            elif kind == "revisit":
                row |= {"payload_bytes": int(dict(row["fields"])["content-length"]),
                        "payload_digest": named["warc-payload-digest"].removeprefix("sha1:")}
        yield row


def read_records(spark: SparkSession, path: str, types: tuple[str, ...], with_payload: bool = True) -> DataFrame:
    """Records of the named types from the archives in ``path``. A response's size and digest are taken from its payload.

    One task reads one compressed file at a time, so archives from elsewhere must fit a task's memory, and 2 GB.
    """
    kind = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("target_uri", pa.string()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for row in parse_records(data.as_py(), types, with_payload):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kind)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row per capture: page_id, request, response and metadata, joined through their concurrent-to identifiers.

    ``response`` is a response or revisit record. It may name its request and metadata, or they may name it. A capture
    without request or metadata keeps its row, with nulls there.
    """
    answer = F.col("record_type").isin("response", "revisit")
    records = store(read_records(spark, path, ("response", "revisit", "request", "metadata"), False), "records")
    answers = read_records(spark, path, ("response", "revisit")) if with_payload else records.where(answer)
    parts = records.where(~answer).select("record_id", "record_type", "concurrent_to", "target_uri", "fields")
    named = records.where(answer).select(F.col("record_id").alias("capture"), F.explode(F.array_distinct("concurrent_to")).alias("record_id"))
    linked = (parts.withColumn("capture", F.explode(F.array_distinct("concurrent_to")))
              .unionByName(parts.join(named, "record_id").where(~F.array_contains("concurrent_to", F.col("capture")))))
    asked = linked.where("record_type = 'request'").select("capture", F.struct("record_id", "target_uri", "fields").alias("request"))
    noted = linked.where("record_type = 'metadata'").select("capture", F.struct("record_id", "fields").alias("metadata"))
    return (answers.select(F.col("record_id").alias("capture"), F.struct("*").alias("response"))
            .join(asked, "capture", "left").join(noted, "capture", "left")
            .select(F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "request", "response", "metadata"))
