"""Writing and reading WARC archives with segmented, chunked and revisit records.

A page becomes a `response` record whose block is an HTTP message in chunked
transfer framing. Blocks longer than a segment continue in `continuation`
records. Pages with equal payloads are stored once: the one with the smallest key
is the response, and the others are `revisit` records that refer to it.

The reader puts segments together again, wherever they lie: it groups them by
the record they continue, orders them by number, checks the total length and
takes off the framing. Only records that have several segments are shuffled.

Spark's own sources write and read the files, so they can lie in any store it knows.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.sources.tables import materialize

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 2000
_RECORD_ID = "urn:record:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ("warc-record-id", "warc-type", "warc-payload-digest", "warc-refers-to", "warc-segment-number",
           "warc-segment-origin-id", "warc-segment-total-length")


def _message(payload: bytes) -> bytes:
    chunks = [b"%x\r\n%b\r\n" % (len(part), part)
              for part in (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))]
    return (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            + b"".join(chunks) + b"0\r\n\r\n")


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(key: object, url: str | None, payload: bytes, first: object | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page; `first` is the key of the page with the same payload, if that is another."""
    digest = "sha1:" + base64.b32encode(sha1(payload).digest()).decode()
    uri = "".join((url or "about:blank").split())
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri}
    own = {"WARC-Record-ID": f"<{_RECORD_ID}{key}>", **common, "WARC-Payload-Digest": digest}
    if first is not None:
        yield _record({"WARC-Type": "revisit", **own, "WARC-Profile": _SAME_PAYLOAD,
                       "WARC-Refers-To": f"<{_RECORD_ID}{first}>"}, b"")
        return
    block = _message(payload)
    http = {"Content-Type": "application/http;msgtype=response"}
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **own, **http}, block)
        return
    yield _record({"WARC-Type": "response", **own, **http, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = {"WARC-Segment-Total-Length": len(block)} if at + segment_bytes >= len(block) else {}
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{_RECORD_ID}{key}/{number}>", **common,
                       "WARC-Segment-Origin-ID": f"<{_RECORD_ID}{key}>", "WARC-Segment-Number": number, **last},
                      block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a new folder of archives. Null pages have an empty payload. Payloads under
    `least_revisit_bytes` are stored every time. `key` must be unique."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    digests = materialize(rows.where(F.length("payload") >= least_revisit_bytes)
                          .select("key", F.unhex(F.sha1("payload")).alias("digest")), "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = materialize(digests.join(firsts, "digest").where("key <> first").select("key", "first"), "revisits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = [record for row in batch.slice(at, 256).to_pylist() for record in page_records(
                    row["key"], row["url"], row["payload"], row["first"], segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (rows.join(revisits, "key", "left").select("key", "url", "payload", "first").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, plain or gzipped."""
    while content[:2] == b"\x1f\x8b":
        parts, rest = [], content
        while rest[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            parts.append(member.decompress(rest))
            rest = member.unused_data
        content = b"".join(parts)
    at = content.find(b"WARC/")
    while at >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields = {name.strip().lower(): value.strip() for name, _, value in
                  (line.partition(":") for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
        start = end + 4
        stop = start + int(fields.get("content-length", 0))
        yield fields, content[start:stop]
        at = content.find(b"WARC/", stop)


def http_payload(message: bytes) -> bytes | None:
    """The body of an HTTP message without its transfer framing; null if a chunk is cut short."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].partition(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record below `path`: record_id, record_type, refers_to,
    payload_digest (as the archive states it) and payload. The payload is null for revisits,
    and for records of which a segment or a part of the framing is missing."""
    def parse(segmented: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column(0):
                    found = []
                    for fields, block in parse_records(content.as_py()):
                        if ("warc-segment-number" in fields) == segmented and fields.get("warc-type") in (
                                "response", "revisit", "continuation"):
                            found.append([*(fields.get(name) for name in _FIELDS), block])
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.binary() if i == len(_FIELDS) else pa.string())
                             for i, c in enumerate(zip(*found))], names)
        return rows

    names = ["id", "type", "digest", "refers_to", "number", "origin", "total", "block"]
    schema = ", ".join(f"{name} {'binary' if name == 'block' else 'string'}" for name in names)
    files = spark.read.format("binaryFile").load(path).select("content")
    pieces = files.mapInArrow(parse(True), schema).select(
        F.coalesce("origin", "id").alias("id"), "type", "digest", "total",
        F.struct(F.col("number").cast("int").alias("number"), "block").alias("piece"))
    whole = pieces.groupBy("id").agg(
        F.lit("response").alias("type"), F.max("digest").alias("digest"), F.lit(None).cast("string").alias("refers_to"),
        F.max(F.col("total").cast("long")).alias("total"), F.sort_array(F.collect_list("piece"))["block"].alias("blocks"))
    single = files.mapInArrow(parse(False), schema).select(
        "id", "type", "digest", "refers_to", F.length("block").cast("long").alias("total"),
        F.array("block").alias("blocks"))

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array, totals: pa.Array) -> pa.Array:
        messages = (b"".join(own.as_py()) for own in blocks)
        return pa.array([http_payload(m) if len(m) == total else None for m, total in zip(messages, totals.to_pylist())],
                        pa.binary())

    bare = lambda c: F.regexp_replace(c, r"^<|>$", "")
    return single.unionByName(whole).select(
        bare("id").alias("record_id"), F.col("type").alias("record_type"), bare("refers_to").alias("refers_to"),
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        F.when(F.col("type") == "response", payload("blocks", "total")).alias("payload"))


def page_index(spark: SparkSession, path: str, key: str = "page_id") -> DataFrame:
    """What the archives hold for each page: `key`, payload_bytes, payload_digest (of the payload
    as read; for revisits that of the response), record_type and refers_to."""
    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([None if p is None else base64.b32encode(sha1(p).digest()).decode()
                         for p in payloads.to_pylist()], pa.string())

    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    found = materialize(read_archives(spark, path).select(
        number("record_id").alias(key), F.length("payload").cast("long").alias("payload_bytes"),
        digest("payload").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")), "pages-read")
    responses = found.where("record_type = 'response'")
    known = responses.select(F.col(key).alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(known, "refers_to", "left")
    return responses.unionByName(revisits)
