"""Write pages as WARC archives with Spark, and put them together again from any archives.

An archive is a file of gzipped WARC/1.1 records. A page is a ``response``
whose HTTP body is sent in chunks. If another page has the same payload, only
the one with the largest id is stored; the others are ``revisit`` records
that refer to it. Blocks longer than a segment are split over ``continuation``
records, which may lie in other archives.

Reading undoes this: segments are grouped by the record they continue,
ordered by number, checked against the stated total length, and joined; then
the chunks are decoded.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int | None, digest: str, copy: int = 0) -> str:
    """A version 8 UUID made of a page id, the start of its payload's digest, and the number of a repeated row."""
    number = (1 << 64 if key is None else 0) | (key or 0) % (1 << 64)
    high, low = number >> 32, number & 0xFFFFFFFF
    salt = int.from_bytes(base64.b32decode(digest)[:4], "big") >> 2
    return f"<urn:uuid:{uuid.UUID(int=(copy >> 12) % (1 << 14) << 114 | high << 80 | 8 << 76 | copy % (1 << 12) << 64 | 2 << 62 | salt << 32 | low)}>"


def page_of(name: str) -> int | None:
    """The page id in a record id of :func:`record_id`."""
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 112 & 1:
        return None
    key = (number >> 80 & 0xFFFFFFFF) << 32 | number & 0xFFFFFFFF
    return key - (1 << 64) if key >> 63 else key


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def from_chunks(framed: bytes) -> bytes:
    """The payload in chunked transfer framing; chunk extensions and trailers are passed over.

    Framing that is cut short or damaged raises a ``ValueError``.
    """
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        if size < 0 or len(parts[-1]) < size:
            raise ValueError("a chunk ends early")
        at = end + 4 + size


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": str(len(block))}.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_records(key: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The gzipped records of one page."""
    digest = payload_digest(payload)
    own = record_id(key, digest, copy)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": own, "WARC-Date": date,
              "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, digest)}
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": "1"}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": str(number)}
        if at + segment_bytes >= len(block):
            more["WARC-Segment-Total-Length"] = str(len(block))
        yield _record(more, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record or more for every row of ``pages`` below ``folder``, in archives of about ``archive_bytes``.

    The payload is the text in UTF-8, a null one is empty. Of equal payloads
    of at least ``min_revisit_bytes`` the largest id is the response; rows
    that share this id, and rows without id, are responses too.
    """
    source = pages.select(F.col(id_column).cast("long").alias("key"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    digests = source.where(f"octet_length(payload) >= {min_revisit_bytes}").select("key", F.sha1("payload").alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("key").alias("last"), F.min("key").alias("first")).where("first < last")
    revisits = digests.join(shared, "digest").where("key < last").select("key", "digest", "last").distinct()
    same_row = Window.partitionBy("key", "digest").orderBy("key")
    told = source.withColumn("digest", F.sha1("payload")).join(revisits, ["key", "digest"], "left").withColumn("copy", F.row_number().over(same_row) - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, url, payload, last, copy in zip(*[batch.column(c) for c in ("key", "url", "payload", "last", "copy")], strict=True):
                for record in page_records(key.as_py(), copy.as_py(), url.as_py(), payload.as_py(), last.as_py(), date, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= archive_bytes:
                        yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(held)], pa.binary())})
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(held)], pa.binary())})

    # Spark's text files hold the bytes as they are. A zero byte after the last gzip member is padding.
    (told.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder))


def _plain_parts(content: bytes) -> Iterator[bytes]:
    """An archive's gzip members unpacked one by one, or the archive as it is."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    at = 0
    while content[at:at + 2] == b"\x1f\x8b":
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof and at < len(content):
            piece = content[at:at + 8192]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in an archive, gzipped by record or as it is."""
    for plain in _plain_parts(content):
        at = 0
        while at < len(plain.rstrip(b"\r\n\0")):
            end = plain.index(b"\r\n\r\n", at)
            lines = plain[at:end].decode("utf-8", "replace").split("\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            size = int(fields["content-length"])
            yield fields, plain[end + 4:end + 4 + size]
            at = end + 4 + size + 4


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: the header fields that matter here, and the block."""
    names = {"record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "digest": "warc-payload-digest", "refers_to": "warc-refers-to",
             "origin": "warc-segment-origin-id", "segment": "warc-segment-number", "total": "warc-segment-total-length"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                for fields, block in parse_archive(content.as_py()):
                    rows.append({k: fields.get(v) for k, v in names.items()} | {"block": block})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([(k, pa.string()) for k in names] + [("block", pa.binary())])
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(read, ", ".join([f"{k} string" for k in names] + ["block binary"]))
    return found.withColumns({"segment": F.col("segment").cast("int"), "total": F.col("total").cast("long")})


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The whole responses and revisits in ``folder``: (record_id, record_type, url, digest, refers_to, payload_bytes, payload).

    A record that is split is joined from its segments. If one is missing, the
    lengths don't add up or a chunk is cut short, ``payload`` and
    ``payload_bytes`` are null. A revisit has no payload, but its size.
    """
    records = read_records(spark, folder)
    whole = records.where("segment IS NULL AND record_type IN ('response', 'revisit')")
    # The segments of one record; their number follows from its length alone.
    split = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
             .agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "url", "digest", "refers_to")],
                  F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    complete = "transform(parts, p -> p.segment) = sequence(1, size(parts)) AND aggregate(parts, 0L, (n, p) -> n + octet_length(p.block)) = total"
    joined = split.withColumn("block", F.when(F.expr(complete), F.expr("array_join(transform(parts, p -> hex(p.block)), '')"))).withColumn("block", F.unhex("block"))
    columns = ["record_id", "record_type", "url", "digest", "refers_to", "block"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, sizes = [], []
            for block in batch.column("block"):
                head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
                if not head:
                    payload = None
                elif fields.get(b"transfer-encoding", b"").lower() == b"chunked":
                    try:
                        payload = from_chunks(body)
                    except ValueError:
                        payload = None
                else:
                    payload = body
                payloads.append(payload)
                sizes.append(None if payload is None else max(len(payload), int(fields.get(b"content-length", 0))))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns[:-1]], pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
                                             [*columns[:-1], "payload_bytes", "payload"])

    found = whole.select(*columns).unionByName(joined.select(*columns)).mapInArrow(decode, ", ".join([f"{c} string" for c in columns[:-1]] + ["payload_bytes long", "payload binary"]))
    return found.withColumn("payload", F.when(F.col("record_type") != "revisit", F.col("payload")))


def page_id_of(column: str) -> Column:
    """The page id in a column of record ids of :func:`record_id`; null for null."""
    digits = F.replace(F.regexp_extract(column, "uuid:([0-9a-f-]{36})", 1), F.lit("-"), F.lit(""))
    signed = F.conv(F.concat(F.substring(digits, 5, 8), F.substring(digits, 25, 8)), 16, -10).cast("long")
    no_id = F.conv(F.substring(digits, 4, 1), 16, 10).cast("int") % 2 == 1
    return F.when((digits != "") & ~no_id, signed)
