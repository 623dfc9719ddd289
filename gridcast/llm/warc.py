"""Web archives (WARC 1.1): a writer, and a reader that recovers from damage.

The writer stores each record as a gzip member of its own. Pages with equal content are
stored once; the others revisit that record. The reader checks every record. Where a
check fails, it searches for the next gzip member or version line that holds a valid
record, goes on from there, and reports the bytes in between as a gap. It does the same
inside a gzip member, which may hold a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.storage import stored

#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000

VERSION = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_START = b"\x1f\x8b\x08"
#: A gzip member without content, which Spark's text writer puts after each record.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
VERSION_START = re.compile(rb"WARC/1\.[01]\r\n")
NEXT_START = re.compile(rb"\x1f\x8b\x08|" + VERSION_START.pattern)
CUT_OFF = "the gzip member is cut off"
READ_BYTES = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes
    http: dict[str, str]


class Damaged(ValueError):
    """Bytes that hold no valid record."""


def sha1_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(key: object) -> str:
    return f"<urn:x-record:{quote(str(key), safe='')}>"


def key_of(uri: str | None) -> str | None:
    return unquote(uri.removeprefix("<urn:x-record:").removesuffix(">")) if uri else None


def record_bytes(key: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record, with the page as an HTTP response.

    A revisit has the HTTP headers of the full payload, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", record_uri(key)),
               ("WARC-Date", date),
               # A line end in an address would start a new header.
               ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri or "")),
               ("WARC-Block-Digest", sha1_label(block)),
               ("WARC-Payload-Digest", sha1_label(payload))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", record_uri(refers_to)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + RECORD_END


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def parse_headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(data: bytes, start: int) -> tuple[Record, int]:
    """The plain record at ``start`` and where it ends; raises ``Damaged`` if a check fails."""
    head_end = data.find(RECORD_END, start)
    if not data.startswith(b"WARC/1.", start) or head_end < 0:
        raise Damaged("no version line or no end of headers")
    headers = parse_headers(data[data.find(b"\r\n", start) + 2:head_end])
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    begin = head_end + len(RECORD_END)
    end = begin + int(headers["content-length"])
    if data[end:end + len(RECORD_END)] != RECORD_END:
        raise Damaged("the record doesn't end where its length says")
    block = data[begin:end]
    if headers.get("warc-block-digest", "").startswith("sha1:") and headers["warc-block-digest"] != sha1_label(block):
        raise Damaged("the block doesn't match its digest")
    http: dict[str, str] = {}
    if headers.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(RECORD_END)
        http = parse_headers(top.partition(b"\r\n")[2])
    if (headers.get("warc-type") == "response" and headers.get("warc-payload-digest", "").startswith("sha1:")
            and headers["warc-payload-digest"] != sha1_label(block)):
        raise Damaged("the payload doesn't match its digest")
    return Record(headers, block, http), end + len(RECORD_END)


def has_digest(record: Record) -> bool:
    """True if a digest has proven the record's block or payload."""
    names = ["warc-block-digest"] + ["warc-payload-digest"] * (record.headers.get("warc-type") == "response")
    return any(record.headers.get(name, "").startswith("sha1:") for name in names)


def read_member(data: bytes, start: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``start``, where it ends, and what is wrong with it.

    Of a damaged member, it is what comes before the damage, and the place of that."""
    unpacker, at, content = zlib.decompressobj(wbits=31), start, []
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(content), len(data), CUT_OFF
        before = unpacker.copy()
        try:
            content.append(unpacker.decompress(data[at:at + READ_BYTES]))
        except zlib.error:
            # The failed call returned nothing: byte by byte, all up to the damage comes out.
            unpacker = before
            break
        at += READ_BYTES
    else:
        return b"".join(content), min(at, len(data)) - len(unpacker.unused_data), ""
    while True:
        try:
            content.append(unpacker.decompress(data[at:at + 1]))
        except zlib.error as error:
            return b"".join(content), at, f"gzip: {error}"
        at += 1


def read_content(content: bytes, damage: str) -> list[Record | str]:
    """The records in a gzip member's content, and the gaps between them as text.

    If the member is damaged, but not just cut off, a record needs a digest to count. A
    single record without a gap beside it must hold the damage itself, if only in its headers."""
    broken = damage not in ("", CUT_OFF)

    def read(data: bytes, start: int) -> tuple[list[Record | str], int, str]:
        record, end = read_record(data, start)
        if broken and not has_digest(record):
            raise Damaged("the gzip member is damaged, and the record has no digest")
        return [record], end, ""

    found = [f"bytes {start} to {end} of the unpacked content: {x}" if isinstance(x, str) else x
             for start, end, x in search(content, read, VERSION_START)]
    return [] if broken and len(found) == 1 else found


def read_at(data: bytes, start: int) -> tuple[list[Record | str], int, str]:
    """What begins at ``start``, where it ends, and the damage there, if any.

    That is one plain record, or the records and gaps of one gzip member."""
    if not data.startswith(GZIP_START, start):
        record, end = read_record(data, start)
        return [record], end, ""
    content, end, damage = read_member(data, start)
    found = read_content(content, damage)
    if not any(isinstance(x, Record) for x in found) and (found or damage):
        raise Damaged(damage or found[0])
    return found, end, damage


def search(data: bytes, read: Callable[[bytes, int], tuple[list[Record | str], int, str]],
           starts: re.Pattern[bytes]) -> Iterator[tuple[int, int, Record | str]]:
    """Reads on from each end, or after damage from the next of the ``starts`` that can be read."""
    at, gap, reason = 0, None, ""
    # The end of the last damaged member, and its records, which may also stand in it uncompressed.
    reached, known = 0, []
    while at < len(data):
        try:
            found, end, damage = read(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if at < reached:
            found = [x for x in found if x not in known]
        # An empty member proves nothing: it doesn't end a gap by itself.
        if found and gap is not None:
            if gap < at:
                yield gap, at, reason
            gap = None
        for x in found:
            yield at, end, x
        if damage:
            # Unpacking may have run past the member's end, so the next one is searched from its start.
            gap, reason, reached, known = min(end, len(data) - 1), damage, end, found
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at = end
    if gap is not None:
        yield gap, len(data), reason


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """``(start, end, record)`` for each valid record of an archive, and
    ``(start, end, reason)`` for each gap between them.

    Records and gaps inside a gzip member have the member's place; where in its content a
    gap lies is part of the reason."""
    return search(data, read_at, NEXT_START)


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(key, refers_to)`` for the rows of (key, payload) whose payload another row holds.

    Of equal payloads of at least ``min_bytes``, that with the largest key is stored.
    Only digests are compared and moved."""
    digests = pages.where(F.octet_length("payload") >= min_bytes).select(
        "key", F.unhex(F.sha2("payload", 256)).alias("digest"))
    shared = (digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.min("key").alias("least"))
              .where(F.col("least") < F.col("refers_to")))
    return (digests.join(shared, "digest").where(F.col("key") < F.col("refers_to"))
            .select("key", "refers_to").distinct())


def write_warc(pages: DataFrame, key: str, uri: str, payload: str, path: str, date: str,
               min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes one record per row to gzipped archives in the folder ``path``.

    ``date`` is the records' WARC-Date. A null payload is stored as an empty one. Repeated
    rows each get a record; those that share the largest key are all stored in full. Rows
    with a null key are always stored in full, under the name None. Other columns are ignored."""
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    same = stored(revisits(rows, min_revisit_bytes), "revisits").withColumnRenamed("key", "_key")
    # A small key may also belong to a row with a short payload, which is stored in full.
    refers = F.when(F.octet_length("payload") >= min_revisit_bytes, F.col("refers_to"))
    rows = rows.join(same, F.col("key") == F.col("_key"), "left").select("key", "uri", "payload", refers.alias("refers_to"))

    def pack(batches):
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                member = gzip_member(record_bytes(row[0], row[1], row[2], row[3], date))
                yield pa.RecordBatch.from_arrays([pa.array([member], pa.binary())], ["record"])

    # The text writer copies a string's bytes as they are, and puts the line separator behind them.
    (rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


ENTRY = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("gap_reason", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("uri", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records and gaps of all archives in a folder, in the columns of ``ENTRY``.

    ``gap_reason`` is null for records; a gap has only its place and its reason. A revisit
    has the length and digest of the full payload, but a null payload. Each archive is
    read by one task, as a whole: keep archives well below an executor's memory."""
    archives = spark.read.format("binaryFile").load(path).select("path", "content")

    def entry(archive: str, start: int, end: int, found: Record | str) -> tuple:
        if isinstance(found, str):
            return archive, start, end, found, *[None] * 7
        kind = found.headers.get("warc-type")
        digest = found.headers.get("warc-payload-digest", "")
        length = len(found.payload) if kind != "revisit" else int(found.http.get("content-length", 0))
        label = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else hashlib.sha1(found.payload).hexdigest()
        return (archive, start, end, None, kind, key_of(found.headers.get("warc-record-id")),
                found.headers.get("warc-target-uri"), key_of(found.headers.get("warc-refers-to")), length, label,
                found.payload if with_payload and kind != "revisit" else None)

    def unpack(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(ENTRY)
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for start, end, found in salvage(content.as_py()):
                    rows.append(entry(archive.as_py(), start, end, found))
                    held += len(rows[-1][-1] or b"") + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.mapInArrow(unpack, ENTRY)
