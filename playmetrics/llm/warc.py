"""Web archives (WARC 1.1): a writer, and a reader that carries on past damage.

Every record is a gzip member of its own.  The reader checks each record's
form, length and payload digest.  Where a check fails it searches for the next
gzip member or version line that starts a sound record, goes on from there,
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmetrics.llm.files import new_file, open_file
from playmetrics.session import materialize, scratch_path, sized_broadcast

#: Bytes after which a task begins its next archive.
ARCHIVE_BYTES = 256 << 20
#: Bytes read from an archive at a time.
WINDOW_BYTES = 1 << 20
#: A record starts with this many bytes of header at most.
MAX_HEADER_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_PIECES = pa.schema({
    "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "problem": pa.string(),
    "record_type": pa.string(), "name": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
})


class Piece(NamedTuple):
    """A record, or a gap if ``problem`` says why its bytes were left out."""

    offset: int
    length: int
    problem: str | None
    headers: dict[str, str]
    payload: bytes | None


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response, or a revisit without payload if it refers to another page."""
    # Only printable ASCII may stand in a header line.
    target = quote(url or f"urn:page:{name}", safe="!#$%&'()*+,/:;=?@[]~")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    block = _HTTP % len(payload)
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bytes:
    """Reads any range of a file through a window."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.size, self.start, self.window = stream, stream.size(), 0, b""

    def get(self, at: int, size: int) -> bytes:
        if at < self.start or at + size > self.start + len(self.window):
            self.start, self.window = at, self.stream.read_at(max(size, WINDOW_BYTES), at)
        return self.window[at - self.start : at - self.start + size]


def _unzip(source: _Bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if not (packed := source.get(at, 1 << 14)):
            raise ValueError("cut short")
        parts.append(member.decompress(packed))
        at += len(packed)
    return b"".join(parts), at - len(member.unused_data)


def _record_at(source: _Bytes, at: int) -> Piece:
    """The sound record at ``at``; ValueError or zlib.error if there is none."""
    zipped = source.get(at, 2) == b"\x1f\x8b"
    data, end = _unzip(source, at) if zipped else (source.get(at, MAX_HEADER_BYTES), 0)
    head, found, _ = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not found:
        raise ValueError("no record header")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]+", size := headers.get("content-length", "")):
        raise ValueError("no length")
    first, last = len(head) + 4, len(head) + 4 + int(size)
    if not zipped:
        if at + last + 4 > source.size:
            raise ValueError("cut short")
        data, end = source.get(at, last + 4), at + last + 4
    if data[last:] != b"\r\n\r\n":
        raise ValueError("wrong length")
    payload = None
    if headers.get("warc-type") == "response":
        payload = data[first:last].partition(b"\r\n\r\n")[2]
        if (said := headers.get("warc-payload-digest")) and said != f"sha1:{digest(payload)}":
            raise ValueError("wrong digest")
    elif headers.get("warc-type") == "revisit":
        length = re.search(rb"(?i)^content-length: *([0-9]+)", data[first:last], re.M)
        headers["payload-length"] = length[1].decode() if length else ""
    return Piece(at, end - at, None, headers, payload)


def read_archive(stream: pa.NativeFile) -> Iterator[Piece]:
    """All sound records of an archive in order, and the gaps between them."""
    source, at = _Bytes(stream), 0
    start = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
    while at < source.size:
        try:
            piece = _record_at(source, at)
        except (ValueError, zlib.error) as error:
            problem, begin, piece = str(error), at, None
            while piece is None and at < source.size:
                at += 1
                near = source.get(at, WINDOW_BYTES)
                if not (found := start.search(near)):
                    at = source.size if at + len(near) >= source.size else at + len(near) - 8
                    continue
                at += found.start()
                try:
                    piece = _record_at(source, at)
                except (ValueError, zlib.error):
                    continue
            yield Piece(begin, at - begin, problem, {}, None)
        if piece:
            yield piece
            at = piece.offset + piece.length


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, key: str = "page_id") -> DataFrame:
    """Write one record per row of ``pages`` (key, url, html) and return the archives' URIs as ``file``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with
    the largest key are responses and the others revisits of it.  A NULL html
    is an empty payload; a NULL url is replaced by the record's own name.  The
    result is computed once, so no archive is written twice for it.
    """
    rows = pages.select(F.col(key).alias("key"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    copies = rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("sha").alias("_sha")).agg(
        F.max("key").alias("last"), F.count(F.lit(1)).alias("n"))
    copies = sized_broadcast(materialize(copies.where("n > 1").drop("n")))
    rows = rows.join(copies, F.col("sha") == F.col("_sha"), "left").select(
        F.col("key").cast("string"), "url", "html",
        F.when(F.col("key") < F.col("last"), F.col("last").cast("string")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(quote(name or "", safe=""), url, html.encode(), refers_to and quote(refers_to, safe=""), date)
            for batch in batches
            for name, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        record = next(records, None)
        while record is not None:
            with new_file(folder, "pages.warc.gz") as (uri, stream):
                while record is not None and stream.tell() < ARCHIVE_BYTES:
                    stream.write(gzip.compress(record, 5, mtime=0))
                    record = next(records, None)
            yield pa.record_batch([pa.array([uri])], names=["file"])

    return materialize(rows.mapInArrow(write, "file string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record and gap of the archives named in column ``file``.

    Returns file, offset, length, problem (NULL for a record), record_type,
    name, refers_to, target_uri, payload_bytes, payload_digest and payload.  A
    revisit has no payload; its size and digest are those of the full one.
    """
    def row(uri: str, piece: Piece) -> tuple:
        headers, payload = piece.headers, piece.payload
        names = [unquote(headers[h][len("<urn:page:") : -1]) if h in headers else None
                 for h in ("warc-record-id", "warc-refers-to")]
        size = headers.get("payload-length") if payload is None else len(payload)
        return (uri, piece.offset, piece.length, piece.problem, headers.get("warc-type"), *names,
                headers.get("warc-target-uri"), int(size) if size else (0 if payload == b"" else None),
                headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with open_file(uri) as stream:
                    rows, size = [], 0
                    for piece in read_archive(stream):
                        rows.append(row(uri, piece))
                        size += len(piece.payload or b"") + 200
                        if size > 16 << 20:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), _PIECES.types)), _PIECES)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch(list(map(pa.array, zip(*rows), _PIECES.types)), _PIECES)

    return archives.select("file").mapInArrow(read, from_arrow_schema(_PIECES))


def archive_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Write all pages to archives in a new shared folder and return what reading them back gives.

    key, payload_bytes, payload_digest, record_type, refers_to per row of
    ``pages``; an empty table writes no archive.  A NULL key is read back as
    NULL (so is an empty text), and its row is always a response.
    """
    archives = write_archives(pages, scratch_path(pages.sparkSession, "warc"), key=key)
    kind = pages.schema[key].dataType
    return read_archives(archives).where("problem is null").select(
        F.when(F.col("name") != "", F.col("name")).cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
