"""Web archives: writing pages as WARC records, and a reader that salvages damaged files.

Each record is a gzip member of its own. Where a member, a record or a digest
fails its check, the reader looks for the next member or version line that is
valid, goes on from there, and reports the bytes it left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm.blobs import read_blobs, write_blobs
from tradeledger.llm.tables import read_corpus
from tradeledger.session import materialise, scratch_path, ship_package

# An empty gzip member stands between records: it adds nothing to the archive.
_BETWEEN = gzip.compress(b"", mtime=0)
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

_FOUND = (
    "path string, offset long, length long, error string, record_type string, page_id long, "
    "refers_to long, target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _has_digest(payload: bytes, stated: str) -> bool:
    """Whether ``payload`` has the digest stated for it, in base32 or hexadecimal.

    True as well if the algorithm is not known here: such a record cannot be checked.
    """
    algorithm, _, value = stated.rpartition(":")
    algorithm = (algorithm or "sha1").lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(algorithm, payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or without its payload a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[5:5] = [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for at in range(0, len(pages), 256):
                members = []
                for i in range(at, min(at + 256, len(pages))):
                    payload = batch.column(2)[i].as_buffer()
                    payload = b"" if payload is None else payload.to_pybytes()
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    record = warc_record(pages[i], urls[i], payload, refers[i], date)
                    members.append(packer.compress(record) + packer.flush())
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["record"])

    return run


def write_archives(pages: DataFrame, path: str, date: str, revisit_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the smallest id is stored, the others refer to it. A null html is an empty
    payload. A page without an id is stored unless a page with an id has the same
    payload; rows that repeat the smallest id are all stored. Other columns are
    ignored.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    sums = rows.filter(F.octet_length("payload") >= revisit_bytes).select("page_id", F.sha1("payload").alias("sum"))
    # Only payloads that occur again; written first, so that their size decides the join.
    first = materialise(
        sums.groupBy("sum")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 AND first IS NOT NULL")
        .select("sum", "first")
    )
    linked = rows.withColumn("sum", F.sha1("payload")).join(first, "sum", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(
            (F.octet_length("payload") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")
        ).alias("refers_to"),
    )
    write_blobs(linked.mapInArrow(_write(date), "record binary"), path, _BETWEEN)


def _member(data: memoryview, at: int) -> tuple[bytes, int]:
    """Contents and end of the gzip member at ``at``; ``ValueError`` if it is damaged."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            chunk = data[end : end + 65536]
            if not len(chunk):
                raise ValueError("gzip member is cut off")
            parts.append(unpacker.decompress(chunk))
            end += len(chunk)
    except zlib.error as e:
        raise ValueError(f"gzip member: {e}") from e
    return b"".join(parts), end - len(unpacker.unused_data)


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """Fields and end of the record at ``at``; ``ValueError`` if it fails a check."""
    head_end = data.find(b"\r\n\r\n", at)
    if not _VERSION.match(data, at) or head_end < 0:
        raise ValueError("no record header")
    head = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head_end + 4
    end = start + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    http, payload = b"", data[start:end]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "")
    size, own = len(payload), stated.removeprefix("sha1:")
    if fields.get("warc-type") == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size, payload = int(length[1]) if length else None, None
    else:
        own = digest(payload)
        if stated and stated != f"sha1:{own}" and not _has_digest(payload, stated):
            raise ValueError("payload fails its digest")
    page = lambda name: int(m[1]) if (m := re.search(rf"{_PAGE}(-?\d+)", fields.get(name, ""))) else None
    return {
        "record_type": fields.get("warc-type"),
        "page_id": page("warc-record-id"),
        "refers_to": page("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": own or None,
        "payload": payload,
    }, end + 4


def _records(data: bytes) -> Iterator[tuple[int, int, dict]]:
    """Offset, length and fields of the records and gaps of uncompressed archive data."""
    at = 0
    while at < len(data):
        try:
            fields, end = _record(data, at)
        except ValueError as e:
            following = _VERSION.search(data, at + 1)
            while following:
                try:
                    _record(data, following.start())
                    break
                except ValueError:
                    following = _VERSION.search(data, following.start() + 1)
            fields, end = {"error": str(e)}, following.start() if following else len(data)
        yield at, end - at, fields
        at = end


def salvage(content: bytes | memoryview) -> Iterator[tuple[int, int, dict]]:
    """Every intact record of an archive file, and every gap between them.

    Yields offset and length in the file, and the record's fields or, for a gap,
    ``error``. Files may be plain or gzip-compressed, by record or as a whole; of
    a damaged member, nothing is used.
    """
    data = memoryview(content)
    raw = bytes(data)
    if _MEMBER not in raw[:3] and _VERSION.match(raw):
        yield from _records(raw)
        return
    at = 0
    while at < len(raw):
        try:
            inside, end = _member(data, at)
        except ValueError as e:
            # The next member that unpacks, or a plain record.
            end, reason = at, str(e)
            while True:
                end = raw.find(_MEMBER, end + 1)
                if end < 0:
                    end = len(raw)
                    break
                try:
                    _member(data, end)
                    break
                except ValueError:
                    continue
            plain = _VERSION.search(raw, at, end)
            if plain:
                for offset, length, fields in _records(raw[at:end]):
                    yield at + offset, length, fields
            else:
                yield at, end - at, {"error": reason}
            at = end
            continue
        for _, _, fields in _records(inside):
            yield at, end - at, fields
        at = end


def _read(with_payload: bool):
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in _FOUND.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for offset, length, fields in salvage(content.as_buffer()):
                    if not with_payload:
                        fields["payload"] = None
                    held += len(fields.get("payload") or b"")
                    rows.append({"path": path, "offset": offset, "length": length, **fields})
                    if len(rows) == 4096 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archive files in a folder, and the byte gaps left out.

    A gap has an ``error`` and no record fields; ``offset`` and ``length`` say
    where in the file it lies. ``payload_digest`` is the payload's SHA-1 in base32,
    whatever digest the archive states. Revisit records have the size and stated digest
    of the payload they refer to, but no payload.
    """
    ship_package(spark)
    return read_blobs(spark, path).mapInArrow(_read(with_payload), _FOUND)


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives in the shared folder, then list the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, root, "pages"), path, "2024-07-01T00:00:00Z")
    return read_archives(spark, path, with_payload=False).filter("error IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
