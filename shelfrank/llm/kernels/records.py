"""Record parsing and framing for web archives: ARC versions 1 and 2, and WARC (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa

# ARC header line fields, by version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S{1,45}) (?P<captured>\d{8,17}) (?P<content_type>.{0,255}?)"
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,15})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX + rb" (?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,15})\r?\n"
    ),
}
_TEXT_FIELDS = ("url", "ip", "captured", "content_type")
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_BATCH_BYTES = 4 << 20


def arc_records(content: bytes) -> Iterator[dict]:
    """Parse a plain or gzipped ARC file. Corruption is reported in ``problem``, and parsing resumes where possible."""
    stream = _open_stream(content)
    version = 1
    resyncing = False
    offset = 0
    try:
        while line := stream.readline():
            # The version block's header ends with its length in both versions; its body gives the file's version.
            is_version_block = line.startswith(b"filedesc:")
            if header := _ARC_HEADERS[1 if is_version_block else version].fullmatch(
                line
            ):
                block, resyncing = _read_up_to(stream, int(header["length"])), False
                if is_version_block:
                    version = 2 if block.startswith(b"2 ") else 1
                fields = {
                    name: header[name].decode(errors="replace") for name in _TEXT_FIELDS
                }
                error = "truncated" if len(block) < int(header["length"]) else None
                yield {
                    "offset": offset,
                    "version": version,
                    **fields,
                    **_parse_block(block),
                    "problem": error,
                }
            elif line.strip() and not resyncing:
                resyncing = True
                yield {"offset": offset, "problem": "header"}
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "problem": "compression"}


def warc_records(content: bytes) -> Iterator[dict]:
    """Parse a plain or gzipped WARC file, lowercasing the names in each record's ``headers``."""
    stream = _open_stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        offset, headers = stream.tell() - len(line), {}
        if not line.startswith(b"WARC/"):
            raise ValueError(f"No WARC record starts at byte {offset}")
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = _read_up_to(stream, int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"The WARC record at byte {offset} is cut short")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield {"offset": offset, "headers": headers, **_parse_block(block, is_http)}


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a separate gzip member so readers can seek to it. The result ends in a zero byte.

    That byte is the high byte of the trailer's size field. For records of 16 MB or more, an empty member supplies it.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches holding a few megabytes of ``payload_field``. Fields not in the schema are dropped."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 200 + len(row.get(payload_field, b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _open_stream(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_block(block: bytes, maybe_http: bool = True) -> dict:
    """Split a block into its HTTP head (if any) and payload, and compute the payload size and digests."""
    head_match = _HTTP_HEAD.match(block) if maybe_http else None
    head = head_match[0] if head_match else b""
    payload = block[len(head) :]
    digests = {
        "head_digest": _digest(head),
        "payload_digest": _digest(payload),
        "block_digest": _digest(block),
    }
    return {
        "http_head": head,
        "payload": payload,
        "payload_bytes": len(payload),
        **digests,
    }


def _digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()
