"""Encode and decode individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_INTEGER = re.compile("-?[0-9]{1,19}")

# Maximum size of a single Spark value.
_MAX_BLOCK_BYTES = 2**31 - 1


class WarcRecord(NamedTuple):
    """A raw WARC record. If ``problem`` is set, it holds only the data that could be read."""

    fields: Mapping[str, str]  # Keyed by lowercase header name
    block: bytes
    problem: str | None = None

    def integer(self, name: str) -> int | None:
        """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
        text = self.fields.get(name, "")
        return (
            int(text)
            if _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
            else None
        )


def base32_sha1(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that identifies a payload in WARC archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            CRLF,
            CRLF,
        ]
    )


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[start:end])
        position = line_end.end()
    return None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first empty line. Indented lines continue the previous field."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def decode_response(block: bytes) -> tuple[int | None, bytes | None]:
    """Return the status code and payload of an HTTP response.

    A non-HTTP block is returned unchanged as the payload. The payload is None if its chunked encoding is malformed.
    """
    stream = io.BytesIO(block)
    status = _STATUS_LINE.match(stream.readline())
    if not status:
        return None, block
    is_chunked = (
        _read_fields(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    body = stream.read()
    return int(status[1]), decode_chunks(body) if is_chunked and body else body


def read_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive, decompressing one at a time.

    Corrupt data yields a record with ``problem`` set. Parsing resumes at the next record unless the gzip stream
    itself is corrupt.
    """
    stream = io.BytesIO(archive)
    stream = (
        gzip.GzipFile(fileobj=stream) if archive.startswith(_GZIP_MAGIC) else stream
    )
    needs_resync = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                record = WarcRecord(_read_fields(stream), b"")
                length = record.integer("content-length")
                needs_resync = length is None or not 0 <= length <= _MAX_BLOCK_BYTES
                block = b"" if needs_resync else stream.read(length)
                problem = (
                    "bad_content_length"
                    if needs_resync
                    else "cut_off" if len(block) < length else None
                )
                yield WarcRecord(record.fields, block, problem)
            elif line.strip() and not needs_resync:
                needs_resync = True
                yield WarcRecord({}, b"", "stray_bytes")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield WarcRecord({}, b"", "broken_gzip")
