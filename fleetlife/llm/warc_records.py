"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = "WARC/1.1"
_SEPARATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 14


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return format_digest(hashlib.sha1(content).digest())


def record_id(*key_fields) -> str:
    """Return a deterministic UUIDv5 record id derived from `key_fields`."""
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_fields)))}>"
    )


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _SEPARATOR


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting None headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _SEPARATOR, block, _SEPARATOR]),
        compression_level,
        _GZIP_WBITS,
    )


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its start line, headers and body."""
    head, _, body = message.partition(_SEPARATOR)
    start_line, *header_lines = head.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in header_lines), body


def decode_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's file offset, headers and block. Corrupt or truncated records raise an error."""
    for offset, member in _gzip_members(stream):
        version, headers, body = parse_message(member)
        block = body[: -len(_SEPARATOR)]
        if version != _VERSION or len(block) != int(headers["Content-Length"]):
            raise ValueError(f"The record at byte {offset} is malformed.")
        if compute_digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"The record at byte {offset} does not match its digest.")
        yield offset, headers, block


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while buffer := memoryview(stream.read(_READ_BYTES)):
        while buffer:
            chunk = buffer[:_FEED_BYTES]
            parts.append(decompressor.decompress(chunk))
            consumed = len(chunk) - len(decompressor.unused_data)
            position = position + consumed
            buffer = buffer[consumed:]
            if decompressor.eof:
                yield start, b"".join(parts)
                start = position
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if parts:
        raise ValueError(f"The file ends within the record at byte {start}.")
