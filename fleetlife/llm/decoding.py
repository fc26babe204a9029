"""Decoders that remove one layer of encoding from a text while tracking each character's source offsets."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

# Zero-width and direction marks, soft hyphens, and the NULs that UTF-16 puts between ASCII letters.
INVISIBLE_CHARS = "\\x00\u00ad\u200b-\u200f\u2060\ufeff"
# Unicode compatibility forms of ASCII: spaces, and circled, full-width and mathematical letters.
CONFUSABLE_CHARS = (
    "\u00a0\u2000-\u200a\u202f\u2460-\u24ea\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
)
# Percent-encoding, backslash escapes, HTML entities, and the characters above.
ESCAPE = (
    r"(?:%[0-9A-Fa-f]{2})+|[%\\]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}"
    r"""|\\x[0-9A-Fa-f]{2}|\\["'/\\n]|&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&[A-Za-z]{2,8};"""
    f"|[{INVISIBLE_CHARS}]+|[{CONFUSABLE_CHARS}]"
)
# Standard and URL-safe base64. 16 characters encode 12 bytes, the minimum secret length.
BASE64 = "[A-Za-z0-9+/_-]{16,}"

_ESCAPE = re.compile(ESCAPE)
# In form-encoded data, a plus next to a percent escape is a space; a literal plus would be escaped too.
_ESCAPE_OR_PLUS = re.compile(ESCAPE + r"|\+(?=%[0-9A-Fa-f]{2})|(?<=%[0-9A-Fa-f]{2})\+")
_INVISIBLE = re.compile(f"[{INVISIBLE_CHARS}]")
# A match continues across a line break if the line is long enough to be PEM or MIME line wrapping.
_WRAPPED_BASE64 = re.compile(
    BASE64 + r"(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*={0,2}"
)
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_MAGIC = re.compile(
    rb"(?P<deflate>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)


class Layer(NamedTuple):
    """Decoded text in which character i maps to the span `starts[i]:ends[i]` of the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]

    @classmethod
    def original(cls, text: str) -> "Layer":
        """Create the root layer, with an identity offset mapping."""
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:], ())

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer back to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def derive(
        self,
        text: str,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
        encoding: str,
    ) -> "Layer":
        """Create a child layer whose character i maps to `first_indices[i]` through `last_indices[i]` of this one."""
        return Layer(
            text,
            self.starts[first_indices],
            self.ends[last_indices],
            (*self.encodings, encoding),
        )


def unwrap(layer: Layer, max_decompressed_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Decompression stops at `max_decompressed_bytes`."""
    yield from _unescape_lines(layer)
    yield from _decode_base64_runs(layer)
    if layer.encodings:
        yield from _decompress_streams(layer, max_decompressed_bytes)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    text, end = layer.text, 0
    while escape := _ESCAPE.search(text, end):
        start = text.rfind("\n", end, escape.start()) + 1
        end = text.find("\n", escape.end())
        end = len(text) if end < 0 else end

        parts, spans, encodings = [], [], set()
        for match in _ESCAPE_OR_PLUS.finditer(text, start, end):
            decoded, relative_spans, encoding = _decode_escape(match[0])
            if decoded != match[0]:
                parts += [text[start : match.start()], decoded]
                spans += [
                    _identity_spans(start, match.start()),
                    match.start() + relative_spans,
                ]
                encodings.add(encoding)
                start = match.end()
        if encodings:
            first_indices, last_indices = np.concatenate(
                [*spans, _identity_spans(start, end)]
            ).T
            yield layer.derive(
                "".join(parts) + text[start:end],
                first_indices,
                last_indices,
                "+".join(sorted(encodings)),
            )


def _identity_spans(start: int, end: int) -> np.ndarray:
    return np.arange(start, end).repeat(2).reshape(-1, 2)


def _decode_escape(escape: str) -> tuple[str, np.ndarray, str]:
    """Return the decoded text, the inclusive source span of each decoded character, and the encoding."""
    if escape == "+":
        return " ", _identity_spans(0, 1), "url"
    if escape[0] == "%" and escape[1] != "u":
        decoded, offsets = _decode_with_offsets(bytes.fromhex(escape.replace("%", "")))
        return decoded, np.column_stack([3 * offsets[:-1], 3 * offsets[1:] - 1]), "url"

    if escape[0] == "&":
        decoded = html.unescape(escape)
    elif _INVISIBLE.match(escape):
        decoded = ""
    elif len(escape) == 1:
        decoded = unicodedata.normalize("NFKC", escape)
    elif len(escape) == 2:
        decoded = escape[1].replace("n", "\n")
    elif escape[1] == "x":
        decoded, _ = _decode_with_offsets(bytes.fromhex(escape[2:]))
    else:
        code_point = int(escape[2:].strip("{}"), 16)
        decoded = (
            "\ufffd"
            if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF
            else chr(code_point)
        )
    return decoded, np.full((len(decoded), 2), [0, len(escape) - 1]), "unicode"


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    for match in _WRAPPED_BASE64.finditer(layer.text):
        symbols = np.frombuffer(
            match[0].rstrip("=").replace("-", "+").replace("_", "/").encode(), np.uint8
        )
        indices = np.flatnonzero(symbols > 32)
        # The match may include a leading path or word, so try each alignment of the 4-character groups.
        for shift in range(min(4, len(indices) - 15)):
            aligned_indices = indices[
                shift : len(indices) - ((len(indices) - shift) % 4 == 1)
            ]
            decoded, offsets = _decode_with_offsets(
                binascii.a2b_base64(symbols[aligned_indices].tobytes() + b"==")
            )
            first_indices = aligned_indices[4 * offsets[:-1] // 3]
            last_indices = aligned_indices[(4 * offsets[1:] - 1) // 3]
            last_indices[-1] = len(match[0]) - 1
            yield layer.derive(
                decoded,
                match.start() + first_indices,
                match.start() + last_indices,
                "base64",
            )


def _decompress_streams(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    data = layer.text.encode("utf-8", "surrogateescape")
    for magic in _MAGIC.finditer(data):
        stream = memoryview(data)[magic.start() :]
        decompressed = _inflate(magic.lastgroup, stream, max_bytes)
        # Mid-data, zlib's 2-byte header is far more likely to be a false positive than a corrupt stream.
        if decompressed is None and (len(magic[0]) > 2 or magic.start() == 0):
            decompressed = _decompress_partial(magic.lastgroup, stream, max_bytes)
        if decompressed:
            # Offsets cannot be tracked through compression, so map every character to the whole stream.
            stream_start = len(data[: magic.start()].decode("utf-8", "surrogateescape"))
            span = np.array(layer.locate(stream_start, len(layer.text)), np.int32)
            # At the limit, decode one character per byte so truncation is detectable from the text length.
            text = decompressed.decode(
                "ascii" if len(decompressed) == max_bytes else "utf-8",
                "surrogateescape",
            )
            starts, ends = (np.broadcast_to(bound, len(text)) for bound in span)
            yield Layer(text, starts, ends, (*layer.encodings, magic.lastgroup))


def _inflate(codec: str, data: memoryview, max_bytes: int) -> bytes | None:
    """Decompress up to `max_bytes` from a possibly truncated stream, or return None if it is corrupt."""
    try:
        if codec == "zstd":
            return zstandard.ZstdDecompressor().stream_reader(data).read(max_bytes)
        if codec == "deflate":
            return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(data, max_bytes)
        decompressor = (
            bz2.BZ2Decompressor() if codec == "bzip2" else lzma.LZMADecompressor()
        )
        return decompressor.decompress(data, max_bytes)
    except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        return None


def _decompress_partial(codec: str, data: memoryview, max_bytes: int) -> bytes | None:
    """Decompress the longest valid prefix of a corrupt stream, so a bad checksum cannot hide its content."""
    valid_length = bisect_left(
        range(len(data)),
        True,
        key=lambda i: _inflate(codec, data[: i + 1], max_bytes) is None,
    )
    return _inflate(codec, data[:valid_length], max_bytes)


def _decode_with_offsets(data: bytes) -> tuple[str, np.ndarray]:
    """Decode bytes losslessly as UTF-8, returning the text and the byte offsets of its characters."""
    text = data.decode("utf-8", "surrogateescape")
    if len(text) == len(data):
        return text, np.arange(len(text) + 1)
    # Each invalid byte is re-encoded as a single question mark, which preserves the offsets.
    is_lead_byte = (
        np.frombuffer(text.encode("utf-8", "replace"), np.uint8) & 0xC0
    ) != 0x80
    return text, np.append(np.flatnonzero(is_lead_byte), len(data))
