"""Tests for detecting and redacting plaintext and encoded secrets. All credentials are synthetic."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm import decoding
from fleetlife.llm.secret_scan import OPAQUE, find_secrets, redact_secrets, scan_secrets
from tests.comparison import get_physical_plan
from tests.llm.corpora import make_documents

SECRET = 'password = "Made.Up9"'


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "form": quote_plus,
    "backslashes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(33, 127)}
    ),
    "zero width": "\u200b".join,
    "base64": lambda text: encode_base64(text.encode()),
    "unpadded": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "utf-16": lambda text: encode_base64(text.encode("utf-16-le")),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib in bzip2": lambda text: encode_base64(
        bz2.compress(zlib.compress(text.encode()))
    ),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}


def find_reference_matches(text, group=2):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span(group))
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(matches, key=lambda match: match[1])


_TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "0123456789AB",
    "0123456789ab",
    "😀",
    "%3D",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*_TEXT_FRAGMENTS, "\\ud800", "\\xff", "&#0;", "%ff", "\x00", "\n"]
        ),
        max_size=12,
    )
)
def test_plaintext_findings_match_reference_patterns(fragments):
    text = "".join(fragments)
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if not finding.encodings
    ] == find_reference_matches(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(sorted(set(ENCODERS) - {"utf-16"})), min_size=1, max_size=4
    )
)
def test_detects_secret_in_nested_encodings(encoder_names):
    encoded = SECRET
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    findings = [
        finding
        for finding in find_secrets(f"é 😀 {encoded} end")
        if finding.kind == "assign"
    ]
    assert findings and all(
        4 <= finding.start < finding.end <= 4 + len(encoded) for finding in findings
    )


@pytest.mark.parametrize(
    ("before", "secret", "after", "encodings"),
    [
        ("😀 %C3%A9 token%3D", "ab%63def", "%20x", ("url",)),
        (
            "see/" + encode_base64("é token=".encode()),
            encode_base64(b"abcdef"),
            encode_base64(b" ok"),
            ("base64",),
        ),
        (
            "a/" + encode_base64(b"token%3D%20%20'"),
            encode_base64(b"abcdef"),
            " x",
            ("base64", "url"),
        ),
    ],
)
def test_spans_map_to_original_text_offsets(before, secret, after, encodings):
    assert find_secrets(before + secret + after) == [
        ("assign", len(before), len(before + secret), encodings)
    ]


def test_whole_matches_include_key_of_encoded_assignment():
    assert find_secrets("see token%3Dabcdef", whole_matches=True) == [
        ("assign", 4, 18, ("url",))
    ]


def test_detects_secret_in_line_wrapped_base64():
    text = base64.encodebytes(b"x" * 50 + f" {SECRET}".encode()).decode()
    assert [finding.kind for finding in find_secrets(text)] == ["assign"]


def test_reports_decompression_bomb_as_opaque():
    gzip_bomb = encode_base64(
        gzip.compress(b" " * 5_000_000 + SECRET.encode(), mtime=0)
    )
    assert (OPAQUE, 0, len(gzip_bomb), ("base64", "deflate")) in find_secrets(
        gzip_bomb, budget=1000
    )


def test_layer_that_decodes_to_itself_is_visited_once(monkeypatch):
    visited_layers = []
    monkeypatch.setattr(
        decoding, "unwrap", lambda layer, _: visited_layers.append(layer) or [layer]
    )
    assert [finding.kind for finding in find_secrets(SECRET)] == ["assign"]
    assert len(visited_layers) == 2


def test_scans_and_redacts_all_encodings_on_spark(spark):
    documents_df = make_documents(
        spark, enumerate(f"é {encode(SECRET)} end" for encode in ENCODERS.values())
    )
    assert all(row.secrets for row in scan_secrets(documents_df).collect())

    redacted_df = redact_secrets(documents_df, length_column="n_chars")
    assert get_physical_plan(redacted_df).count("redacted(") == 1
    assert not any(row.secrets for row in scan_secrets(redacted_df).collect())
    for row in redacted_df.collect():
        assert re.fullmatch(r"é .*\[REDACTED\].* end", row.text) and row.n_chars == len(
            row.text
        )


def test_redacts_overlapping_findings_with_single_mask(spark):
    documents_df = make_documents(
        spark, [(1, f"{'0a' * 12} token={'1b' * 12}.x, done")]
    )
    assert redact_secrets(documents_df, "#").first().text == "# token=#, done"


def test_edge_case_rows_are_unchanged(odd_documents, odd_rows, no_documents):
    assert scan_secrets(odd_documents).collect() == [
        (doc_id, []) for doc_id, _ in odd_rows
    ]
    assert (
        redact_secrets(odd_documents, length_column="n_chars").collect()
        == odd_documents.collect()
    )
    assert scan_secrets(no_documents).collect() == []


@pytest.mark.parametrize(
    "compress",
    [
        gzip.compress,
        zlib.compress,
        bz2.compress,
        lzma.compress,
        zstandard.ZstdCompressor(write_checksum=True).compress,
    ],
    ids=["gzip", "zlib", "bzip2", "xz", "zstd"],
)
def test_detects_secret_in_stream_with_corrupt_trailer(compress):
    # Deliberately corrupt the stream trailer.
    stream = bytearray(compress(SECRET.encode()))
    stream[-2] ^= 0xFF
    encoded = encode_base64(stream)
    assert ("assign", 4, 4 + len(encoded)) in [
        finding[:3] for finding in find_secrets(f"see {encoded} end")
    ]


def test_random_bytes_with_compression_header_have_no_findings(generator):
    payloads = [
        encode_base64(magic + generator.randbytes(60))
        for magic in (b"\x78\x9c", b"\x1f\x8b\x08") * 300
    ]
    assert find_secrets(" ".join(payloads)) == []
