"""Detect and redact credentials, including those under nested layers of encoding.

Layers are scanned breadth-first, starting with the original text. Any decodable content is queued as
a new layer until none remain. Findings are mapped back to code point offsets in the original text.
Each document is processed within its input partition, so no shuffle is needed.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    transform,
)

from fleetlife.llm import decoding
from fleetlife.llm.text import sanitize_text

# Maps each kind of secret to (pattern, minimum secret length). The secret is the pattern's last
# capture group, or the whole match if it has no groups.
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 20),
    "hex": ("[0-9a-f]{24,}", 24),
}
# The kind reported for a span that could not be fully decoded.
OPAQUE = "opaque"
KINDS = (*RULES, OPAQUE)

# Limit on the total decoded characters per document: a fixed base plus a multiple of the text length.
# This guards against decompression bombs while leaving enough headroom for normal nesting.
DECODE_BUDGET_CHARS = 8 << 20
DECODE_BUDGET_FACTOR = 32

_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
# Most texts have nothing to report or decode, and Arrow's regex engine rules them out in one pass.
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), decoding.ESCAPE, decoding.BASE64]
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A detected secret, with its [start, end) span in code points and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(
    text: str, budget: int = DECODE_BUDGET_CHARS, whole_matches: bool = False
) -> list[Finding]:
    """Return the distinct findings in `text`, sorted by start offset and then by `KINDS` order.

    An assignment's span covers its value, or the entire assignment if `whole_matches` is set.
    Layers already seen at the same span are skipped to prevent cycles. Content that exceeds the
    decode budget is reported as `OPAQUE` rather than ignored.
    """
    budget += DECODE_BUDGET_FACTOR * len(text)
    worklist = deque([decoding.Layer.original(text)])
    seen = set()
    matches = {}
    while worklist:
        layer = worklist.popleft()
        for kind, start, end in _match_rules(layer.text, whole_matches):
            matches.setdefault((kind, *layer.locate(start, end)), layer.encodings)
        for decoded in decoding.unwrap(layer, budget + 1):
            if not decoded.text:
                continue
            span = decoded.locate(0, len(decoded.text))
            if (layer_key := (span, hash(decoded.text))) in seen:
                continue
            seen.add(layer_key)
            if len(decoded.text) > budget:
                matches.setdefault((OPAQUE, *span), decoded.encodings)
                # Halving bounds the total work on decompression bombs but leaves budget for normal layers.
                budget //= 2
            else:
                budget -= len(decoded.text)
                worklist.append(decoded)
    findings = (Finding(*key, encodings) for key, encodings in matches.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(documents: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return `doc_id` and `secrets` for each input row. Null or empty text yields an empty array.

    With `whole_matches`, an assignment's span covers its name as well as its value.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        field_types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        finding_type = pa.struct(zip(Finding._fields, field_types, strict=True))
        return pa.array(_scan_batch(texts, whole_matches), pa.list_(finding_type))

    return documents.select("doc_id", scan(sanitize_text()).alias("secrets"))


def redact_secrets(
    documents: DataFrame, mask: str = "[REDACTED]", length_column: str | None = None
) -> DataFrame:
    """Replace every detected span in `text` with `mask`, preserving all rows and columns.

    If `length_column` is given, it is updated with the new character count of each redacted row.
    Rows without findings, including those with null text, are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _scan_batch(texts), strict=True)
        masked = [
            _mask_findings(text.as_py(), findings, mask) if findings else None
            for text, findings in pairs
        ]
        return pa.array(masked, pa.string())

    redacted_text = redact(sanitize_text())
    length_update = (
        {length_column: coalesce(length(redacted_text), length_column)}
        if length_column
        else {}
    )
    return documents.withColumns(
        {"text": coalesce(redacted_text, "text"), **length_update}
    )


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated string of `kind:start:end` entries."""
    spans = transform(
        findings,
        lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
    )
    return array_join(spans, ",")


def _scan_batch(texts: pa.Array, whole_matches: bool = False) -> list[list[Finding]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py(), whole_matches=whole_matches) if needs_scan else []
        for text, needs_scan in zip(texts, prefilter_mask, strict=True)
    ]


def _match_rules(text: str, whole_matches: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, match.start() if whole_matches else start, end


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
