"""Vectorized word splitting and hashing for Arrow text batches, with no per-word Python loop."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

from fleetlife.llm.arrays import expand_ranges, sizes_to_offsets, run_starts, mix64

# Text bytes processed at a time. Kept small because intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    return tuple(
        documents.agg(count("*"), zeroifnull(F.sum(octet_length("text")))).first()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices with about `target_bytes` of `text`."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a newline, and the text offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    return data, sizes_to_offsets([len(text) + 1 for text in encoded])


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by a newline, and the text offsets."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return codes, sizes_to_offsets([len(text) + 1 for text in strings])


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def is_any_of(codes: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the code points found in `characters`. Intended for small character sets."""
    return np.logical_or.reduce([codes == ord(character) for character in characters])


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span's full content, reading eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    sizes = (ends - starts) * data.itemsize
    chunk_counts = (sizes + 7) >> 3
    offsets = sizes_to_offsets(chunk_counts)

    chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = uint64_windows[
        np.repeat(starts * data.itemsize, chunk_counts) + 8 * chunk_idx
    ]
    chunks[offsets[1:] - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
    salts = mix64(np.arange(1, chunk_counts.max(initial=0) + 1, dtype=np.uint64))
    return np.add.reduceat(mix64(chunks ^ salts[chunk_idx]), offsets[:-1]) + sizes.view(
        np.uint64
    )


def combine_hashes(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next item."""
    return mix64(prefix_hash) + next_hash
