"""Shingling and the two sketches used for near-duplicate detection.

*Tensored banding* (Andoni and Indyk, 2006; Christiani, 2019). Each document gets m *half-band keys*
of r minhashes each, and every pair of them is the key of one LSH table. So m * r minhashes fill
m * (m - 1) / 2 tables with bands of 2 * r rows, and hashing cost grows with the square root of the
table count.

*Parity bitmaps* (Sandes et al., 2020). Each shingle flips one bit. The Hamming distance between two
bitmaps never exceeds the size of the sets' symmetric difference, so bitmaps can prune candidate
pairs without false negatives.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.llm import text
from fleetlife.llm.arrays import offsets_to_segment_ids, mix64, sorted_distinct
from fleetlife.schema import SEED

BITMAP_BITS = 2048
MAX_HALF_BANDS = 64
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is
    at least `percent` / 100. A pair exactly at the threshold shares no table key with probability
    at most `miss_rate`. This false negative rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    half_rows: int = 3
    miss_rate: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.shingle_words, self.half_rows) < 1
            or not 0 < self.percent <= 100
            or self.miss_rate <= 0
        ):
            raise ValueError(f"Impossible settings: {self}")
        if self.halves > MAX_HALF_BANDS:
            raise ValueError(
                f"This similarity would need {self.halves} half keys; give them fewer rows."
            )

    @property
    def halves(self) -> int:
        """The fewest half-bands for a matching pair to share two with probability >= 1 - `miss_rate`."""
        p_collision = (self.percent / 100) ** self.half_rows
        return next(
            m
            for m in count(2)
            if (1 - p_collision) ** (m - 1) * (1 - p_collision + m * p_collision)
            <= self.miss_rate
        )

    def reached(self, diff_size, total_size):
        """Return whether two sets meet the Jaccard threshold.

        `diff_size` is the size of their symmetric difference, and `total_size` the sum of their sizes.
        """
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words has one shingle, and a text with no words has none.
    """
    data, text_offsets = text.utf8_bytes(pc.ascii_lower(texts))
    starts, ends = text.mask_to_spans(~text.is_whitespace(data))
    word_offsets = np.searchsorted(starts, text_offsets)

    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    word_hashes = np.zeros(len(starts) + shingle_words * len(texts), np.uint64)
    word_hashes[
        np.arange(len(starts)) + shingle_words * offsets_to_segment_ids(word_offsets)
    ] = text.hash_spans(data, starts, ends)
    shingles = word_hashes
    for offset in range(1, shingle_words):
        shingles = text.combine_hashes(shingles[:-1], word_hashes[offset:])
    shingles = mix64(shingles)

    sets = []
    for i, (word_start, word_end) in enumerate(pairwise(word_offsets.tolist())):
        start = word_start + shingle_words * i
        size = max(
            word_end - word_start - shingle_words + 1, min(word_end - word_start, 1)
        )
        sets.append(sorted_distinct(shingles[start : start + size]))
    return sets


def half_band_keys(sets: list[np.ndarray], settings: MinHashSettings) -> np.ndarray:
    """Return one row of half-band keys per shingle set. Each key's position is part of its hash."""
    shape = (settings.halves * settings.half_rows, 1)
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        | 1
    )
    signatures = np.full(
        (len(sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
    )
    for signature, shingles in zip(signatures, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(signature, permuted.min(axis=1), out=signature)

    keys = np.arange(settings.halves, dtype=np.uint64)
    for row in range(settings.half_rows):
        keys = text.combine_hashes(keys, signatures[:, row :: settings.half_rows])
    return mix64(keys).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Return the parity bitmap of a shingle set."""
    flip_counts = np.bincount(
        (shingles & (BITMAP_BITS - 1)).view(np.int64), minlength=BITMAP_BITS
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def bitmap_matrix(bitmaps: list[bytes]) -> np.ndarray:
    """Stack bitmaps into a matrix with one row of 64-bit words per bitmap."""
    return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)


def symmetric_difference_lower_bound(
    bitmaps: np.ndarray, sizes: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size between `row` and each of `other_rows`."""
    hamming_distances = np.bitwise_count(bitmaps[other_rows] ^ bitmaps[row]).sum(
        axis=1, dtype=np.int64
    )
    return np.maximum(hamming_distances, np.abs(sizes[other_rows] - sizes[row]))
