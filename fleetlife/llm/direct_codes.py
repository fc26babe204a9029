"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank within the file, and the rank is split into bytes.
Level 0 stores every token's lowest byte. A continuation bitmap marks the tokens with more bytes,
level 1 stores the next byte of only those tokens, and so on. A token's index in the next level is
the number of set bits before it, computed from a directory of cumulative counts and a short bitmap
scan. Any token can therefore be fetched with a few small reads, without decoding its neighbours.

All numbers are little-endian. The file layout is:

    magic                      8 bytes
    levels, symbols, documents 3 x uint64
    chunks in each level       levels x uint64
    ids by rank                symbols x uint32
    each level's chunks        uint8 each, and for all levels but the last:
        continuation bitmap    64 bytes per block of 512 chunks, lowest bit first
        rank directory         uint64 per block: number of set bits in earlier blocks
    document offsets           (documents + 1) x int64
    document ids               documents x int64
    document id null mask      documents x uint8
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlife.llm.arrays import sizes_to_offsets

MAGIC = b"TOKDAC01"
BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8
_IDS_PER_BATCH = 1 << 20


def encode(
    token_ids: np.ndarray, doc_ids: pa.Array, doc_offsets: np.ndarray
) -> Iterator[bytes]:
    """Encode `token_ids` and yield the file's sections. Document i starts at token `doc_offsets[i]`."""
    batches = np.split(token_ids, range(_IDS_PER_BATCH, len(token_ids), _IDS_PER_BATCH))
    id_range = int(token_ids.max(initial=0)) + 1
    counts = sum(np.bincount(batch, minlength=id_range) for batch in batches)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    symbols = ids_by_frequency[: np.count_nonzero(counts)]
    rank_by_id = np.argsort(ids_by_frequency).astype(np.min_scalar_type(id_range))

    remaining, level_sizes, level_sections = (
        np.concatenate([rank_by_id[batch] for batch in batches]),
        [],
        [],
    )
    while True:
        level_sizes.append(len(remaining))
        level_sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        if not has_next_byte.any():
            break
        bitmap = np.zeros(_num_blocks(len(remaining)) * _BLOCK_BYTES, np.uint8)
        bitmap[: (len(remaining) + 7) // 8] = np.packbits(
            has_next_byte, bitorder="little"
        )
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _BLOCK_BYTES)
            .sum(axis=1, dtype=np.int64)
        )
        level_sections += [bitmap, sizes_to_offsets(block_popcounts)[:-1].astype("<u8")]
        remaining = remaining.compress(has_next_byte) >> 8

    header = np.array(
        [len(level_sizes), len(symbols), len(doc_ids), *level_sizes], "<u8"
    )
    doc_index = [
        doc_offsets.astype("<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    yield MAGIC
    yield from (
        section.tobytes()
        for section in (header, symbols.astype("<u4"), *level_sections, *doc_index)
    )


class TokenFile:
    """Random-access reader for an open token file. Only the header and symbol table are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a file of directly addressable token codes.")
        num_levels, num_symbols, self._documents = self._numbers(
            len(MAGIC), 3, "<u8"
        ).tolist()
        self._sizes = self._numbers(len(MAGIC) + 24, num_levels, "<u8").tolist()
        position = len(MAGIC) + 24 + 8 * num_levels
        self._symbols = self._numbers(position, num_symbols, "<u4")

        position += 4 * num_symbols
        self._level_at = []
        for level, size in enumerate(self._sizes):
            self._level_at.append(position)
            position += size + (
                _num_blocks(size) * (_BLOCK_BYTES + 8) if level < num_levels - 1 else 0
            )
        self._index_at = position
        if file.size() != position + 17 * self._documents + 8:
            raise ValueError("The size of the token file does not match its header.")

    def __len__(self) -> int:
        return self._sizes[0]

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in `[start, end)`, using one rank query per level regardless of range size."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"Tokens {start} to {end} are not among the {len(self)} of this file."
            )
        return self._symbols.take(self._ranks(0, start, end - start))

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their start offsets, followed by the last document's end offset."""
        num_docs = self._documents
        doc_offsets, doc_ids = np.split(
            self._numbers(self._index_at, 2 * num_docs + 1, "<i8"), [num_docs + 1]
        )
        return (
            pa.array(
                doc_ids,
                mask=self._numbers(self._index_at + 16 * num_docs + 8, num_docs, "?"),
            ),
            doc_offsets,
        )

    def _ranks(self, level: int, start: int, count: int) -> np.ndarray:
        values = self._numbers(self._level_at[level] + start, count, "u1").astype(
            np.uint32
        )
        if level == len(self._sizes) - 1 or not count:
            return values

        block, bit_offset = divmod(start, BLOCK_BITS)
        bitmap_offset = self._level_at[level] + self._sizes[level]
        packed_bits = self._numbers(
            bitmap_offset + block * _BLOCK_BYTES, (bit_offset + count + 7) // 8, "u1"
        )
        bits = np.unpackbits(packed_bits, bitorder="little").view(bool)
        continuation_indices = np.flatnonzero(bits[bit_offset : bit_offset + count])
        if len(continuation_indices):
            directory_offset = (
                bitmap_offset + _num_blocks(self._sizes[level]) * _BLOCK_BYTES
            )
            next_level_start = int(
                self._numbers(directory_offset + 8 * block, 1, "<u8")[0]
            ) + int(bits[:bit_offset].sum())
            values[continuation_indices] |= (
                self._ranks(level + 1, next_level_start, len(continuation_indices)) << 8
            )
        return values

    def _numbers(self, position: int, count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, position), dtype
        )


def _num_blocks(num_chunks: int) -> int:
    return -(-num_chunks // BLOCK_BITS)
