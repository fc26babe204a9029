"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents and attention cost. With attention masked at
document boundaries, that cost is the sum of the squared piece lengths. Pieces are placed in
descending length order. Each goes to the sequence that satisfies all three limits and has the
smallest weighted norm of remaining capacity afterwards.

Pieces are hash-partitioned into bounded-size groups (the `lot` column) that are packed independently.
Each group has the same length distribution as the corpus, so this costs about one sequence per group.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlife.llm import text
from fleetlife.llm.arrays import expand_ranges
from fleetlife.llm.tokens import Vocabulary, num_encoding_tasks
from fleetlife.session import get_shuffle_partitions

# Target text size of a packing group, and the fixed overhead added for each document.
PACKING_GROUP_BYTES = 32 << 20
DOCUMENT_BYTES = 1024


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single sequence.

    `attention` defaults to the cost of one piece that fills the sequence. A lower value also
    reduces the maximum piece length, so that every piece fits in an empty sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError(f"Every capacity must be positive: {self}")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention cost limits."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    payload: Column | str = "ids",
    lot_bytes: int = PACKING_GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start`, `length`, the `payload`, `sequence_id` and `offset`.
    Only documents too long for one sequence are split. `start` is a piece's position in its document
    and `offset` is its position in the sequence. `payload` is computed from `ids` (the piece's token
    ids as little-endian uint32) before the only shuffle, so passing a digest makes a dry run cheap.

    All rows are packed, including duplicates and null ids. Null or empty text produces a piece with only
    the end token. Empty input returns no rows. The layout is deterministic for the same input splits.
    """
    num_rows, text_bytes = text.corpus_size(documents)
    texts = text.select_id_and_text(documents).coalesce(
        num_encoding_tasks(documents.sparkSession, text_bytes)
    )
    num_groups = max(1, math.ceil((text_bytes + num_rows * DOCUMENT_BYTES) / lot_bytes))

    schema = "doc_id long, piece int, start long, length long, ids binary, checksum long, repeat long"
    tokenized = texts.mapInArrow(
        partial(_split_documents, vocabulary, capacity.longest_piece), schema
    )
    # Duplicate pieces differ in partition id or `repeat`, regardless of row order in a retried task.
    group_id = pmod(
        xxhash64("doc_id", "piece", "checksum", "repeat", spark_partition_id()),
        lit(num_groups),
    )
    group_id = group_id.cast("int").alias("lot")
    pieces = tokenized.select(
        "doc_id", "piece", "start", "length", payload, "checksum", group_id
    )

    output_schema = (
        StructType(pieces.schema.fields[:-2])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    partitioned = pieces.repartitionById(
        min(num_groups, get_shuffle_partitions(documents.sparkSession)), "lot"
    )
    return partitioned.groupBy("lot").applyInArrow(
        lambda group: _pack_group(group, capacity), output_schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, with the `doc_ids` and `lengths` of its pieces in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's zero-based sequence index and offset."""
    limits = np.array(capacity.limits)
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    # Weight each capacity by the number of sequences it alone requires. The exponent makes the
    # tightest constraint dominate.
    min_sequences = demands.sum(axis=0) / limits
    weights = (min_sequences / min_sequences.max(initial=1e-9)) ** 8 / limits.astype(
        float
    ) ** 2

    remaining = np.tile(limits[:, None], len(lengths))
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        residuals = remaining.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            residuals.min(axis=0) >= 0,
            weights @ np.square(residuals, dtype=float),
            np.inf,
        )
        if norms.min(initial=np.inf) < np.inf:
            target = candidates[norms.argmin()]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
        sequences[piece_idx], offsets[piece_idx] = (
            target,
            capacity.tokens - remaining[0, target],
        )
        remaining[:, target] -= demand
    return sequences, offsets


def _split_documents(
    vocabulary: Vocabulary, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    occurrences = Counter()
    for batch, token_ids, offsets in vocabulary.encode(batches):
        doc_lengths = np.diff(offsets)
        counts = -(-doc_lengths // longest)
        row_idx, piece_idx = np.repeat(np.arange(len(batch)), counts), expand_ranges(
            np.zeros_like(counts), counts
        )
        doc_ids, starts = batch["doc_id"].take(row_idx), piece_idx * longest
        contents = [
            part.tobytes()
            for part in np.split(token_ids, (offsets[row_idx] + starts)[1:])
        ]
        checksums = [zlib.crc32(content) for content in contents]
        repeats = []
        for key in zip(doc_ids.to_pylist(), piece_idx.tolist(), checksums, strict=True):
            repeats.append(occurrences[key])
            occurrences[key] += 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": np.minimum(doc_lengths[row_idx] - starts, longest),
                "ids": contents,
                "checksum": checksums,
                "repeat": repeats,
            }
        )


def _pack_group(pieces: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("checksum", "doc_id", "piece")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    sequences, offsets = best_fit(pieces["length"].to_numpy(), capacity)
    sequence_ids = (pieces["lot"][0].as_py() << 32) + sequences
    output = pieces.drop_columns(["checksum", "lot"])
    return output.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
