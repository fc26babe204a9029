"""Store a corpus as a single stream of token ids, sharded into files that support random access.

Documents are range-partitioned by id, and each task tokenizes and writes its own partition. Global
offsets are stored in the manifest, not in the files, so no task waits for another's token counts.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fleetlife.llm import direct_codes, shard_files, text
from fleetlife.llm.arrays import sizes_to_offsets, run_starts
from fleetlife.llm.tokens import EncodedBatch, Vocabulary, num_encoding_tasks
from fleetlife.operators.ordering import with_running_totals
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources import folders
from fleetlife.sources.scratch import materialize

FILE_TOKENS = 1 << 23

_MANIFEST_SCHEMA = "file string, documents long, tokens long, crc32 long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write the token ids of all rows in ascending `doc_id` order and return the manifest.

    A file is closed after the document that brings it to at least `file_tokens` tokens. Null text is
    treated as empty and produces only the end-of-document id. Null ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Empty input produces an empty manifest and no files.
    """
    spark = documents.sparkSession
    address = shard_files.prepare_output_dir(spark, folder)
    _, text_bytes = text.corpus_size(documents)
    # The last key is only a salt, so that many identical rows can span several range partitions.
    tiebreakers = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    sorted_df = (
        text.select_id_and_text(documents)
        .withColumns(tiebreakers)
        .repartitionByRange(
            min(num_encoding_tasks(spark, text_bytes), get_shuffle_partitions(spark)),
            "doc_id",
            *tiebreakers,
        )
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    manifest_df = materialize(
        sorted_df.mapInArrow(
            partial(_write_partition, address, vocabulary, file_tokens),
            _MANIFEST_SCHEMA,
        )
    )
    offsets_df = with_running_totals(manifest_df, [], ["file"], {"tokens": "sum"})
    return shard_files.commit(
        offsets_df.select(*manifest_df.columns, col("tokens_before").alias("start")),
        folder,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` offset, `n_tokens` and `ids` (little-endian uint32).

    Each file's token ids are validated against the checksum in the manifest.
    """
    manifest_df = shard_files.repartition_manifest(
        shard_files.read_manifest(spark, folder)
    )
    read_fn = partial(_read_partition, folders.resolve_uri(spark, folder))
    return manifest_df.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the `token_id` at each distinct stream `position`. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    address = folders.resolve_uri(spark, folder)

    def lookup_in_file(requests: pa.Table) -> pa.Table:
        local_offsets = (
            requests["position"].to_numpy() - requests["start"][0].as_py()
        ).tolist()
        with shard_files.open_file(address, requests["file"][0].as_py()) as file:
            token_file = direct_codes.TokenFile(file)
            return pa.table(
                {
                    "position": requests["position"],
                    "token_id": [token_file[offset] for offset in local_offsets],
                }
            )

    # Bin both sides by stream position to turn the range join into an equi-join.
    first_position = col("start")
    last_position = col("start") + col("tokens") - 1
    bins = sequence(
        floor(first_position / FILE_TOKENS), floor(last_position / FILE_TOKENS)
    )
    manifest_df = shard_files.read_manifest(spark, folder).withColumn(
        "stretch", explode(bins)
    )
    return (
        positions.select(col("position").cast("long"))
        .distinct()
        .withColumn("stretch", floor(col("position") / FILE_TOKENS))
        .join(manifest_df, "stretch")
        .filter(col("position").between(first_position, last_position))
        .groupBy("file")
        .applyInArrow(lookup_in_file, "position long, token_id long")
    )


def _write_partition(
    address: str,
    vocabulary: Vocabulary,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_index, chunks in enumerate(
        _split_into_files(vocabulary.encode(batches), file_tokens)
    ):
        doc_ids, token_ids, doc_lengths = zip(*chunks, strict=True)
        doc_ids = pa.concat_arrays(doc_ids)
        token_ids = np.concatenate(token_ids)
        file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:07d}.dac"
        with shard_files.create(address, file_name) as stream:
            stream.writelines(
                direct_codes.encode(
                    token_ids, doc_ids, sizes_to_offsets(np.concatenate(doc_lengths))
                )
            )
        entry = {
            "file": file_name,
            "documents": len(doc_ids),
            "tokens": len(token_ids),
            "crc32": zlib.crc32(token_ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _split_into_files(
    encoded_batches: Iterator[EncodedBatch], file_tokens: int
) -> Iterator[list[tuple]]:
    """Yield a list of (doc ids, token ids, document lengths) chunks for each output file."""
    chunks, buffered_tokens = [], 0
    for rows, token_ids, offsets in encoded_batches:
        start = 0
        while start < len(rows):
            end = min(
                np.searchsorted(
                    offsets, offsets[start] + file_tokens - buffered_tokens
                ),
                len(rows),
            )
            bounds = offsets[start : end + 1]
            chunks.append(
                (
                    rows["doc_id"][start:end],
                    token_ids[bounds[0] : bounds[-1]],
                    np.diff(bounds),
                )
            )
            start = end
            buffered_tokens = buffered_tokens + bounds[-1] - bounds[0]
            if buffered_tokens >= file_tokens:
                yield chunks
                chunks, buffered_tokens = [], 0
    if chunks:
        yield chunks


def _read_partition(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with shard_files.open_file(address, entry["file"]) as file:
            token_file, checksum = direct_codes.TokenFile(file), 0
            doc_ids, doc_offsets = token_file.documents()
            for start, end in pairwise(
                [*run_starts(doc_offsets[:-1] // _TOKENS_PER_BATCH), len(doc_ids)]
            ):
                bounds = doc_offsets[start : end + 1]
                token_ids = token_file.read(int(bounds[0]), int(bounds[-1]))
                checksum = zlib.crc32(token_ids, checksum)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(
                                token_ids, bounds[1:-1] - bounds[0]
                            )
                        ],
                    }
                )
        if checksum != entry["crc32"]:
            raise ValueError(f"{entry['file']} does not match the manifest.")
