"""Tokenize documents inside Spark tasks using a vocabulary from the `tokenizers` library."""

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetlife.llm import text
from fleetlife.llm.arrays import sizes_to_offsets

# A task clears its word cache when the cached words and their token ids exceed this size.
MEMO_BYTES = 32 << 20
# Each task builds its own word cache, so give it up to this much text to amortize the cost.
TASK_BYTES = 128 << 20

_SLICE_BYTES = 3 << 20
_WORDS_PER_BATCH = 256
_ID_LIST_TYPE = pa.large_list(pa.uint32())
# Detects whether whitespace, case or neighbouring words affect how a word is tokenized.
_PROBE_TEXT = " It's  a\tTest,\n\nof 12 3.5\r\nΣΑΣ \u0301é\x0b漢 字 !\x0c? 'S New York... e.g., so?! end. "
_PUNCTUATION = ".,!?"


def num_encoding_tasks(spark: SparkSession, text_bytes: int) -> int:
    """Return the smallest multiple of the default parallelism that keeps each task within `TASK_BYTES`."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(text_bytes / TASK_BYTES / cores))


class EncodedBatch(NamedTuple):
    """A batch of rows, their concatenated token ids, and each row's start offset plus the final end offset."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is sent to the executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Tokenize the `text` column in slices. The only special token added is `end_id`, after each text."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordCache(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if cache.encode(probe) != _encode_texts(tokenizer, probe):
            cache = None

        for batch in text.slice_batches(
            batches, _SLICE_BYTES if cache else text.SLICE_BYTES
        ):
            texts = batch["text"]
            token_lists = (
                cache.encode(texts) if cache else _encode_texts(tokenizer, texts)
            )
            doc_lengths = pc.list_value_length(token_lists).to_numpy()
            token_ids = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(doc_lengths), self.end_id
            )
            # Arrow's memory pool would otherwise retain the memory used by each slice's hash tables.
            pa.default_memory_pool().release_unused()
            yield EncodedBatch(
                batch,
                token_ids.astype("<u4", copy=False),
                sizes_to_offsets(doc_lengths + 1),
            )


class _WordCache:
    """A cache of token ids per word, for tokenizers that ignore case and whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, tokenizing only uncached words."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        words, word_offsets = self._split(texts)
        words = words.dictionary_encode()

        # Cached words keep their indices because dictionary encoding orders values by first appearance.
        num_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words.dictionary]).dictionary_encode()
        self._words = merged.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._words[num_cached:])]
        )

        ids_per_word = self._ids.take(merged.indices[num_cached:]).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offset into it.

        Lowercasing and splitting off punctuation greatly reduces the number of distinct words. Either
        could create or break a special token, so both are skipped if one is present (ignoring case).
        """
        data, text_offsets = text.utf8_bytes(pc.ascii_lower(texts))
        is_split_point = np.zeros(len(data), bool)
        if any(token.encode().lower() in data.tobytes() for token in self._special):
            data, _ = text.utf8_bytes(texts)
        else:
            is_split_point[1:] = text.is_any_of(data[1:], _PUNCTUATION) & (
                data[:-1] - ord("a") < 26
            )
        is_space = text.is_whitespace(data)
        # The data ends with a newline, which np.roll wraps around to mark the start of the first word.
        word_starts = np.flatnonzero((is_split_point | np.roll(is_space, 1))[~is_space])
        word_bytes = data[~is_space]
        buffers = [
            pa.py_buffer(array)
            for array in (np.append(word_starts, len(word_bytes)), word_bytes)
        ]
        text_starts = sizes_to_offsets(
            np.add.reduceat(~is_space, text_offsets[:-1], dtype=np.int32)
        )
        return pa.LargeStringArray.from_buffers(
            len(word_starts), *buffers
        ), np.searchsorted(word_starts, text_starts)

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for mask, encode_fn in (
            (is_alpha, self._encode_joined),
            (~is_alpha, self._encode_apart),
        ):
            subset = words.filter(mask)
            encoded += [
                encode_fn(subset[i : i + _WORDS_PER_BATCH])
                for i in range(0, len(subset), _WORDS_PER_BATCH)
            ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _encode_joined(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words as one string and split on end-of-word tokens, falling back to per-word encoding."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
        )
        token_ids = _encode_texts(self._tokenizer, joined).values
        word_ends = np.flatnonzero(self._ends_word[token_ids.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), token_ids)

    def _encode_apart(self, words: pa.Array) -> pa.LargeListArray:
        return _encode_texts(self._tokenizer, words)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
