"""Tests for tokenization, directly addressable codes, and token file round trips."""

from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlife.llm import direct_codes, tokens
from fleetlife.llm.token_files import read_token_files, lookup_tokens, write_token_files
from fleetlife.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_sentences


def reference_encode(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("word_bpe_49k.json", end_id=1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, generator, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 5000)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u0301'.,!Σİ漢😀\x007",
        "s",
        "ll",
        "It",
        "e",
        "<|endoftext|>",
    ]
    texts = [
        "".join(generator.choices(fragments, k=generator.randint(0, 25)))
        for _ in range(2000)
    ]
    # A special token changes how its whole batch is split, so also cover batches without one.
    texts += [text.replace("<|endoftext|>", "?") for text in texts] + [
        "<|ENDOFTEXT|>",
        *EDGE_CASE_TEXTS[1:],
    ]
    vocabulary = Vocabulary.from_file(name, end_id=1)
    actual = []
    for _, ids, offsets in vocabulary.encode(pa.table({"text": texts}).to_batches(50)):
        actual += [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == reference_encode(vocabulary, texts)


def encode_token_ids(ids):
    parts = direct_codes.encode(
        ids, pa.array([None, 5], pa.int64()), np.array([0, 1, len(ids)])
    )
    return pa.BufferReader(b"".join(parts))


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.sampled_from([1, 511, 512, 513, 150_000]),
    st.sampled_from([1, 256, 257, 10**6]),
)
def test_supports_random_access_by_index_and_range(seed, size, vocab_size):
    rng = np.random.default_rng(seed)
    ids = rng.integers(vocab_size, size=size, dtype=np.uint32)
    token_file = direct_codes.TokenFile(encode_token_ids(ids))
    np.testing.assert_array_equal(token_file.read(0, size), ids)
    for start, end in np.sort(rng.integers(size, size=(10, 2))).tolist():
        assert token_file[start] == ids[start]
        np.testing.assert_array_equal(token_file.read(start, end), ids[start:end])
    assert token_file.documents()[0].to_pylist() == [None, 5]
    with pytest.raises(IndexError):
        token_file.read(size, size + 1)


def test_encoding_is_compact_and_token_lookup_reads_few_bytes():
    class CountingReader:
        def __init__(self, file):
            self.size = file.size
            self._file = file
            self.bytes_read = 0

        def read_at(self, num_bytes, offset):
            self.bytes_read += num_bytes
            return self._file.read_at(num_bytes, offset)

    ids = (50_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 50_000).astype(
        np.uint32
    )
    reader = CountingReader(encode_token_ids(ids))
    token_file = direct_codes.TokenFile(reader)
    reader.bytes_read = 0
    assert token_file[int(ids.argmin())] == ids.min()
    assert reader.bytes_read <= 80
    assert reader.size() < 1.7 * len(ids)


def test_token_stream_is_sorted_by_doc_id_across_files(
    spark, vocabulary, generator, tmp_path
):
    texts = [
        " ".join(generate_sentences(generator, generator.randint(0, 20)))
        for _ in range(200)
    ]
    rows = list(enumerate(texts, -50))
    expected = reference_encode(vocabulary, texts)
    documents_df = make_documents(spark, generator.sample(rows, len(rows)))
    assert (
        write_token_files(
            documents_df, str(tmp_path), vocabulary, file_tokens=2000
        ).count()
        > 10
    )

    actual = read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    offsets = accumulate(map(len, expected), initial=0)
    assert [(row.start, row.start + row.n_tokens) for row in actual] == list(
        pairwise(offsets)
    )

    stream = list(chain.from_iterable(expected))
    positions_df = spark.range(-97, len(stream) + 200, 97).toDF("position")
    assert (
        sorted(lookup_tokens(positions_df, str(tmp_path)).collect())
        == list(enumerate(stream))[::97]
    )


def test_writes_all_edge_case_rows(
    spark, vocabulary, odd_documents, odd_rows, tmp_path
):
    write_token_files(odd_documents, str(tmp_path), vocabulary)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts = zip(*odd_rows, strict=True)
    expected = zip(doc_ids, reference_encode(vocabulary, texts), strict=True)
    assert sorted(
        repr((row.doc_id, unpack_token_ids(row.ids))) for row in actual
    ) == sorted(map(repr, expected))
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]


def test_empty_input_round_trips(spark, vocabulary, no_documents, tmp_path):
    assert write_token_files(no_documents, str(tmp_path), vocabulary).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
