"""Tests for best-fit vector bin packing and for packing corpora into sequences."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from fleetlife.llm.tokens import Vocabulary
from fleetlife.sources.scratch import materialize
from tests.comparison import get_physical_plan
from tests.llm.corpora import make_documents, generate_sentences
from tests.llm.test_tokens import reference_encode, unpack_token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("word_bpe_49k.json", end_id=0)


def count_expected_pieces(vocabulary, rows, max_length):
    doc_ids, texts = zip(*rows, strict=True)
    return Counter(
        (doc_id, start // max_length, start, *ids[start : start + max_length])
        for doc_id, ids in zip(
            doc_ids, reference_encode(vocabulary, texts), strict=True
        )
        for start in range(0, len(ids), max_length)
    )


def count_actual_pieces(packed_df):
    return Counter(
        (row.doc_id, row.piece, row.start, *unpack_token_ids(row.ids))
        for row in packed_df.collect()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(400, 1600),
)
def test_best_fit_respects_capacity_and_leaves_no_mergeable_sequences(
    lengths, max_documents, max_attention
):
    lengths, capacity = np.sort(lengths)[::-1], SequenceCapacity(
        40, max_documents, max_attention
    )
    sequence_ids, offsets = best_fit(lengths, capacity)
    loads = np.column_stack(
        [np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)]
    )
    assert (loads <= capacity.limits).all()
    assert all(
        (loads[:i] + load > capacity.limits).any(axis=1).all()
        for i, load in enumerate(loads)
    )
    for mask in (sequence_ids == sequence_id for sequence_id in range(len(loads))):
        np.testing.assert_array_equal(
            offsets[mask] + lengths[mask], np.cumsum(lengths[mask])
        )


def test_best_fit_prefers_tightest_fit_over_first_fit():
    assert best_fit(np.array([7, 5, 4, 1]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(np.array([7, 5, 4, 1]), SequenceCapacity(10, documents=2))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_packs_all_tokens_with_high_utilization_across_partitions(
    spark, vocabulary, generator
):
    rows = [
        (doc_id, " ".join(generate_sentences(generator, generator.randint(0, 20))))
        for doc_id in range(1500)
    ]
    packed_df = pack_documents(
        make_documents(spark, rows),
        vocabulary,
        SequenceCapacity(256),
        lot_bytes=900_000,
    )
    assert get_physical_plan(packed_df).count("Exchange") == 1
    packed_df = materialize(packed_df)
    assert count_actual_pieces(packed_df) == count_expected_pieces(
        vocabulary, rows, 256
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3
    assert max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) > 0.98 * 256 * len(sequences)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)


def test_duplicate_rows_do_not_skew_partitions(spark, vocabulary):
    packed_df = pack_documents(
        make_documents(spark, [(1, "the same")] * 2000), vocabulary, lot_bytes=450_000
    )
    partition_sizes = Counter(row.sequence_id >> 32 for row in packed_df.collect())
    assert sum(partition_sizes.values()) == 2000 and max(partition_sizes.values()) < 500


def test_packs_edge_case_rows_under_tight_attention_limit(
    vocabulary, odd_documents, odd_rows, no_documents
):
    packed_df = pack_documents(
        odd_documents, vocabulary, SequenceCapacity(attention=1000**2)
    )
    assert count_actual_pieces(packed_df) == count_expected_pieces(
        vocabulary, odd_rows, 1000
    )
    assert pack_documents(no_documents, vocabulary).collect() == []
