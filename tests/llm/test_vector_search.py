"""Tests for approximate and exact vector search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm import multiprobe, norm_buckets, vectors
from fleetlife.llm.multiprobe import ProbeSettings, approximate_neighbours, calibrate
from fleetlife.llm.norm_buckets import quantize, top_inner_products
from fleetlife.llm.vectors import Vectors
from fleetlife.sources.scratch import create_literal_table
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(matrix, k, spacing=20):
    matches = []
    for query_id in range(0, len(matrix), spacing):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return matches


def make_queries_and_corpus(spark, matrix):
    corpus_df = create_literal_table(spark, enumerate(matrix.tolist()), SCHEMA)
    return corpus_df.filter("vec_id % 20 = 0"), corpus_df


def generate_test_vectors(seed, count, dim):
    """Generate tightly clustered and scattered vectors with widely varying norms and many duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dim))[rng.integers(5, size=count)]
    matrix = centres + rng.normal(size=(count, dim)) * rng.choice([0.02, 3], (count, 1))
    matrix *= rng.choice([0.1, 1, 1.02], (count, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[::3] = matrix[0]
    return matrix


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 700)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 60)


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(0).normal(size=(3000, 64)),
        generate_test_vectors(1, 3000, 16),
    ],
)
def test_approximate_search_meets_recall_target_with_exact_scores(
    spark, small_tiles, matrix
):
    actual = approximate_neighbours(
        *make_queries_and_corpus(spark, matrix),
        10,
        ProbeSettings(calibration_queries=50),
    )
    actual, expected = sorted(actual.collect()), brute_force_search(matrix, 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    inner_products = [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(inner_products, 1e-12)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_clustered_vectors_need_fewer_probes_than_scattered_ones(spark):
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(1000, 32))
    clustered = scattered[:21][np.arange(1000) % 21] + 0.05 * scattered
    clustered_result, scattered_result = (
        calibrate(*make_queries_and_corpus(spark, matrix), 10)
        for matrix in (clustered, scattered)
    )
    assert min(clustered_result.recall, scattered_result.recall) >= 0.96
    assert 5 * clustered_result.probes < scattered_result.probes


def test_perturbations_cover_each_neighbouring_bucket_once():
    perturbations = multiprobe._perturbation_sets(3, 1000)
    assert (
        len({tuple(column) for column in perturbations.T})
        == perturbations.shape[1]
        == 3**3
    )
    assert (
        not perturbations[:, 0].any()
        and not (perturbations * perturbations[::-1]).any()
    )


def test_exact_search_matches_brute_force(spark, small_tiles, either_join):
    matrix = np.floor(64 * generate_test_vectors(3, 3000, 8))
    matrix[[7, 40]] = 0
    assert sorted(
        top_inner_products(*make_queries_and_corpus(spark, matrix), 10).collect()
    ) == brute_force_search(matrix, 10)


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.integers(0, 9999),
    st.integers(1, 6),
    st.sampled_from([2, 64, 10**9]),
    st.sampled_from([0.01, 0.9]),
)
def test_pruning_preserves_top_k_matches(seed, dim, scale, pruning_threshold):
    matrix = np.floor(scale * generate_test_vectors(seed, 150, dim))
    ids = np.arange(150)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(norm_buckets, "BUCKET_ROWS", 16)
        patch.setattr(norm_buckets, "COORDINATE_PRUNING_FROM", pruning_threshold)
        actual = norm_buckets._search_shard(
            3, Vectors(ids[::2], matrix[::2]), Vectors(ids, matrix)
        )
    expected = brute_force_search(matrix.astype(np.int64), 3, spacing=2)
    assert list(zip(*actual, strict=True)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


@pytest.mark.parametrize(
    ("to_reach", "rows"), [(10_001, []), (9900, [0]), (5000, [0, 1])]
)
def test_local_threshold_skips_or_prunes_bucket(to_reach, rows):
    matrix = np.array([[100.0, 0], [80, 60], [0, 100], [30, 0]])
    bucket = norm_buckets._Bucket(matrix, np.linalg.norm(matrix, axis=1), 5)
    candidates = bucket.survivors(matrix[:1], np.array([100.0]), np.array([to_reach]))
    assert [row for _, candidate_rows in candidates for row in candidate_rows] == rows


@pytest.mark.parametrize("search", [approximate_neighbours, top_inner_products])
def test_handles_edge_case_vectors(spark, search):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, -1]),
        (3, [-5, 0]),
        (4, [0, 0]),
        (None, [9, 9]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [1, None]),
        (8, [np.nan, 1]),
        (9, [np.inf, 1]),
        (10, [1, 1, 1]),
    ]
    corpus_df = with_conflicting_columns(create_literal_table(spark, rows, SCHEMA))
    corpus_df = corpus_df.withColumn("embedding", quantize("embedding", 1))
    expected = [(1, 1, 2, 2), (1, 2, 3, 2)] + [(1, 3, 4, 0)] * (
        search is top_inner_products
    )
    assert (
        sorted(
            search(corpus_df.filter("vec_id = 1 OR vec_id > 4"), corpus_df, 5).collect()
        )
        == expected
    )
    assert search(corpus_df.limit(0), corpus_df.limit(0), 5).collect() == []


def test_raises_when_score_overflows_int64():
    large_norm_vectors = Vectors(np.arange(2), np.full((2, 2), 2.0**40))
    with pytest.raises(OverflowError):
        norm_buckets._search_shard(1, large_norm_vectors, large_norm_vectors)
