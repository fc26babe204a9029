"""Tests for the additive model, text statistics, and the quality classifier built on them."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm import quality
from fleetlife.llm.additive_model import BoostingSettings, fit_additive_model
from fleetlife.llm.text_statistics import STATISTICS, text_statistics
from fleetlife.sources.scratch import create_literal_table
from tests.llm.corpora import make_documents, generate_sentences


def test_statistics_match_hand_computed_values():
    (values,) = text_statistics(pa.array(["The the cat.\n- 42 $\nThe the cat."]))
    actual = dict(zip(STATISTICS, values, strict=True))
    expected = {
        "words": 9,
        "letter_share": 18 / 32,
        "digit_share": 2 / 32,
        "symbol_share": 1 / 32,
        "blank_share": 8 / 32,
        "distinct_word_share": 5 / 9,
        "top_word_share": 4 / 9,
        "stutter_share": 2 / 8,
        "distinct_pair_share": 6 / 8,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
        "bullet_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("aB İẞ.\n\t😀\x00", max_size=12), min_size=1, max_size=5))
def test_statistics_are_independent_of_batching(texts):
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    np.testing.assert_array_equal(
        batch_stats, np.vstack([text_statistics(pa.array([text])) for text in texts])
    )


def test_learns_xor_only_with_pairwise_interaction_term():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingSettings(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.95
    assert fit_and_evaluate(0)[1] < 0.6


@pytest.fixture(scope="module")
def fitted(spark):
    rng, rows = random.Random(3), []
    # Deliberately corrupt texts with all caps, table formatting, or a repeated prefix.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:25] * 20,
    ]
    for doc_id in range(600):
        text = " ".join(generate_sentences(rng, rng.randint(3, 30)))
        rows.append(
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, rng.choice(corruptions)(text), 0)
        )
    features_df = quality.compute_quality_features(
        make_documents(spark, [row[:2] for row in rows])
    )
    labels = [(doc_id, label) for doc_id, _, label in rows[:400]] + [
        (None, 0),
        (401, None),
        (1, 1),
    ]
    model = quality.fit_quality(
        features_df, create_literal_table(spark, labels, "doc_id long, label int")
    )
    return rows, features_df, model


def test_classifies_held_out_texts(fitted):
    rows, features_df, model = fitted
    scores = dict(quality.score_quality(features_df, model).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows[400:]])
        >= 0.99
    )


def test_explanation_effects_reproduce_model_score(spark, fitted):
    _, features_df, model = fitted
    values = features_df.filter("doc_id = 0").first().statistics
    stats_by_name = dict(zip(STATISTICS, values, strict=True))
    logit = model.intercept
    for cell in quality.explain_quality(spark, model).collect():
        bounds = zip(cell.statistics, cell.above, cell.up_to, strict=True)
        logit += cell.effect * all(
            lower < stats_by_name[name] <= upper for name, lower, upper in bounds
        )
    assert model.probabilities(np.array([values]))[0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def test_handles_edge_case_rows_and_missing_labels(
    spark, fitted, odd_documents, odd_rows, no_documents
):
    features_df = quality.compute_quality_features(odd_documents)
    scores = [
        row.score for row in quality.score_quality(features_df, fitted[2]).collect()
    ]
    assert [0 <= score <= 1 for score in scores] == [True] * len(odd_rows)

    untrained_model = quality.fit_quality(
        features_df, create_literal_table(spark, [], "doc_id long, label int")
    )
    assert {
        row.score
        for row in quality.score_quality(features_df, untrained_model).collect()
    } == {0.5}
    assert (
        quality.score_quality(
            quality.compute_quality_features(no_documents), untrained_model
        ).collect()
        == []
    )
