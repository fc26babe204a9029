"""Tests for learning sentence-level toxicity from document labels. The insults are made-up words."""

import random

import pytest

from fleetlife.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from fleetlife.sources.scratch import create_literal_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import make_documents, generate_sentences

INSULTS = ["quimp", "jarnwick"] * 4 + [
    f"grawlix{suffix}" for suffix in ("", "a", "o", "um", "ing", "ish")
]
LABELS_SCHEMA = "doc_id long, label int"


def generate_labelled_texts(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        sentences = generate_sentences(rng, rng.randint(2, 30))
        is_toxic = doc_id % 5 == 0
        for _ in range(rng.randint(1, 3) * is_toxic):
            sentences.insert(
                rng.randint(0, len(sentences)), f"Ba ko {rng.choice(INSULTS)} ri."
            )
        rows.append((doc_id, " ".join(sentences), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_labelled_texts(1, 500)
    # Add many near-duplicates of one toxic text, all containing the same rare benign word.
    duplicated_text = " ".join(generate_sentences(random.Random(9), 30))
    rows += [
        (1000 + i, f"Wheelbarrow {i}. {duplicated_text} Ba quimp.", 1)
        for i in range(60)
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (1, None),
        (5, 1),
        (99_999, 1),
    ]
    return make_documents(spark, [row[:2] for row in rows]), create_literal_table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def collect_toxicity_scores(spark, model, texts):
    return (
        score_toxicity(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_unseen_documents(spark, model):
    _, texts, labels = zip(*generate_labelled_texts(2, 300), strict=True)
    assert (
        tuple(
            int(row.score >= 0.5)
            for row in collect_toxicity_scores(spark, model, texts)
        )
        == labels
    )


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = "İ 😀 sa lo. Me “QUIMP” ni!\nDu pa zi\nVe grawlixes du"
    (result,) = collect_toxicity_scores(spark, model, [text])
    assert [text[span.start : span.end] for span in result.offending] == [
        "Me “QUIMP” ni",
        "Ve grawlixes du",
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["", "Quimp.", "Grawlix.", "Quimp. Grawlix."]
    empty, first, second, both = (
        1 - row.score for row in collect_toxicity_scores(spark, model, texts)
    )
    assert both * empty == pytest.approx(first * second)


def test_long_texts_cause_no_false_positives_or_negatives(spark, model, generator):
    long_text = " ".join(generate_sentences(generator, 3000))
    texts = [
        long_text,
        long_text.replace(".", ""),
        f"{long_text} Jarnwick.",
        long_text.replace(".", "") + " jarnwick",
    ]
    assert [
        row.score >= 0.5 for row in collect_toxicity_scores(spark, model, texts)
    ] == [False, False, True, True]


def test_benign_word_from_toxic_near_duplicates_scores_low(spark, model):
    assert collect_toxicity_scores(spark, model, ["Wheelbarrow."])[0].score < 0.1


def test_scores_and_retains_all_edge_case_rows(model, odd_documents, odd_rows):
    scored_df = score_toxicity(odd_documents, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert [(0 <= row.score < 0.5, row.offending) for row in scored_df.collect()] == [
        (True, [])
    ] * len(odd_rows)
    assert drop_toxic(odd_documents, model).collect() == odd_documents.collect()


@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_single_class_or_null_labels(spark, odd_documents, label):
    labels_df = create_literal_table(
        spark, [(doc_id, label) for doc_id in range(5)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(odd_documents, fit_toxicity(odd_documents, labels_df))
    assert {row.score >= 0.5 for row in scored_df.collect()} == {label == 1}


def test_empty_input_returns_no_scores(no_documents, training):
    assert (
        score_toxicity(no_documents, fit_toxicity(no_documents, training[1])).collect()
        == []
    )


def test_fit_respects_max_terms(training):
    assert (
        len(
            fit_toxicity(*training, ToxicitySettings(max_labels=300, max_terms=2)).terms
        )
        == 2
    )
