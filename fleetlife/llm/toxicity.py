"""Toxicity classifier that learns sentence scores from document labels (multiple-instance learning).

A sentence is toxic with probability sigmoid(bias + the sum of its term weights). The document score
is a noisy-OR (Viola et al., 2005) over its sentences and a *leak* term, which accounts for label
noise and unobserved causes. Weights are non-negative, so benign text cannot offset toxic content,
and sparse, so a document is not flagged for its length alone.

Each word contributes itself, its prefixes and its suffixes as terms, which lets the model generalise
to unseen inflections and compounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    log,
    when,
    xxhash64,
)

from fleetlife.functions.arrow import to_lists
from fleetlife.llm import minhash, text
from fleetlife.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    sigmoid,
)
from fleetlife.llm.labelled import with_sampled_labels
from fleetlife.sources.scratch import materialize

# Sentence terminators in Latin, Chinese, Arabic and Indic scripts.
SENTENCE_ENDS = "\n.!?…。！？؟।"
# Longer runs of text without a terminator are split into sentences of this many words.
MAX_SENTENCE_WORDS = 64
AFFIX_LENGTHS = (4, 5, 6)
# Probability that one toxic sentence makes its document toxic. At 1, a single toxic sentence would
# fully explain the document's label, and the model would learn nothing from the others.
CAUSAL_STRENGTH = 0.7

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)
_FILTER_SLOTS = 1 << 20
_DEDUP_SETTINGS = minhash.MinHashSettings(shingle_words=3, half_rows=4, miss_rate=0.1)


@dataclass(frozen=True)
class ToxicitySettings:
    """Memory limits, feature selection thresholds and regularisation for training.

    A term is a candidate if it multiplies the odds of a toxic label by more than `min_odds_ratio`, with
    a log-likelihood ratio of at least `min_evidence`. Each weight w has an L1 penalty of `sparsity` * w
    and an L2 penalty of `shrinkage` * w**2 / 2.
    """

    max_labels: int = 50_000
    max_terms: int = 100_000
    max_occurrences: int = 2_000_000
    min_odds_ratio: float = 3.0
    min_evidence: float = 7.0
    sparsity: float = 0.1
    shrinkage: float = 0.02
    steps: int = 400


class _Sentences:
    """Sentence spans and hashed term occurrences for a batch of texts."""

    def __init__(self, texts: pa.Array):
        code_points, text_offsets = text.code_points(pc.utf8_lower(texts))
        starts, ends = text.mask_to_spans(np.strings.isalnum(code_points.view("<U1")))
        terminators_before = np.searchsorted(
            np.flatnonzero(text.is_any_of(code_points, SENTENCE_ENDS)), starts
        )
        run_lengths = np.diff(run_starts(terminators_before), append=len(starts))
        is_sentence_start = (
            expand_ranges(np.zeros_like(run_lengths), run_lengths) % MAX_SENTENCE_WORDS
            == 0
        )
        word_offsets = np.append(np.flatnonzero(is_sentence_start), len(starts))

        self.document = (
            np.searchsorted(text_offsets, starts[is_sentence_start], side="right") - 1
        )
        self.start = starts[is_sentence_start] - text_offsets[self.document]
        self.end = ends[word_offsets[1:] - 1] - text_offsets[self.document]

        sentence_idx = offsets_to_segment_ids(word_offsets)
        terms = [text.hash_spans(code_points, starts, ends)]
        term_sentences = [sentence_idx]
        word_lengths = ends - starts
        for anchors, step in ((starts, 1), (ends - 1, -1)):
            word_idx = np.flatnonzero(word_lengths >= min(AFFIX_LENGTHS))
            affix_hashes = np.full(len(word_idx), step + 2, np.uint64)
            for length in range(1, max(AFFIX_LENGTHS) + 1):
                if length > min(AFFIX_LENGTHS):
                    long_enough = np.flatnonzero(word_lengths[word_idx] >= length)
                    word_idx = word_idx[long_enough]
                    affix_hashes = affix_hashes[long_enough]
                affix_hashes = text.combine_hashes(
                    affix_hashes, code_points[anchors[word_idx] + step * (length - 1)]
                )
                if length in AFFIX_LENGTHS:
                    terms.append(affix_hashes)
                    term_sentences.append(sentence_idx[word_idx])
        self.terms = np.concatenate(terms).view(np.int64)
        self.sentence_of_term = np.concatenate(term_sentences)

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and vocabulary index of each occurrence of a term in the sorted `vocabulary`."""
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[vocabulary & (_FILTER_SLOTS - 1)] = True
        candidates = np.flatnonzero(prefilter[self.terms & (_FILTER_SLOTS - 1)])
        term_idx = np.searchsorted(vocabulary, self.terms[candidates]).clip(
            max=len(vocabulary) - 1
        )
        is_match = vocabulary[term_idx] == self.terms[candidates]
        return self.sentence_of_term[candidates[is_match]], term_idx[is_match]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes, their weights, the sentence bias and the leak logit."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, column: str = "text", threshold: float = 0.5) -> Column:
        """Return a struct column with the text's `score` and its `offending` sentences as code point spans.

        For texts scoring at least `threshold`, sentences that also reach it are listed, or the
        highest-scoring ones if none does. Null and empty texts get the leak probability as their score.
        """

        @arrow_udf(_SCORE_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = text.slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._verdicts(batch["text"], threshold) for batch in batches]
            )

        return score_texts(text.sanitize_text(column))

    def _verdicts(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_idx, term_idx = sentences.find(self.terms)
        sentence_scores = sigmoid(
            self.bias
            + np.bincount(sentence_idx, self.weights[term_idx], len(sentences.document))
        )
        hazards = np.bincount(
            sentences.document, _hazard(CAUSAL_STRENGTH * sentence_scores), len(texts)
        )
        doc_scores = -np.expm1(-_hazard(sigmoid(self.leak)) - hazards)

        max_sentence_scores = np.zeros(len(texts))
        np.maximum.at(max_sentence_scores, sentences.document, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_sentence_scores, threshold), np.inf
        )
        is_flagged = sentence_scores >= cutoffs[sentences.document]
        spans = pa.StructArray.from_arrays(
            [
                sentences.start[is_flagged],
                sentences.end[is_flagged],
                sentence_scores[is_flagged],
            ],
            ["start", "end", "score"],
        )
        offsets = sizes_to_offsets(
            np.bincount(sentences.document[is_flagged], minlength=len(texts))
        )
        offending = pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_labels` documents; `labels` is (doc_id, label).

    Near-duplicates count once. Spark counts all terms and selects those associated with toxic
    documents. The likelihood is then maximised over the occurrences of those terms, capped at
    `max_occurrences`. If there are no toxic examples, the model scores every text as zero.
    """
    texts_df = text.select_id_and_text(documents)
    deduplicated_df = materialize(
        _deduplicate_examples(
            with_sampled_labels(texts_df, labels, settings.max_labels)
        )
    )
    label_counts = deduplicated_df.agg(
        count("*").alias("all"), F.sum("label").alias("toxic")
    ).first()
    if not label_counts.toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf, -np.inf)

    examples = texts_df.join(broadcast(deduplicated_df), "doc_id")
    vocabulary = _select_candidate_terms(
        examples, label_counts.toxic / label_counts.all, settings
    )
    bags = (
        _build_sentence_bags(examples, vocabulary)
        .orderBy("digest")
        .limit(settings.max_labels)
        .toArrow()
    )
    weights, bias, leak = _maximise_likelihood(bags, len(vocabulary), settings)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and the `offending` sentences for each input row, without a shuffle."""
    return documents.select("doc_id", model.judge().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return documents.filter(model.judge(threshold=threshold)["score"] < threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the id and label of examples with the lowest id for their label in all their MinHash buckets.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            keys = minhash.half_band_keys(
                minhash.shingle_sets(batch["text"], _DEDUP_SETTINGS.shingle_words),
                _DEDUP_SETTINGS,
            )
            yield batch.select(["doc_id", "label"]).append_column(
                "buckets", to_lists(keys)
            )

    return (
        examples.mapInArrow(
            compute_buckets, "doc_id long, label int, buckets array<long>"
        )
        .select("doc_id", "label", explode("buckets").alias("bucket"))
        .groupBy("label", "bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
        .filter(col("count") >= _DEDUP_SETTINGS.halves)
        .drop("count")
    )


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> np.ndarray:
    """Select the terms most strongly associated with toxic documents by log-likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches, 4 * text.SLICE_BYTES):
            sentences = _Sentences(batch["text"])
            order = np.argsort(sentences.terms, kind="stable")
            terms = sentences.terms[order]
            doc_idx = sentences.document[sentences.sentence_of_term[order]]
            term_doc_starts = run_starts(terms, doc_idx)
            term_starts = run_starts(terms[term_doc_starts])
            is_toxic = batch["label"].to_numpy()[doc_idx[term_doc_starts]]
            yield pa.record_batch(
                {
                    "term": terms[term_doc_starts[term_starts]],
                    "occurrences": np.diff(
                        term_doc_starts[term_starts], append=len(terms)
                    ),
                    "documents": np.diff(term_starts, append=len(term_doc_starts)),
                    "toxic": np.add.reduceat(is_toxic, term_starts, dtype=np.int64),
                }
            )

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / col("documents") / expected_rate)
        ).otherwise(0.0)

    toxic_count = col("toxic")
    clean_count = col("documents") - col("toxic")
    candidates = (
        examples.mapInArrow(
            count_terms, "term long, occurrences long, documents long, toxic long"
        )
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "documents", "toxic"))
        )
        .filter(
            toxic_count * (1 - toxic_rate)
            > settings.min_odds_ratio * clean_count * toxic_rate
        )
        .withColumn(
            "evidence",
            log_likelihood_ratio(toxic_count, toxic_rate)
            + log_likelihood_ratio(clean_count, 1 - toxic_rate),
        )
        .filter(col("evidence") >= settings.min_evidence)
        .filter(col("occurrences") <= settings.max_occurrences)
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    within_limit = (
        np.cumsum(candidates["occurrences"].to_numpy()) <= settings.max_occurrences
    )
    return np.sort(candidates["term"].to_numpy()[within_limit])


def _build_sentence_bags(examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return the sentence count and per-sentence vocabulary matches of each distinct labelled text."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_idx, term_idx = sentences.find(vocabulary)
            order = np.argsort(sentence_idx, kind="stable")
            sentence_idx = sentence_idx[order]
            term_idx = term_idx[order]
            sentence_offsets = sizes_to_offsets(
                np.bincount(sentences.document, minlength=len(batch))
            )
            term_offsets = np.searchsorted(sentence_idx, sentence_offsets).astype(
                np.int32
            )
            local_sentence_idx = (
                sentence_idx - sentence_offsets[sentences.document[sentence_idx]]
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "label": batch["label"],
                    "sentences": np.diff(sentence_offsets),
                    "places": pa.ListArray.from_arrays(
                        term_offsets, local_sentence_idx
                    ),
                    "terms": pa.ListArray.from_arrays(term_offsets, term_idx),
                }
            )

    schema = (
        "digest long, label int, sentences long, places array<long>, terms array<long>"
    )
    return (
        examples.withColumn("digest", xxhash64("text", "label"))
        .mapInArrow(extract_features, schema)
        .distinct()
    )


def _maximise_likelihood(
    bags: pa.Table, num_terms: int, settings: ToxicitySettings
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak with projected Adam on the regularised noisy-OR likelihood."""
    is_toxic = bags["label"].to_numpy() == 1
    term_idx = pc.list_flatten(bags["terms"]).to_numpy()
    term_bag_idx = offsets_to_segment_ids(
        sizes_to_offsets(pc.list_value_length(bags["terms"]).to_numpy())
    )
    sentence_starts = run_starts(
        term_bag_idx, pc.list_flatten(bags["places"]).to_numpy()
    )
    sentence_idx = offsets_to_segment_ids(np.append(sentence_starts, len(term_idx)))
    bag_idx = term_bag_idx[sentence_starts]
    # Sentences with no candidate terms all have the same score, so only their count is needed.
    unmatched_counts = bags["sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(is_toxic)
    )

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        sentence_scores = sigmoid(
            bias + np.bincount(sentence_idx, weights[term_idx], len(bag_idx))
        )
        base_score = sigmoid(bias)
        total_hazard = _hazard(sigmoid(leak)) + unmatched_counts * _hazard(
            CAUSAL_STRENGTH * base_score
        )
        total_hazard += np.bincount(
            bag_idx, _hazard(CAUSAL_STRENGTH * sentence_scores), len(is_toxic)
        )
        grad_hazard = np.where(
            is_toxic, np.exp(-total_hazard) / np.expm1(-total_hazard), 1.0
        )
        grad_logits = grad_hazard[bag_idx] * _hazard_gradient(sentence_scores)
        grad_weights = np.bincount(term_idx, grad_logits[sentence_idx], num_terms)
        grad_bias = (
            grad_logits.sum()
            + grad_hazard @ unmatched_counts * _hazard_gradient(base_score)
        )
        grad_leak = grad_hazard.sum() * sigmoid(leak)
        return np.append(
            grad_weights + settings.sparsity + settings.shrinkage * weights,
            [grad_bias, grad_leak],
        )

    parameters = np.append(np.zeros(num_terms), [-6.0, -4.0])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, learning_rate in enumerate(
        np.linspace(0.3, 0.01, settings.steps), start=1
    ):
        gradient = compute_gradient(parameters[:-2], *parameters[-2:])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**step
        parameters -= (
            learning_rate
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-3)
        )
        parameters = np.append(
            parameters[:-2].clip(min=0), parameters[-2:].clip(-20, 20)
        )
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])


def _hazard(probability):
    """Return -log(1 - probability), which is additive across the causes of a noisy-OR."""
    return -np.log1p(-probability)


def _hazard_gradient(sentence_score):
    """Return the derivative of a sentence's hazard with respect to its logit."""
    return (
        CAUSAL_STRENGTH
        * sentence_score
        * (1 - sentence_score)
        / (1 - CAUSAL_STRENGTH * sentence_score)
    )
