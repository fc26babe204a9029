"""Document quality classifier based on an additive model over text statistics.

The corpus is scanned once to build a narrow feature table. Training and scoring both use that table,
so a model can be retrained on new labels without another pass over the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from fleetlife.functions.arrow import to_lists, to_matrix
from fleetlife.llm import text
from fleetlife.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from fleetlife.llm.labelled import with_sampled_labels
from fleetlife.llm.text_statistics import STATISTICS, text_statistics
from fleetlife.sources.scratch import create_literal_table, materialize

MAX_LABELS = 50_000


def compute_quality_features(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `statistics` for each input row, treating null text as empty."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            statistics = to_lists(text_statistics(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    schema = "doc_id long, statistics array<float>"
    return materialize(
        text.select_id_and_text(documents).mapInArrow(extract_features, schema)
    )


def fit_quality(
    features: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train the quality model on at most `max_labels` distinct rows.

    `labels` is (doc_id, label), where 1 means high quality. With no labels, every document scores 0.5.
    """
    examples = (
        with_sampled_labels(features, labels, max_labels)
        .distinct()
        .orderBy(xxhash64("doc_id", "statistics"))
        .limit(max_labels)
        .toArrow()
    )
    return fit_additive_model(
        to_matrix(examples["statistics"]), examples["label"].to_numpy(), settings
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of high quality, for each feature row."""

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(to_matrix(statistics)))

    return features.select("doc_id", score("statistics").alias("score"))


def explain_quality(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per model table cell, with its (above, up_to] bins and log-odds contribution."""
    cells = []
    for term in model.terms:
        feature_names = [STATISTICS[feature] for feature in term.features]
        bounds = [[-np.inf, *edges.tolist(), np.inf] for edges in term.edges]
        for cell_idx, effect in np.ndenumerate(term.table):
            intervals = [
                axis[i : i + 2] for axis, i in zip(bounds, cell_idx, strict=True)
            ]
            cells.append((feature_names, *zip(*intervals, strict=True), float(effect)))
    schema = "statistics array<string>, above array<double>, up_to array<double>, effect double"
    return create_literal_table(spark, cells, schema)
