"""Tests for linear models, clustering and the recurrent network, validated against NumPy or held-out engines."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from fleetlife.models import linear
from fleetlife.models.clusters import cluster_signatures
from fleetlife.models.recurrent_cell import Network
from fleetlife.models.sequence import SequenceModel
from fleetlife.queries import features_sql
from fleetlife.schema import CHANNELS, NON_FLAT_SENSORS
from fleetlife.sources.folders import VersionedFolder
from tests.comparison import run_sql

KEY = ["unit", "time"]
KEPT = list(NON_FLAT_SENSORS)


def query_to_pandas(query, data_dir):
    return run_sql(query, data_dir).to_pandas().sort_values(KEY, ignore_index=True)


def assert_beats_mean_baseline(predictions_df, data_dir):
    labelled = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(query_to_pandas(features_sql.ATTACH_TRUTH, data_dir))
    )
    assert np.isfinite(labelled.predicted_rul).all()
    baseline_mae = (
        (
            labelled.true_rul
            - query_to_pandas(features_sql.LABEL_RUL, data_dir).rul.mean()
        )
        .abs()
        .mean()
    )
    assert (
        labelled.true_rul - labelled.predicted_rul
    ).abs().mean() < 0.6 * baseline_mae


@pytest.mark.parametrize("degenerate", ["1D", "3 * s3 - s4"])
def test_singular_covariance_yields_null_anomaly_scores(failure_log, degenerate):
    log_df = failure_log.withColumn("s2", expr(degenerate))
    scores_df = linear.anomaly_scores(log_df, log_df).select("score", "is_anomaly")
    assert scores_df.distinct().collect() == [(None, False)]


def test_identical_signatures_form_one_cluster(spark):
    signatures_df = spark.range(5).selectExpr(
        "id AS unit", "9L AS time", "array_repeat(2D, 21) AS features"
    )
    assignments_df, _ = cluster_signatures(signatures_df)
    assert assignments_df.select("cluster", "distance").collect() == [(1, 0)] * 5


def test_network_gradient_matches_finite_differences():
    network = Network(3, 4)
    rng = np.random.default_rng(0)
    weights = network.initial_weights(0) * 5
    sequences = rng.normal(size=(6, 5, 3))
    targets = rng.normal(size=5)
    mask = (np.arange(6)[:, None] >= np.arange(5)).astype(float)

    def compute_loss(perturbed_weights):
        return (
            (network.predict(perturbed_weights, sequences, mask) - targets) ** 2
        ).mean() / 2

    perturbations = np.eye(len(weights)) * 1e-6
    expected = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        network.gradient(weights, sequences, mask, targets), expected, atol=1e-8
    )


def test_sequence_model_uses_last_30_cycles(deployed_model, service_log, awkward_fleet):
    network = Network(len(CHANNELS), 5)
    weights = network.initial_weights(1)
    model = SequenceModel(
        deployed_model.scaler, 30, 5, rul_mean=100.0, rul_scale=1.0, weights=weights
    )

    expected = []
    for _, history in query_to_pandas(features_sql.STANDARDIZE, awkward_fleet).groupby(
        "unit"
    ):
        inputs = history[list(CHANNELS)].fillna(0).clip(-6, 6).to_numpy()
        for end in range(1, len(inputs) + 1):
            sequence = inputs[max(0, end - 30) : end, None]
            expected.append(
                100 + network.predict(weights, sequence, np.ones((len(sequence), 1)))[0]
            )
    actual = model.predict(service_log).orderBy(KEY).toPandas()
    np.testing.assert_allclose(actual.predicted_rul, expected, rtol=0, atol=1e-11)
