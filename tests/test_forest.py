"""Tests for training and inspecting tree ensembles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from fleetlife.functions.arrow import to_matrix
from fleetlife.models.boosting import BoostingSettings, fit_boosted_trees
from fleetlife.models.diagnostics import permutation_importance
from fleetlife.models.forest import Forest
from fleetlife.models.importances import feature_importances
from fleetlife.models.tree_walk import Nodes
from fleetlife.operators.labels import with_true_rul
from fleetlife.schema import CHANNELS, TREES_SCHEMA
from fleetlife.sources.scratch import create_literal_table, materialize
from tests.comparison import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label is 100 times the first feature; the second is noise, the third constant."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "if(id < 5000, 'large', 'small') AS source",
            "id div 100 AS unit",
            "id % 100 AS time",
            "array(id % 100 / 100, sin(id), 1D) AS features",
            "id % 100 AS rul",
        )
    )


def compute_mae(forest, df):
    return df.agg(avg(F.abs(forest.predict() - col("rul")))).first()[0]


def collect_root_weights(forest):
    return [
        weight for (weight,) in forest.to_table().selectExpr("node_weight[0]").collect()
    ]


def test_feature_equal_to_threshold_takes_left_branch(spark):
    stump = (
        0,
        [0, -1, -1],
        [0.1, 0, 0],
        [1, -1, -1],
        [2, -1, -1],
        [0, 10, 20],
        [2, 1, 1],
        [25, 0, 0],
    )
    leaf = (1, [-1], [0], [-1], [-1], [4], [2], [0])
    trees_df = create_literal_table(spark, [stump, leaf], TREES_SCHEMA)
    input_df = create_literal_table(
        spark, [([0.1],), ([float(np.nextafter(0.1, 1))],)], "features array<double>"
    )
    assert input_df.select(Forest.from_table(trees_df).predict()).collect() == [
        (7,),
        (12,),
    ]
    importances_df = feature_importances(trees_df, ["used", "unused"])
    assert dict(importances_df.select("feature", "importance").collect()) == {
        "used": 1,
        "unused": 0,
    }


def test_rejects_cyclic_tree(spark):
    cyclic_tree = (0, [0, -1], [0, 0], [0, -1], [1, -1], [0, 0], [1, 1], [0, 0])
    with pytest.raises(ValueError, match="reached twice"):
        Forest.from_table(
            create_literal_table(spark, [cyclic_tree], TREES_SCHEMA)
        ).predict()


def test_rejects_forest_too_large_to_broadcast(deployed_model, monkeypatch):
    monkeypatch.setattr("fleetlife.models.forest.MAX_NODES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        Forest.from_table(deployed_model.forest.to_table())


def test_boosted_trees_are_additive_when_scored_as_forest(rows):
    stump = fit_boosted_trees(rows, BoostingSettings(trees=1, max_depth=1))
    ensemble = fit_boosted_trees(rows, BoostingSettings(trees=6, max_depth=3))
    assert compute_mae(stump, rows) == pytest.approx(12.5, abs=0.3)
    assert compute_mae(ensemble, rows) < 3


def test_permutation_importance_matches_brute_force(
    deployed_model, service_log, service_truth
):
    vectors_df = deployed_model.vectors(service_log)
    labelled = with_true_rul(vectors_df, service_log, service_truth).dropna().toArrow()
    features = to_matrix(labelled["features"])
    labels = labelled["true_rul"].to_numpy()
    nodes = Nodes.of(deployed_model.forest.to_table().toArrow())
    channel_positions = np.array(deployed_model.feature_set.channel_positions)
    baseline_errors = np.abs(nodes.predict(features) - labels)
    resampled = features[
        np.random.default_rng(0).integers(len(labels), size=(20, len(labels)))
    ]

    importances = permutation_importance(
        deployed_model, service_log, service_truth
    ).toArrow()
    assert importances.num_rows == len(CHANNELS)
    for row in importances.to_pylist():
        perturbed = np.where(
            channel_positions == CHANNELS.index(row["channel"]), resampled, features
        )
        error_increases = np.array(
            [
                np.abs(nodes.predict(matrix) - labels) - baseline_errors
                for matrix in perturbed
            ]
        )
        assert (row["n"], row["base_mae"]) == (
            len(labels),
            pytest.approx(baseline_errors.mean()),
        )
        assert (
            abs(row["mae_increase"] - error_increases.mean())
            <= 4 * error_increases.std() / len(labels) ** 0.5
        )
    rerun_df = permutation_importance(
        deployed_model, service_log.repartition(3), service_truth
    )
    assert_same_rows(rerun_df, importances, tolerance=0)
