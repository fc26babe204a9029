"""Tests for persisting tables, reports and models, with a focus on recovery from interrupted writes."""

from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest

from fleetlife.models import store
from fleetlife.operators.features import FeatureSet
from fleetlife.queries import features
from fleetlife.session import map_concurrently
from fleetlife.sources import folders, scratch
from fleetlife.sources.report_folder import ReportFolder
from tests.comparison import assert_same_rows, get_file_mtimes

SCHEMA = "id bigint, revision bigint, text string"


@pytest.fixture
def failing_rows(spark):
    return spark.range(1).selectExpr(
        "id", "9 AS revision", "string(raise_error('stop')) AS text"
    )


def test_report_skips_committed_tables_and_rewrites_incomplete_ones(spark, tmp_path):
    report = ReportFolder(spark, str(tmp_path))
    report.write_missing(
        {"done": lambda: spark.range(1), "begun": lambda: spark.range(5)}
    )
    (tmp_path / "begun" / "_SUCCESS").unlink()
    original_mtimes = get_file_mtimes(tmp_path / "done")

    outputs = {
        "done": pytest.fail,
        "begun": lambda: spark.range(2),
        "new": lambda: spark.range(3),
    }
    report.write_missing(outputs)
    assert get_file_mtimes(tmp_path / "done") == original_mtimes
    assert [report.read(name).count() for name in outputs] == [1, 2, 3]


def test_reloaded_model_produces_identical_predictions(
    spark, deployed_model, service_log, tmp_path
):
    store.save_model(spark, deployed_model, str(tmp_path))
    reloaded = store.load_model(spark.newSession(), str(tmp_path))
    assert (reloaded.scaler, reloaded.feature_set) == (
        deployed_model.scaler,
        deployed_model.feature_set,
    )
    assert_same_rows(
        reloaded.predict(service_log), deployed_model.predict(service_log), tolerance=0
    )


def test_failed_save_keeps_previous_model_current(
    spark, deployed_model, tmp_path, failing_rows
):
    new_model = replace(deployed_model, feature_set=FeatureSet(roll_window=7))
    store.save_model(spark, deployed_model, str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        store.save_model(spark, new_model, str(tmp_path), metrics=failing_rows)
    assert (
        store.load_model(spark, str(tmp_path)).feature_set == deployed_model.feature_set
    )
    store.save_model(spark, new_model, str(tmp_path))
    assert store.load_model(spark, str(tmp_path)).feature_set == new_model.feature_set


def test_standalone_scaler_does_not_overwrite_model(
    spark, deployed_model, awkward_fleet, tmp_path
):
    store.save_model(spark, deployed_model, str(tmp_path))
    features.fit_scaler(spark, awkward_fleet, str(tmp_path))
    assert store.load_model(spark, str(tmp_path)).scaler == deployed_model.scaler
    assert store.load_standalone_scaler(spark, str(tmp_path)) != deployed_model.scaler


def test_model_rejects_mismatched_forest_and_feature_set(deployed_model):
    with pytest.raises(ValueError, match="tests 90 features"):
        replace(deployed_model, feature_set=FeatureSet(selected=("s2", "s3")))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    path_before = scratch.new_folder(spark, "before")
    with scratch.scope():
        scoped_paths = map_concurrently(
            spark, partial(scratch.new_folder, spark), ["one", "two"]
        )
    path_after = scratch.new_folder(spark, "after")
    assert [
        folders.exists(spark, path) for path in (path_before, *scoped_paths, path_after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
