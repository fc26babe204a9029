"""Versioned model persistence.

Each model is stored as a folder of artifacts:

    saved_scaler.parquet    one row per channel
    saved_forest.parquet    one row per tree
    features.json           flat sensors, window sizes and feature order; defaults apply if absent

Saving writes a new version under the model directory and commits it last. Readers therefore see
either the old model or the new one, never a scaler and a forest from different versions.
Standalone scalers are versioned separately under `scaler/` and never replace a model.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.forest import Forest
from fleetlife.models.rul_model import RulModel
from fleetlife.operators.features import FeatureSet
from fleetlife.operators.scaling import Scaler
from fleetlife.session import map_concurrently, run_concurrently
from fleetlife.sources import folders
from fleetlife.sources.scratch import create_literal_table
from fleetlife.sources.tables import read_table

logger = logging.getLogger(__name__)

SCALER_ARTIFACT = "saved_scaler.parquet"
FOREST_ARTIFACT = "saved_forest.parquet"
FEATURES_ARTIFACT = "features.json"

_STANDALONE_SCALER_DIR = "scaler"
_FEATURE_SET_SCHEMA = (
    "flat_sensors array<string>, roll_window int, slope_window int, names array<string>"
)


def save_artifacts(
    spark: SparkSession, model_dir: str, artifacts: dict[str, DataFrame]
) -> str:
    """Write `artifacts` as a new version and return its folder. Each name's extension sets the format."""
    versions = folders.VersionedFolder(spark, model_dir)
    with versions.add() as version:
        folder = versions.path(version)
        map_concurrently(
            spark,
            lambda name: artifacts[name].write.save(
                f"{folder}/{name}", name.rpartition(".")[2]
            ),
            artifacts,
        )
    logger.info("Saved %s in %s", ", ".join(artifacts), folder)
    return folder


def save_scaler(
    spark: SparkSession,
    scaler: Scaler,
    model_dir: str,
    feature_set: FeatureSet | None = None,
) -> str:
    """Save a standalone scaler (without a forest), optionally with its feature set."""
    artifacts = {SCALER_ARTIFACT: scaler.to_table(spark).coalesce(1)}
    if feature_set:
        artifacts[FEATURES_ARTIFACT] = _feature_set_to_df(spark, feature_set)
    return save_artifacts(spark, f"{model_dir}/{_STANDALONE_SCALER_DIR}", artifacts)


def save_model(
    spark: SparkSession, model: RulModel, model_dir: str, **extra_tables: DataFrame
) -> str:
    """Save `model` as the current version, along with `extra_tables` such as its metrics."""
    if not model.forest.size and current_version(spark, model_dir):
        raise ValueError(
            "The new model has no trees, for lack of complete cycles; the old one stays."
        )
    artifacts = {
        SCALER_ARTIFACT: model.scaler.to_table(spark).coalesce(1),
        FOREST_ARTIFACT: model.forest.to_table(),
        FEATURES_ARTIFACT: _feature_set_to_df(spark, model.feature_set),
        **{f"{name}.parquet": table for name, table in extra_tables.items()},
    }
    return save_artifacts(spark, model_dir, artifacts)


def current_version(spark: SparkSession, model_dir: str) -> int | None:
    """Return the latest committed version number, or None if there is none."""
    return folders.VersionedFolder(spark, model_dir).latest()


def model_folder(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> str:
    """Return the folder for `version` (default: current), or `model_dir` itself if it is unversioned."""
    version = version or current_version(spark, model_dir)
    return (
        folders.VersionedFolder(spark, model_dir).path(version)
        if version
        else model_dir
    )


def has_standalone_scaler(spark: SparkSession, model_dir: str) -> bool:
    """Return whether `save_scaler` has committed a version in `model_dir`."""
    return current_version(spark, f"{model_dir}/{_STANDALONE_SCALER_DIR}") is not None


def load_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load only the scaler of the current model."""
    return Scaler.from_table(
        read_table(spark, model_folder(spark, model_dir), "saved_scaler")
    )


def load_standalone_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load the latest scaler written by `save_scaler`."""
    return load_scaler(spark, f"{model_dir}/{_STANDALONE_SCALER_DIR}")


def load_feature_set(spark: SparkSession, model_dir: str) -> FeatureSet:
    """Load only the current feature set, falling back to the defaults if none was saved."""
    path = f"{model_folder(spark, model_dir)}/{FEATURES_ARTIFACT}"
    if not folders.exists(spark, path):
        return FeatureSet()
    saved = spark.read.schema(_FEATURE_SET_SCHEMA).json(path, mode="FAILFAST").first()
    full_set = FeatureSet(
        tuple(saved.flat_sensors), saved.roll_window, saved.slope_window
    )
    return (
        full_set
        if saved.names == full_set.names
        else replace(full_set, selected=tuple(saved.names))
    )


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> RulModel:
    """Load a model, raising an error if its artifacts are incompatible."""
    folder = model_folder(spark, model_dir, version)
    scaler, feature_set, forest = run_concurrently(
        spark,
        lambda: load_scaler(spark, folder),
        lambda: load_feature_set(spark, folder),
        lambda: Forest.from_table(read_table(spark, folder, "saved_forest")),
    )
    return RulModel(scaler, feature_set, forest)


def load_model_table(
    spark: SparkSession, model_dir: str, name: str
) -> DataFrame | None:
    """Load the table `name` saved with the current model, or return None if it does not exist."""
    path = f"{model_folder(spark, model_dir)}/{name}.parquet"
    return spark.read.parquet(path) if folders.exists(spark, path) else None


def _feature_set_to_df(spark: SparkSession, feature_set: FeatureSet) -> DataFrame:
    row = (
        feature_set.flat_sensors,
        feature_set.roll_window,
        feature_set.slope_window,
        feature_set.names,
    )
    return create_literal_table(spark, [row], _FEATURE_SET_SCHEMA)
