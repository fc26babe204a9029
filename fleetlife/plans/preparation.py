"""Prepare training data from run-to-failure telemetry."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlife.models.forest import Forest
from fleetlife.models.rul_model import RulModel
from fleetlife.models.store import save_scaler
from fleetlife.operators.cycles import get_current_cycles
from fleetlife.operators.features import (
    FeatureSet,
    WindowSizes,
    build_feature_table,
    build_feature_vectors,
    with_windows,
)
from fleetlife.operators.labels import with_rul
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import CHANNELS, cycle_key
from fleetlife.session import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Run-to-failure telemetry with its lookback windows, fitted scaler and feature set."""

    log: DataFrame
    windows: DataFrame
    scaler: Scaler
    feature_set: FeatureSet

    @classmethod
    def of(
        cls, telemetry: DataFrame, window_sizes: WindowSizes = WindowSizes()
    ) -> "TrainingSet":
        """Fit the scaler and build a training set, excluding flat sensors' reading and trend features."""
        lookback = FeatureSet((), *window_sizes).lookback
        windows, scaler = run_concurrently(
            telemetry.sparkSession,
            lambda: with_windows(telemetry, lookback),
            lambda: Scaler.fit(telemetry),
        )
        logger.info("Flat sensors: %s", ", ".join(scaler.flat_sensors) or "none")
        return cls(
            telemetry, windows, scaler, FeatureSet(scaler.flat_sensors, *window_sizes)
        )

    def vectors(self) -> DataFrame:
        """Return the cycle key, `rul` label and `features` array for each complete cycle."""
        vectors = build_feature_vectors(
            self.windows, self.feature_set.features.values(), self.scaler
        )
        return label_vectors(vectors, self.log)

    def table(self) -> DataFrame:
        """Return the same rows as `vectors`, with one named column per feature."""
        labelled = with_rul(self.windows, self.log)
        return build_feature_table(
            labelled, self.feature_set.features, self.scaler, keep=["rul"]
        )

    def model(self, forest: Forest) -> RulModel:
        """Bundle a forest trained on `vectors` with this training set's scaler and feature set."""
        return RulModel(self.scaler, self.feature_set, forest)


def label_vectors(vectors: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the cycle key, `rul` label and `features` for vectors built from run-to-failure `telemetry`."""
    return with_rul(vectors, telemetry).select(*cycle_key(telemetry), "rul", "features")


def label_and_scale(telemetry: DataFrame, model_dir: str) -> DataFrame:
    """Return each cycle with its `rul` label and z-scores, and save the fitted scaler to `model_dir`."""
    scaler = Scaler.fit(telemetry)
    save_scaler(telemetry.sparkSession, scaler, model_dir)
    return with_rul(scaler.transform(get_current_cycles(telemetry)), telemetry).select(
        *cycle_key(telemetry), "rul", *CHANNELS
    )


def build_design_matrix(telemetry: DataFrame, model_dir: str) -> DataFrame:
    """Build training vectors for downstream use, and save the feature names and scaler to `model_dir`."""
    training_set = TrainingSet.of(telemetry)
    save_scaler(
        telemetry.sparkSession, training_set.scaler, model_dir, training_set.feature_set
    )
    return training_set.vectors()
