"""Remaining useful life (RUL) model that bundles a scaler, a feature set and a forest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from fleetlife.models.forest import Forest
from fleetlife.models.importances import feature_importances
from fleetlife.operators.features import (
    FeatureSet,
    build_feature_table,
    build_feature_vectors,
    build_vector_sql,
    with_windows,
)
from fleetlife.operators.groups import deduplicate_by_version
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import cycle_key, engine_key


@dataclass(frozen=True)
class RulModel:
    """Inference pipeline from raw readings to predicted RUL. Nothing is fitted on the input logs."""

    scaler: Scaler
    feature_set: FeatureSet
    forest: Forest

    def __post_init__(self) -> None:
        num_required = self.forest.features_needed
        num_available = len(self.feature_set.names)
        if num_required > num_available:
            raise ValueError(
                f"The forest tests {num_required} features, but there are only {num_available}."
            )

    def predict(self, log: DataFrame, output_features: Sequence[str] = ()) -> DataFrame:
        """Return the key, `output_features` and `predicted_rul` of every complete cycle.

        Requested features that are not in the model's feature set are null.
        """
        feature_indices = {name: i for i, name in enumerate(self.feature_set.names)}
        feature_cols = [
            get("features", lit(feature_indices.get(name)).cast("int")).alias(name)
            for name in output_features
        ]
        return self._score(self.vectors(log), *feature_cols)

    def predict_latest(self, log: DataFrame) -> DataFrame:
        """Predict RUL for each engine's last complete cycle, without scoring earlier cycles."""
        return self._score(self.latest_vectors(log))

    def prediction(self) -> Column:
        """Return the prediction column for complete rows of `with_windows`, so models can share one input."""
        return self.forest.predict(
            build_vector_sql(self.feature_set.features.values(), self.scaler)
        )

    def vectors(self, log: DataFrame) -> DataFrame:
        """Return the feature vector of every complete cycle."""
        windowed_df = with_windows(log, self.feature_set.lookback)
        return build_feature_vectors(
            windowed_df, self.feature_set.features.values(), self.scaler
        )

    def latest_vectors(self, log: DataFrame) -> DataFrame:
        """Return the feature vector of each engine's last complete cycle."""
        return deduplicate_by_version(self.vectors(log), engine_key(log), "time")

    def table(self, log: DataFrame) -> DataFrame:
        """Return the features of every complete cycle, with one column per feature."""
        windowed_df = with_windows(log, self.feature_set.lookback)
        return build_feature_table(windowed_df, self.feature_set.features, self.scaler)

    def importances(self) -> DataFrame:
        """Return each feature's name, importance and rank."""
        return feature_importances(self.forest.to_table(), self.feature_set.names)

    def _score(self, vectors_df: DataFrame, *extra_cols: Column) -> DataFrame:
        return vectors_df.select(
            *cycle_key(vectors_df),
            *extra_cols,
            self.forest.predict().alias("predicted_rul"),
        )
