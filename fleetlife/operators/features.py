"""Rolling and trend feature definitions, shared by training and scoring.

Windows are built on raw readings and scaling is applied within each feature expression, so a single
pass over the histories supports any number of scalers and models.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fleetlife.functions import trailing
from fleetlife.functions.numeric import all_finite, double_literal, finite_or_null
from fleetlife.operators.cycles import has_cycle_key
from fleetlife.operators.history import LANE, with_lagged_rows
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import (
    CHANNELS,
    FLAT_SENSORS,
    SENSORS,
    SETTINGS,
    cycle_key,
    engine_key,
)

ROLL_WINDOW = 5
SLOPE_WINDOW = 3
LOOKBACK = max(ROLL_WINDOW - 1, SLOPE_WINDOW)


class WindowSizes(NamedTuple):
    """Window sizes, in rows, for rolling statistics and slopes."""

    roll_window: int = ROLL_WINDOW
    slope_window: int = SLOPE_WINDOW


class Feature(NamedTuple):
    """A single-channel feature: the current reading if `is_level`, plus the SQL expression `change`.

    Scaling converts the reading to a z-score, whereas `change` is only divided by the scale.
    `lookback` is the number of preceding rows that `change` depends on.
    """

    channel: str
    is_level: bool
    change: str | None = None
    lookback: int = 0

    def sql(self, scaler: Scaler | None) -> str:
        """Return the feature's SQL expression, standardized if `scaler` is given and in raw units otherwise."""
        terms = [self.change] if self.change else []
        if self.is_level:
            terms.append(scaler.centred(self.channel) if scaler else self.channel)
        sum_sql = f"({' + '.join(terms)})"
        return (
            f"{sum_sql} / {double_literal(scaler[self.channel].scale)}"
            if scaler
            else sum_sql
        )


def build_level_features(channels: Sequence[str]) -> dict[str, Feature]:
    """Build a feature for each channel's current reading."""
    return {channel: Feature(channel, True) for channel in channels}


def build_rolling_features(
    sensors: Sequence[str], window: int = ROLL_WINDOW
) -> dict[str, Feature]:
    """Build each sensor's rolling mean and sample standard deviation over the last `window` rows."""
    features = {}
    for sensor in sensors:
        mean_offset = trailing.mean_offset(sensor, window)
        std = trailing.rolling_std(sensor, window)
        features[f"{sensor}_roll_mean"] = Feature(sensor, True, mean_offset, window - 1)
        features[f"{sensor}_roll_std"] = Feature(sensor, False, std, window - 1)
    return features


def build_trend_features(
    sensors: Sequence[str], window: int = SLOPE_WINDOW
) -> dict[str, Feature]:
    """Build the first difference of each sensor's reading and of its `window`-row rolling mean."""
    features = {}
    for sensor in sensors:
        features[f"{sensor}_delta"] = Feature(sensor, False, trailing.delta(sensor), 1)
        features[f"{sensor}_slope"] = Feature(
            sensor, False, trailing.slope(sensor, window), window
        )
    return features


@dataclass(frozen=True)
class FeatureSet:
    """The ordered input features of a model.

    The order is: settings, non-flat sensors, rolling statistics of all sensors, trends of non-flat
    sensors. `selected` restricts the set to the named features, in the order given.
    """

    flat_sensors: tuple[str, ...] = FLAT_SENSORS
    roll_window: int = ROLL_WINDOW
    slope_window: int = SLOPE_WINDOW
    selected: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.roll_window < 2 or self.slope_window < 1:
            raise ValueError("A rolling window needs two rows and a slope window one.")
        unknown = set(self.flat_sensors) - set(SENSORS)
        unknown |= set(self.selected or ()) - set(self._available())
        if unknown:
            raise ValueError(f"Unknown sensors or features: {sorted(unknown)}")

    @property
    def features(self) -> dict[str, Feature]:
        """The features by name, in model order."""
        available = self._available()
        return {name: available[name] for name in self.selected or available}

    @property
    def names(self) -> list[str]:
        """Feature names in model order."""
        return list(self.features)

    @property
    def channel_positions(self) -> list[int]:
        """Index in `CHANNELS` of each feature's source channel."""
        return [CHANNELS.index(feature.channel) for feature in self.features.values()]

    @property
    def lookback(self) -> int:
        """Number of preceding rows that a cycle's features depend on."""
        return max(self.roll_window - 1, self.slope_window)

    def _available(self) -> dict[str, Feature]:
        non_flat_sensors = [
            sensor for sensor in SENSORS if sensor not in self.flat_sensors
        ]
        return (
            build_level_features([*SETTINGS, *non_flat_sensors])
            | build_rolling_features(SENSORS, self.roll_window)
            | build_trend_features(non_flat_sensors, self.slope_window)
        )


ALL_FEATURES = FeatureSet(flat_sensors=()).features


def with_windows(
    log: DataFrame, lookback: int = LOOKBACK, carry: Sequence[str] = SENSORS
) -> DataFrame:
    """Return the current cycles with the `carry` columns of `lookback` preceding rows and `is_complete`.

    A cycle is complete if its settings are finite, all preceding rows exist, and every sensor (including
    flat ones) is finite throughout the window. Only complete cycles are used for training and scoring.
    """
    lag_columns = [f"{all_finite(SENSORS)} AS has_sensors", *carry]
    is_complete = (
        f"{all_finite(SETTINGS)} AND {trailing.all_true('has_sensors', lookback + 1)}"
    )
    windows = with_lagged_rows(
        log.filter(has_cycle_key()), engine_key(log), lag_columns, lookback
    )
    return windows.withColumn("is_complete", expr(is_complete))


def build_vector_sql(features: Iterable[Feature], scaler: Scaler | None) -> str:
    """Build the SQL array expression for the feature vector."""
    return f"array({', '.join(feature.sql(scaler) for feature in features)})"


def build_feature_vectors(
    windows: DataFrame, features: Iterable[Feature], scaler: Scaler | None
) -> DataFrame:
    """Return the key, lane and `features` array for each complete cycle from `with_windows`."""
    vector_sql = f"{build_vector_sql(features, scaler)} AS features"
    return windows.filter("is_complete").selectExpr(
        *cycle_key(windows), LANE, vector_sql
    )


def build_feature_table(
    windows: DataFrame,
    features: Mapping[str, Feature],
    scaler: Scaler,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the key, `keep` columns and one column per feature for each complete cycle from `with_windows`."""
    columns = [f"{feature.sql(scaler)} AS {name}" for name, feature in features.items()]
    return windows.filter("is_complete").selectExpr(
        *cycle_key(windows), *keep, *columns
    )


def compute_sensor_statistics(
    log: DataFrame, features: Mapping[str, Feature], scaler: Scaler | None = None
) -> DataFrame:
    """Compute features for all cycles, complete or not. A feature is null if its window lacks a reading."""
    channels = list(dict.fromkeys(feature.channel for feature in features.values()))
    columns = [
        f"{finite_or_null(feature.sql(scaler))} AS {name}"
        for name, feature in features.items()
    ]
    lookback = max(feature.lookback for feature in features.values())
    windows = with_lagged_rows(
        log.filter(has_cycle_key()), engine_key(log), channels, lookback
    )
    return windows.selectExpr(*cycle_key(log), *columns)


def select_features(
    vectors: DataFrame, available: Iterable[Feature], selected: Iterable[Feature]
) -> DataFrame:
    """Project the `features` array, whose entries are listed in `available`, onto the `selected` features."""
    positions = ", ".join(map(str, map(list(available).index, selected)))
    return vectors.withColumn(
        "features", expr(f"transform(array({positions}), i -> features[i])")
    )


def scale_features(
    raw_vectors: DataFrame, selected: Iterable[Feature], scaler: Scaler
) -> DataFrame:
    """Extract and scale the `selected` features from stored, unscaled vectors of `ALL_FEATURES`."""
    available = list(ALL_FEATURES.values())
    scaling_params = []
    for feature in selected:
        shift = double_literal(scaler[feature.channel].mean if feature.is_level else 0)
        scale = double_literal(scaler[feature.channel].scale)
        scaling_params.append(
            f"struct({available.index(feature)} AS i, {shift} AS shift, {scale} AS scale)"
        )
    scaled_sql = f"transform(array({', '.join(scaling_params)}), rule -> (features[rule.i] - rule.shift) / rule.scale)"
    return raw_vectors.withColumn("features", expr(scaled_sql))


def get_complete_cycle_keys(log: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Return the keys of all complete cycles."""
    return (
        _compute_completeness(log, lookback)
        .filter("reason IS NULL")
        .select(cycle_key(log))
    )


def find_incomplete_cycles(log: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Return the cycles that have no feature vector, with the first matching `reason` and `null_channels`."""
    return _compute_completeness(log, lookback).filter("reason IS NOT NULL")


def _compute_completeness(log: DataFrame, lookback: int) -> DataFrame:
    """Check each cycle's completeness, first reducing its readings to a flag and a count to shrink the shuffle."""
    missing_count = f"size(filter(array({', '.join(CHANNELS)}), reading -> NOT {all_finite(['reading'])}))"
    flagged = log.filter(has_cycle_key()).selectExpr(
        "*",
        f"{all_finite(SENSORS)} AS has_sensors",
        f"if({all_finite(SENSORS)} AND {all_finite(SETTINGS)}, 0, {missing_count}) AS null_channels",
    )
    reason = (
        when(expr(trailing.lag("has_sensors", lookback)).isNull(), "warm_up")
        .when(col("null_channels") > 0, "own_reading")
        .when(~expr(trailing.all_true("has_sensors", lookback + 1)), "earlier_reading")
    )
    windows = with_lagged_rows(flagged, engine_key(log), ["has_sensors"], lookback)
    return windows.select(*cycle_key(log), reason.alias("reason"), "null_channels")
