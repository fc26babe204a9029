"""Feature engineering queries: labelling, scaling, feature computation and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetlife.models.store import (
    load_standalone_scaler,
    load_model,
    load_scaler,
    save_scaler,
)
from fleetlife.operators import features, profiling
from fleetlife.operators.cycles import get_current_cycles, get_distinct_cycle_keys
from fleetlife.operators.labels import with_rul, with_true_rul
from fleetlife.operators.scaling import Scaler, fit_statistics
from fleetlife.operators.splits import with_test_flag
from fleetlife.plans.preparation import TrainingSet, build_design_matrix
from fleetlife.schema import CHANNELS, NON_FLAT_SENSORS, SENSORS
from fleetlife.sources.scratch import materialize, new_folder
from fleetlife.sources.tables import read_table


def label_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cycle of a failed engine with the engine's lifetime and RUL."""
    log_df = _read_failure_cycles(spark, data_dir)
    return with_rul(get_distinct_cycle_keys(log_df), log_df).withColumnRenamed(
        "last_time", "lifetime"
    )


def attach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service cycle with its ground-truth RUL, where available."""
    log_df = _read_service_cycles(spark, data_dir)
    return with_true_rul(
        get_distinct_cycle_keys(log_df),
        log_df,
        read_table(spark, data_dir, "service_truth"),
    )


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on failed engines, save it, and return the reloaded per-channel statistics."""
    model_dir = output_dir or new_folder(spark, "scaler")
    save_scaler(spark, Scaler.fit(_read_failure_cycles(spark, data_dir)), model_dir)
    return load_standalone_scaler(spark, model_dir).to_table(spark).drop("is_flat")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert service cycle readings to z-scores using the deployed scaler."""
    scaled_df = load_scaler(spark, data_dir).transform(
        get_current_cycles(_read_service_cycles(spark, data_dir))
    )
    return scaled_df.select("unit", "time", *CHANNELS)


def flat_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's raw and scaled standard deviation, and whether training would drop it."""
    return (
        fit_statistics(_read_failure_cycles(spark, data_dir))
        .filter(col("channel").isin(*SENSORS))
        .selectExpr("channel AS sensor", "n", "raw_std", "scaled_std", "is_flat")
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing mean and standard deviation of each unscaled sensor over service cycles."""
    return features.compute_sensor_statistics(
        _read_service_cycles(spark, data_dir), features.build_rolling_features(SENSORS)
    )


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta and slope of each unscaled, non-flat sensor over service cycles."""
    return features.compute_sensor_statistics(
        _read_service_cycles(spark, data_dir),
        features.build_trend_features(NON_FLAT_SENSORS),
    )


def rolling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score, rolling mean and rolling standard deviation per sensor and failure cycle."""
    log_df = _read_failure_cycles(spark, data_dir)
    return profiling.unpivot_rolling_columns(
        profiling.compute_rolling_columns(log_df, Scaler.fit(log_df))
    )


def incomplete_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service cycles that cannot be scored, with the reason for each."""
    return features.find_incomplete_cycles(_read_service_cycles(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: every complete failure cycle with `rul` and one column per feature."""
    return TrainingSet.of(_read_failure_cycles(spark, data_dir)).table()


def prepare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table: every complete service cycle with the deployed model's features."""
    return load_model(spark, data_dir).table(_read_service_cycles(spark, data_dir))


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table with a single feature vector column, and save the feature names."""
    log_df = _read_failure_cycles(spark, data_dir)
    return build_design_matrix(log_df, output_dir or new_folder(spark, "features"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete failure cycles to a random 80/20 train/test split."""
    complete_df = materialize(
        features.get_complete_cycle_keys(_read_failure_cycles(spark, data_dir))
    )
    return with_test_flag(complete_df, ["unit", "time"]).selectExpr(
        "unit", "time", "is_test", "train_size AS train_rows", "test_size AS test_rows"
    )


def split_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign failed units with at least one complete cycle to a random 80/20 train/test split."""
    complete_df = features.get_complete_cycle_keys(
        _read_failure_cycles(spark, data_dir)
    )
    units_df = materialize(
        complete_df.groupBy("unit").agg(count("*").alias("feature_rows"))
    )
    return with_test_flag(units_df, ["unit"]).selectExpr(
        "unit", "feature_rows", "is_test", "test_size AS test_units"
    )


def _read_failure_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "failure_cycles")


def _read_service_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_cycles")
