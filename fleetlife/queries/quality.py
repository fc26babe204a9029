"""Data quality and profiling queries for telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.models.store import load_scaler
from fleetlife.operators import audits, profiling, sensor_faults
from fleetlife.operators.survival import estimate_survival_curve
from fleetlife.sources.data_files import TEST
from fleetlife.sources.tables import read_table
from fleetlife.sources.telemetry_text import parse_lines
from fleetlife.sources.truth_text import parse_truth_texts


def audit_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, rejected, padded and superseded lines in each telemetry file."""
    return audits.audit_telemetry_files(
        parse_lines(read_table(spark, data_dir, "telemetry_lines"))
    )


def audit_truth_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for ground-truth files that are missing, misnamed, too short or too long for their test files."""
    test_lines_df = read_table(spark, data_dir, "telemetry_lines").filter(
        col("kind") == TEST
    )
    truth_texts_df = read_table(spark, data_dir, "rul_texts")
    return audits.audit_truth_files(
        parse_lines(test_lines_df), parse_truth_texts(truth_texts_df), truth_texts_df
    )


def audit_unit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, corrections, gaps and late-arriving cycles for each in-service unit."""
    return audits.audit_unit_histories(read_table(spark, data_dir, "service_cycles"))


def audit_failure_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failure logs are closed and how far late-arriving cycles shifted their labels."""
    log_df = read_table(spark, data_dir, "failure_cycles")
    return audits.audit_failure_logs(
        log_df, read_table(spark, data_dir, "failure_events")
    )


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, null counts and summary statistics per channel for failed and in-service engines."""
    return profiling.compute_dataset_statistics(
        {
            name: read_table(spark, data_dir, f"{name}_cycles")
            for name in ("failure", "service")
        }
    )


def sensor_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled time series of two sensors on three failed units for exploratory analysis."""
    return profiling.sensor_traces(read_table(spark, data_dir, "failure_cycles"))


def wear_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings by RUL across all failed engines."""
    return profiling.compute_wear_curves(read_table(spark, data_dir, "failure_cycles"))


def sensor_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor on the consistency of its wear trend and end-of-life value across engines."""
    return profiling.score_sensor_suitability(
        read_table(spark, data_dir, "failure_cycles")
    )


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's distribution drift between the training and service data."""
    return profiling.compute_sensor_drift(
        read_table(spark, data_dir, "failure_cycles"),
        read_table(spark, data_dir, "service_cycles"),
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of cycles in which a unit's non-flat sensor is stuck at a constant value."""
    return sensor_faults.find_stuck_runs(read_table(spark, data_dir, "service_cycles"))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that deviate sharply from their unit's trailing mean."""
    return sensor_faults.detect_spikes(
        read_table(spark, data_dir, "service_cycles"), load_scaler(spark, data_dir)
    )


def lifetime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve, a remaining-life baseline that uses no sensor data."""
    return estimate_survival_curve(
        read_table(spark, data_dir, "failure_cycles"),
        read_table(spark, data_dir, "service_cycles"),
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each channel over service cycles."""
    return profiling.approx_sensor_quantiles(
        read_table(spark, data_dir, "service_cycles")
    )


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting units and cycles, per month and overall."""
    return profiling.approx_active_units(read_table(spark, data_dir, "service_cycles"))
