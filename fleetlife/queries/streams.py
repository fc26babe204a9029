"""Streaming queries that process all available data in a table and then stop.

When rerun with the same `output_dir`, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.store import load_scaler
from fleetlife.sources.scratch import new_folder
from fleetlife.sources.tables import read_table, stream_table
from fleetlife.streaming.ingest import TextIngest
from fleetlife.streaming.learning import LiveScaler, LiveScoring
from fleetlife.streaming.monitors import (
    DailyDrift,
    LowRulAlerts,
    UnitStatus,
    WeeklyErrors,
)


def stream_ingest_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest telemetry text into a typed table, keeping the latest row per file and cycle."""
    job = TextIngest(spark, output_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "telemetry_lines"))


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the deployed model's predictions for in-service units."""
    job = LiveScoring(
        spark, output_dir or new_folder(spark, "stream"), model_dir=data_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "service_cycles")).drop(
        "model_version"
    )


def stream_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the scaler statistics from failure cycles."""
    job = LiveScaler(spark, output_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "failure_cycles")).drop(
        "position", "is_flat"
    )


def stream_unit_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one status row per in-service unit."""
    job = UnitStatus(spark, output_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "service_cycles"))


def stream_daily_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily drift of service readings relative to the deployed scaler."""
    job = DailyDrift(
        spark, output_dir or new_folder(spark, "stream"), load_scaler(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "service_cycles"))


def stream_low_rul_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert per model and unit when the predicted RUL first falls to 30 cycles or fewer."""
    job = LowRulAlerts(spark, output_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "forecast_log"))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's weekly error on engines that are known to have failed."""
    failures_df = read_table(spark, data_dir, "failure_cycles")
    job = WeeklyErrors(spark, output_dir or new_folder(spark, "stream"), failures_df)
    return job.catch_up(stream_table(spark, data_dir, "forecast_log"))
