"""Batch and streaming readers for the fleet's Parquet tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife import schema

SCHEMAS = {
    "failure_cycles": schema.DELIVERIES_SCHEMA,
    "failure_events": schema.FAILURE_EVENTS_SCHEMA,
    "service_cycles": schema.DELIVERIES_SCHEMA,
    "service_truth": schema.TRUTH_SCHEMA,
    "forecast_log": schema.FORECASTS_SCHEMA,
    "telemetry_lines": schema.TEXT_LINES_SCHEMA,
    "rul_texts": schema.TRUTH_TEXTS_SCHEMA,
    "saved_scaler": schema.SCALER_SCHEMA,
    "saved_forest": schema.TREES_SCHEMA,
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet`: existing files first, then new files as they arrive."""
    # The file source accepts a single file only when it is matched by a glob, hence the braces.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
