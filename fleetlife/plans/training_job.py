"""Training job: read run-to-failure text files, train and save a model, and write its report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fleetlife.models.forest_training import ForestSettings
from fleetlife.models.rul_model import RulModel
from fleetlife.models.store import save_model
from fleetlife.operators.cycles import get_distinct_cycle_keys
from fleetlife.operators.features import WindowSizes
from fleetlife.operators.profiling import sensor_traces
from fleetlife.plans import reports
from fleetlife.plans.preparation import TrainingSet
from fleetlife.plans.training import train_forest
from fleetlife.schema import engine_key
from fleetlife.session import run_concurrently
from fleetlife.sources.data_files import TRAIN, Input
from fleetlife.sources.report_folder import ReportFolder
from fleetlife.sources.scratch import create_literal_table, materialize
from fleetlife.sources.telemetry_text import read_telemetry_files

_OVERVIEW_COLUMN_TYPES = {
    "engines": "bigint",
    "cycles": "bigint",
    "flat_sensors": "string",
    "n_features": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
    "baseline_mae": "double",
    "best_engine": "string",
    "best_mae": "double",
    "worst_engine": "string",
    "worst_mae": "double",
    "top_features": "string",
    "generated_on": "string",
}


def train_from_files(
    spark: SparkSession,
    files: Input,
    model_dir: str,
    report_dir: str,
    settings: ForestSettings,
    window_sizes: WindowSizes = WindowSizes(),
) -> RulModel:
    """Train on `train` files and save the model and metrics. Only rejected lines are written to `report_dir`."""
    telemetry = read_telemetry_files(spark, files, report_dir, TRAIN)
    model, holdout = train_forest(TrainingSet.of(telemetry, window_sizes), settings)
    save_model(
        spark,
        model,
        model_dir,
        metrics=holdout.measure(holdout.predictions(model.forest)),
    )
    return model


def run_training(
    spark: SparkSession,
    files: Input,
    model_dir: str,
    report_dir: str,
    settings: ForestSettings,
    window_sizes: WindowSizes = WindowSizes(),
) -> DataFrame:
    """Train on `train` files, save the model, write a full report and return a one-row overview.

    Replaces the current model. Completed report tables are skipped so that an interrupted run can
    resume; use a new `report_dir` when the input data changes.
    """
    telemetry = read_telemetry_files(spark, files, report_dir, TRAIN)
    training_set = TrainingSet.of(telemetry, window_sizes)
    report = ReportFolder(spark, report_dir)
    model_stats, data_stats = run_concurrently(
        spark,
        lambda: _train_and_report(training_set, settings, model_dir, report),
        lambda: _write_data_report(training_set, report),
    )
    overview = data_stats | model_stats
    schema = ", ".join(map(" ".join, _OVERVIEW_COLUMN_TYPES.items()))
    return create_literal_table(
        spark, [[overview.get(column) for column in _OVERVIEW_COLUMN_TYPES]], schema
    )


def _write_data_report(training_set: TrainingSet, report: ReportFolder) -> dict:
    """Write the sensor report tables and return dataset statistics for the overview."""
    telemetry = training_set.log
    trace_outputs = {"sensor_traces": partial(sensor_traces, telemetry)}
    report.write_missing(
        {
            **trace_outputs,
            **reports.build_profile_outputs(telemetry, training_set.scaler),
        }
    )
    n_engines, n_cycles = (
        get_distinct_cycle_keys(telemetry)
        .agg(count_distinct(*engine_key(telemetry)), count("*"))
        .first()
    )
    return {
        "engines": n_engines,
        "cycles": n_cycles,
        "flat_sensors": ",".join(training_set.feature_set.flat_sensors),
        "n_features": len(training_set.feature_set.names),
    }


def _train_and_report(
    training_set: TrainingSet,
    settings: ForestSettings,
    model_dir: str,
    report: ReportFolder,
) -> dict:
    """Train and save a model, write its evaluation tables, and return model statistics for the overview."""
    spark = training_set.log.sparkSession
    generated_on = reports.get_utc_timestamp()
    model, holdout = train_forest(training_set, settings)
    test_predictions = (
        holdout.predictions(model.forest)
        .filter("is_test")
        .select(lit("forest").alias("model"), "*")
    )
    predictions, importances, _ = run_concurrently(
        spark,
        lambda: materialize(test_predictions),
        lambda: materialize(model.importances()),
        lambda: save_model(spark, model, model_dir),
    )

    pairs = predictions.drop("is_test")
    top_features = reports.top_features(importances)
    outputs = {
        **reports.build_evaluation_outputs(pairs),
        "summary": partial(reports.summary, pairs, importances, generated_on),
        "top_features": lambda: top_features,
    }
    _, metrics, best_and_worst_units = run_concurrently(
        spark,
        lambda: report.write_missing(outputs),
        lambda: holdout.measure(predictions).first(),
        lambda: reports.find_best_and_worst_units(pairs).first(),
    )
    return {
        **metrics.asDict(),
        **(best_and_worst_units.asDict() if best_and_worst_units else {}),
        "top_features": ",".join(row.feature for row in top_features.collect()),
        "generated_on": generated_on,
    }
