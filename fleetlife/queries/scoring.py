"""Scoring and diagnostic queries for the deployed model, which is stored alongside the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.models import diagnostics, importances, precedents
from fleetlife.models.store import load_feature_set, load_model, load_scaler
from fleetlife.operators.due_dates import estimate_due_dates
from fleetlife.plans import scoring
from fleetlife.sources.data_files import TEST
from fleetlife.sources.scratch import materialize, new_folder
from fleetlife.sources.tables import read_table
from fleetlife.sources.telemetry_text import accepted_lines, parse_lines
from fleetlife.sources.truth_text import parse_truth_texts


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict RUL for every complete service cycle."""
    return load_model(spark, data_dir).predict(_read_service_cycles(spark, data_dir))


def latest_rul_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in-service units by their latest predicted RUL, lowest first."""
    return scoring.rank_by_urgency(
        load_model(spark, data_dir), _read_service_cycles(spark, data_dir)
    )


def safe_rul_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's latest prediction with a lower RUL bound reached by 90% of comparable engines."""
    failures_df = read_table(spark, data_dir, "failure_cycles")
    return scoring.estimate_safe_rul(
        load_model(spark, data_dir), _read_service_cycles(spark, data_dir), failures_df
    )


def maintenance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's maintenance due date from its usage rate, and count the units due that week."""
    log_df = _read_service_cycles(spark, data_dir)
    return estimate_due_dates(
        load_model(spark, data_dir).predict_latest(log_df), log_df
    )


def repair_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing readings per engine and score the imputed cycles."""
    return scoring.score_repaired(
        load_model(spark, data_dir), _read_service_cycles(spark, data_dir)
    )


def similar_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each in-service unit's five nearest neighbours among failed units, with their RUL at the match."""
    failures_df = read_table(spark, data_dir, "failure_cycles")
    return precedents.similar_failures(
        _read_service_cycles(spark, data_dir), failures_df, load_scaler(spark, data_dir)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed forest's features by impurity reduction."""
    trees_df = read_table(spark, data_dir, "saved_forest")
    return importances.feature_importances(
        trees_df, load_feature_set(spark, data_dir).names
    )


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with an uncertainty interval derived from the per-tree predictions."""
    model = load_model(spark, data_dir)
    return diagnostics.prediction_spread(
        model.vectors(_read_service_cycles(spark, data_dir)), model.forest
    )


def explain_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel contributions to each unit's latest prediction."""
    model = load_model(spark, data_dir)
    return diagnostics.channel_contributions(
        model.latest_vectors(_read_service_cycles(spark, data_dir)), model
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in error against ground truth when each channel is permuted."""
    model = load_model(spark, data_dir)
    return diagnostics.permutation_importance(
        model,
        _read_service_cycles(spark, data_dir),
        _read_service_truth(spark, data_dir),
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error against ground truth as a function of the number of trees."""
    model = load_model(spark, data_dir)
    return diagnostics.forest_size_curve(
        model,
        _read_service_cycles(spark, data_dir),
        _read_service_truth(spark, data_dir),
    )


def last_cycle_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per dataset at each test engine's last logged cycle."""
    test_lines_df = read_table(spark, data_dir, "telemetry_lines").filter(
        col("kind") == TEST
    )
    return scoring.evaluate_last_cycles(
        load_model(spark, data_dir),
        materialize(accepted_lines(parse_lines(test_lines_df))),
        parse_truth_texts(read_table(spark, data_dir, "rul_texts")),
    )


def report_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report summary: metrics, best and worst unit, and the top ten features."""
    return scoring.write_service_summary(
        load_model(spark, data_dir),
        _read_service_cycles(spark, data_dir),
        _read_service_truth(spark, data_dir),
        output_dir or new_folder(spark, "report"),
    )


def _read_service_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_cycles")


def _read_service_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_truth")
