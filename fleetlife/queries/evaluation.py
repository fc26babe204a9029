"""Queries that evaluate logged forecasts against observed failures."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import evaluation, maintenance, residuals
from fleetlife.plans.reports import run_evaluation
from fleetlife.plans.scoring import export_forecasts
from fleetlife.sources.scratch import materialize, new_folder
from fleetlife.sources.tables import read_table


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its true RUL and prediction error."""
    return evaluation.row_errors(materialize(_load_evaluation_pairs(spark, data_dir)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each model."""
    return evaluation.regression_metrics(_load_evaluation_pairs(spark, data_dir))


def unit_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank units by ascending mean absolute error for each model."""
    return evaluation.rank_units(_load_evaluation_pairs(spark, data_dir)).drop(
        "group_size"
    )


def representative_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best, median and worst units by MAE."""
    return evaluation.select_representative_units(
        evaluation.rank_units(_load_evaluation_pairs(spark, data_dir))
    )


def rul_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted RUL by cycle for each model's best, median and worst units."""
    pairs = materialize(_load_evaluation_pairs(spark, data_dir))
    return evaluation.build_rul_timelines(pairs, evaluation.rank_units(pairs))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each model's residuals."""
    return residuals.residual_histogram(
        materialize(_load_evaluation_pairs(spark, data_dir))
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each model's residuals to overlay on its histogram."""
    return residuals.residual_density(
        materialize(_load_evaluation_pairs(spark, data_dir))
    )


def approx_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `residual_density` at much lower cost, with enough accuracy for plotting."""
    return residuals.approx_residual_density(
        materialize(_load_evaluation_pairs(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each model's absolute error."""
    return residuals.approx_error_quantiles(_load_evaluation_pairs(spark, data_dir))


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error and bias, bucketed by true RUL."""
    return evaluation.compute_error_by_horizon(_load_evaluation_pairs(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the cycles that both scored."""
    return evaluation.compare_models(_load_evaluation_pairs(spark, data_dir))


def worst_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 largest absolute errors with the corresponding telemetry."""
    failure_log = read_table(spark, data_dir, "failure_cycles")
    return evaluation.find_worst_cycles(
        _load_evaluation_pairs(spark, data_dir), failure_log
    )


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in cycles from the first warning, if any, to failure for each model and unit."""
    return maintenance.compute_warning_lead_times(
        materialize(_load_evaluation_pairs(spark, data_dir))
    )


def warning_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between timely warnings and wasted useful life at each warning threshold."""
    return maintenance.compute_warning_threshold_curve(
        _load_evaluation_pairs(spark, data_dir)
    )


def prognostic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's prognostic metrics, penalizing RUL overestimates more than underestimates."""
    return maintenance.compute_prognostic_scores(
        materialize(_load_evaluation_pairs(spark, data_dir))
    )


def sample_true_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 1000 pairs of true and predicted RUL per model for a scatter plot."""
    return evaluation.sample_pairs(materialize(_load_evaluation_pairs(spark, data_dir)))


def evaluation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the evaluation report tables and return their row counts and control totals."""
    return run_evaluation(
        read_table(spark, data_dir, "forecast_log"),
        read_table(spark, data_dir, "failure_cycles"),
        output_dir or new_folder(spark, "report"),
    )


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's latest forecasts as sorted CSV and return the exported rows."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return export_forecasts(forecast_log, output_dir or new_folder(spark, "export"))


def _load_evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = evaluation.get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log")
    )
    return evaluation.join_forecasts_to_failures(
        forecasts, read_table(spark, data_dir, "failure_cycles")
    )
