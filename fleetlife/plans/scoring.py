"""Batch scoring of in-service engines with a saved model."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, when

from fleetlife.functions import errors, trailing
from fleetlife.models.rul_model import RulModel
from fleetlife.models.store import load_model
from fleetlife.operators.evaluation import to_evaluation_pairs, get_latest_forecasts
from fleetlife.operators.features import with_windows
from fleetlife.operators.labels import get_last_times, with_rul, with_true_rul
from fleetlife.operators.maintenance import with_safe_rul
from fleetlife.operators.ordering import with_rank
from fleetlife.operators.repair import fill_forward
from fleetlife.plans import reports
from fleetlife.schema import CHANNELS, SENSORS, cycle_key, engine_key
from fleetlife.session import run_concurrently
from fleetlife.sources import folders, prediction_csv
from fleetlife.sources.data_files import TEST, Input
from fleetlife.sources.report_folder import ReportFolder
from fleetlife.sources.scratch import create_literal_table, materialize
from fleetlife.sources.telemetry_text import read_telemetry_files
from fleetlife.sources.truth_text import read_truth_files

PREVIEW_ROWS = 5


def run_scoring(
    spark: SparkSession, files: Input, model_dir: str, output_dir: str
) -> DataFrame:
    """Score `test` files and write one CSV output per source.

    Scores every complete cycle, not only each engine's last. Prints a preview and returns all
    predictions, read back from the CSV output.
    """
    _score_files(spark, files, load_model(spark, model_dir), output_dir)
    return prediction_csv.read_prediction_csv(spark, output_dir, "source")


def run_scoring_with_truth(
    spark: SparkSession,
    files: Input,
    model_dir: str,
    output_dir: str,
    truth_files: Input | None = None,
) -> DataFrame:
    """Score files as in `run_scoring`, and write diagnostics if any cycle has a ground truth label.

    Ground truth is read from `truth_files`, which defaults to the input folder. Returns all
    predictions, with `true_rul` and `residual` populated for labelled cycles.
    """
    if truth_files is None and not (
        isinstance(files, str) and folders.is_folder(spark, files)
    ):
        raise FileNotFoundError(
            f"{files} is no folder to look for truth in, and no truth file was named."
        )
    ground_truth = read_truth_files(spark, truth_files or files)
    telemetry, predictions = _score_files(
        spark, files, load_model(spark, model_dir), output_dir
    )
    labelled = materialize(with_true_rul(predictions, telemetry, ground_truth))
    pairs = to_evaluation_pairs(labelled, "saved")
    if not pairs.isEmpty():
        ReportFolder(spark, output_dir).write_missing(
            reports.build_diagnostic_outputs(pairs)
        )
    return labelled.selectExpr(
        *cycle_key(telemetry),
        "predicted_rul",
        "true_rul",
        "true_rul - predicted_rul AS residual",
    )


def run_scoring_with_features(
    spark: SparkSession,
    files: Input,
    model_dir: str,
    output_dir: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Score files as in `run_scoring`; return predictions with the model's window sizes and `feature_cols`."""
    model = load_model(spark, model_dir)
    _, predictions = _score_files(spark, files, model, output_dir, feature_cols)
    return predictions.select(
        *cycle_key(predictions),
        lit(model.feature_set.roll_window).alias("roll_window"),
        lit(model.feature_set.slope_window).alias("slope_window"),
        *feature_cols,
        "predicted_rul",
    )


def describe_scores(
    spark: SparkSession, output_dir: str, sources: Iterable[str]
) -> DataFrame:
    """Summarize a scoring job's output per source: rejected line counts and prediction statistics."""
    quarantine = folders.VersionedFolder(spark, f"{output_dir}/quarantine").read()
    prediction_stats = (
        prediction_csv.read_prediction_csv(spark, output_dir, "source")
        .groupBy("source")
        .agg(
            count("*").alias("predictions"),
            count_distinct("unit").alias("engines"),
            F.min("predicted_rul").alias("min_rul"),
            avg("predicted_rul").alias("mean_rul"),
            F.max("predicted_rul").alias("max_rul"),
        )
    )
    return (
        create_literal_table(spark, [(source,) for source in sources], "source string")
        .join(
            quarantine.groupBy("source").agg(count("*").alias("rejected")),
            "source",
            "left",
        )
        .join(prediction_stats, "source", "left")
        .fillna(0, ["rejected", "predictions", "engines"])
    )


def score_repaired(model: RulModel, telemetry: DataFrame) -> DataFrame:
    """Forward-fill missing readings and return all cycles, with predictions for the complete ones.

    A cycle is `recovered` if its prediction relies on an imputed reading in that cycle or its window.
    """
    lookback = model.feature_set.lookback
    windows = with_windows(
        fill_forward(telemetry), lookback, carry=(*SENSORS, "sensors_filled")
    )
    has_imputed_input = expr(
        f"filled > 0 OR {trailing.any_true('sensors_filled', lookback + 1)}"
    )
    return windows.select(
        *cycle_key(telemetry),
        *CHANNELS,
        "filled",
        "oldest_fill",
        when(col("is_complete"), model.prediction()).alias("predicted_rul"),
        (col("is_complete") & has_imputed_input).alias("recovered"),
    )


def export_forecasts(forecast_log: DataFrame, output_dir: str) -> DataFrame:
    """Write each model's latest forecasts as sorted CSV, and print a preview of each output.

    Returns the rows read back from the CSV output, with row numbers.
    """
    spark = forecast_log.sparkSession
    prediction_csv.write_prediction_csv(
        get_latest_forecasts(forecast_log), output_dir, "model"
    )
    exported = prediction_csv.read_numbered_prediction_csv(spark, output_dir, "model")
    print(*exported.columns, sep="\t")
    for row in (
        exported.filter(col("row_no") <= PREVIEW_ROWS)
        .orderBy("model", "row_no")
        .toLocalIterator()
    ):
        print(*row, sep="\t")
    return exported


def write_service_summary(
    model: RulModel, telemetry: DataFrame, ground_truth: DataFrame, report_dir: str
) -> DataFrame:
    """Write the report summary for a deployed model if it is missing, and return the stored table."""

    def build_summary() -> DataFrame:
        labelled = with_true_rul(model.predict(telemetry), telemetry, ground_truth)
        pairs = materialize(to_evaluation_pairs(labelled, "saved"))
        return reports.summary(pairs, model.importances(), reports.get_utc_timestamp())

    report = ReportFolder(telemetry.sparkSession, report_dir)
    report.write_missing({"summary": build_summary})
    return report.read("summary")


def rank_by_urgency(model: RulModel, telemetry: DataFrame) -> DataFrame:
    """Rank engines by their latest predicted RUL in ascending order.

    Engines without a complete cycle are included with a null rank.
    """
    engine_cols = engine_key(telemetry)
    latest_predictions = materialize(model.predict_latest(telemetry))
    return (
        get_last_times(telemetry)
        .join(
            with_rank(latest_predictions, [], ["predicted_rul", *engine_cols]),
            engine_cols,
            "left",
        )
        .select(
            *engine_cols,
            "last_time",
            col("time").alias("scored_time"),
            "predicted_rul",
            "rank",
        )
    )


def estimate_safe_rul(
    model: RulModel, service_log: DataFrame, failure_log: DataFrame
) -> DataFrame:
    """Return each in-service engine's latest prediction with a lower bound for maintenance planning.

    The bound is calibrated on `failure_log`, whose engines must be held out from training.
    """
    calibration_set = with_rul(
        model.predict(failure_log), failure_log
    ).withColumnRenamed("rul", "true_rul")
    return with_safe_rul(
        model.predict_latest(service_log), materialize(calibration_set)
    )


def evaluate_last_cycles(
    model: RulModel, telemetry: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute error metrics per source at each engine's last logged cycle, where ground truth is defined.

    Engines whose last cycle is incomplete are not evaluated; there is no fallback to an earlier cycle.
    """
    engine_cols = engine_key(telemetry)
    labelled = (
        model.predict_latest(telemetry)
        .join(ground_truth.filter("final_rul IS NOT NULL"), engine_cols)
        .withColumnsRenamed(
            {"time": "last_time", "predicted_rul": "pred_rul", "final_rul": "true_rul"}
        )
    )
    return (
        get_last_times(telemetry)
        .join(labelled, [*engine_cols, "last_time"], "left")
        .groupBy("source")
        .agg(
            count("*").alias("engines"),
            count("true_rul").alias("graded"),
            errors.mae().alias("mae"),
            errors.rmse().alias("rmse"),
            errors.overestimate_count().alias("overestimated"),
        )
    )


def _score_files(
    spark: SparkSession,
    files: Input,
    model: RulModel,
    output_dir: str,
    feature_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write the prediction CSV and the model's top features; return the valid telemetry and predictions."""
    telemetry = read_telemetry_files(spark, files, output_dir, TEST)
    predictions = materialize(model.predict(telemetry, feature_cols))
    outputs = {"top_features": lambda: reports.top_features(model.importances())}
    run_concurrently(
        spark,
        lambda: prediction_csv.write_prediction_csv(predictions, output_dir, "source"),
        lambda: ReportFolder(spark, output_dir).write_missing(outputs),
    )
    predictions.orderBy(cycle_key(predictions)).show(PREVIEW_ROWS)
    return telemetry, predictions
