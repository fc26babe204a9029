"""Build and write report tables. Each table holds the data for one chart or page."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    struct,
    when,
)

from fleetlife.operators import evaluation
from fleetlife.operators.profiling import (
    compute_rolling_columns,
    unpivot_rolling_columns,
)
from fleetlife.operators.residuals import residual_density, residual_histogram
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import SENSORS, engine_key
from fleetlife.session import map_concurrently, memoize
from fleetlife.sources.report_folder import Outputs, ReportFolder
from fleetlife.sources.scratch import create_literal_table, materialize

# The column summed to produce each evaluation table's control total.
CONTROL_COLUMNS = {
    "row_errors": "abs_error",
    "regression_metrics": "rmse",
    "unit_error_ranking": "mae",
    "rul_timelines": "true_rul",
    "residual_histogram": "n",
    "residual_density": "density",
}


def get_utc_timestamp() -> str:
    """Return the current UTC timestamp, formatted for reports."""
    return datetime.now(UTC).isoformat(" ", "seconds").removesuffix("+00:00")


def build_diagnostic_outputs(pairs: DataFrame) -> Outputs:
    """Return builders for the true-versus-predicted and residual distribution tables."""
    return {
        "row_errors": partial(evaluation.row_errors, pairs),
        "residual_histogram": partial(residual_histogram, pairs),
        "residual_density": partial(residual_density, pairs),
    }


def build_evaluation_outputs(pairs: DataFrame) -> Outputs:
    """Return builders for diagnostics, metrics, the engine ranking and three representative RUL timelines."""
    get_ranking = memoize(partial(evaluation.rank_units, pairs))
    return {
        "rul_timelines": lambda: evaluation.build_rul_timelines(pairs, get_ranking()),
        "unit_error_ranking": lambda: get_ranking().drop("group_size"),
        **build_diagnostic_outputs(pairs),
        "regression_metrics": partial(evaluation.regression_metrics, pairs),
    }


def build_profile_outputs(
    telemetry: DataFrame, scaler: Scaler, sensors: Sequence[str] = SENSORS
) -> Outputs:
    """Return one rolling profile builder per sensor, all sharing a single pass over the telemetry."""
    get_rolling_stats = memoize(
        lambda: materialize(compute_rolling_columns(telemetry, scaler, sensors))
    )

    def build_profile(sensor: str) -> DataFrame:
        return unpivot_rolling_columns(get_rolling_stats(), [sensor])

    return {profile_name(sensor): partial(build_profile, sensor) for sensor in sensors}


def profile_name(sensor: str) -> str:
    """Return the output name of a sensor's profile within a report folder."""
    return f"rolling_profiles/{sensor}"


def write_profiles(
    report: ReportFolder,
    telemetry: DataFrame,
    scaler: Scaler,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Write missing or incomplete sensor profiles, and return a summary of each stored profile."""
    missing_sensors = [
        sensor for sensor in sensors if report.missing(profile_name(sensor))
    ]
    report.write_missing(build_profile_outputs(telemetry, scaler, missing_sensors))

    all_sensors = create_literal_table(
        telemetry.sparkSession, zip(sensors), "sensor string"
    )
    return (
        report.read(*map(profile_name, sensors))
        .unionByName(all_sensors, allowMissingColumns=True)
        .groupBy("sensor")
        .agg(
            when(col("sensor").isin(missing_sensors), "written")
            .otherwise("kept")
            .alias("action"),
            count("time").alias("n_rows"),
            count("roll_mean").alias("n_windows"),
            avg("roll_std").alias("mean_roll_std"),
        )
    )


def run_evaluation(
    forecast_log: DataFrame, failure_log: DataFrame, report_dir: str
) -> DataFrame:
    """Write the missing evaluation tables for logged forecasts of engines that have since failed.

    Returns the row count and control total of the stored data for each model and table.
    """
    spark = forecast_log.sparkSession
    report = ReportFolder(spark, report_dir)
    if report.missing(*CONTROL_COLUMNS):
        forecasts = evaluation.get_latest_forecasts(forecast_log)
        pairs = materialize(
            evaluation.join_forecasts_to_failures(forecasts, failure_log)
        )
        report.write_missing(build_evaluation_outputs(pairs))

    def read_control_values(name: str) -> DataFrame:
        value_expr = f"double({CONTROL_COLUMNS[name]}) AS value"
        return report.read(name).selectExpr(
            "model", f"'{name}' AS output", "1 AS n_rows", value_expr
        )

    zero_totals = report.read("regression_metrics").select(
        "model", explode(lit(list(CONTROL_COLUMNS))), lit(0), lit(0.0)
    )
    return (
        reduce(
            DataFrame.union,
            [
                *map_concurrently(spark, read_control_values, CONTROL_COLUMNS),
                zero_totals,
            ],
        )
        .groupBy("model", "output")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("value").alias("total"))
    )


def find_best_and_worst_units(pairs: DataFrame) -> DataFrame:
    """Find the engines with the lowest and highest MAE for each model, formatted as `[source:]unit`."""
    engine_cols = engine_key(pairs)
    error_struct = struct(
        "mae", *engine_cols, concat_ws(":", *engine_cols).alias("name")
    )
    return (
        evaluation.compute_unit_errors(pairs)
        .groupBy("model")
        .agg(F.min(error_struct).alias("best"), F.max(error_struct).alias("worst"))
        .selectExpr(
            "model",
            "best.name AS best_engine",
            "best.mae AS best_mae",
            "worst.name AS worst_engine",
            "worst.mae AS worst_mae",
        )
    )


def top_features(importances: DataFrame) -> DataFrame:
    """Return the top ten features in descending order of importance."""
    return (
        importances.filter("is_top")
        .select("rank", "feature", "importance")
        .orderBy("rank")
    )


def summary(pairs: DataFrame, importances: DataFrame, generated_on: str) -> DataFrame:
    """Build the report summary for one model: regression metrics, best and worst engines, and top features."""
    stack_aliases = "(position, name, value)"
    sections = [
        evaluation.regression_metrics(pairs).selectExpr(
            "'metric' AS section",
            f"stack(3, 1, 'mae', mae, 2, 'rmse', rmse, 3, 'r2', r2) AS {stack_aliases}",
        ),
        find_best_and_worst_units(pairs).selectExpr(
            "'unit'",
            f"stack(2, 1, best_engine, best_mae, 2, worst_engine, worst_mae) AS {stack_aliases}",
        ),
        top_features(importances).selectExpr("'feature'", "*"),
    ]
    value = col("value")
    return reduce(DataFrame.union, sections).withColumns(
        {
            "display": when(value.isNotNull(), format_string("%.2f", value)),
            "generated_on": lit(generated_on),
        }
    )
