"""Covariance-based models: Spark aggregates the matrix, and the driver solves the small system."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from fleetlife.functions.numeric import all_finite, double_literal
from fleetlife.operators.covariance import Scatter, scatter_matrix
from fleetlife.operators.cycles import get_latest_deliveries
from fleetlife.operators.labels import with_rul
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import NON_FLAT_SENSORS, cycle_key
from fleetlife.session import run_concurrently
from fleetlife.sources.scratch import create_literal_table, materialize

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def rul_correlations(vectors_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return each feature's Pearson correlation with `rul`, ranked by magnitude; null for constants."""
    n, _, scatter = _scatter_with_label(vectors_df, "features", len(feature_names))
    norms = np.sqrt(scatter.diagonal())
    correlations = {
        name: (
            float(scatter[i, -1] / norms[i] / norms[-1])
            if norms[i] * norms[-1]
            else None
        )
        for i, name in enumerate(feature_names)
    }
    ranked_names = sorted(
        feature_names,
        key=lambda name: (
            correlations[name] is None,
            -abs(correlations[name] or 0),
            name,
        ),
    )
    return create_literal_table(
        vectors_df.sparkSession,
        [
            (name, n, correlations[name], rank)
            for rank, name in enumerate(ranked_names, 1)
        ],
        "feature string, n bigint, correlation double, rank int",
    )


def ridge_weights(
    vectors_df: DataFrame, feature_names: Sequence[str], penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of `rul`, minimizing MSE plus `penalty` times the sum of squared weights.

    The intercept is not penalized. Empty input returns an empty DataFrame.
    """
    summary = _scatter_with_label(vectors_df, "features", len(feature_names))
    covariance = summary.covariance
    weights = np.linalg.solve(
        covariance[:-1, :-1] + penalty * np.eye(len(feature_names)), covariance[:-1, -1]
    )
    intercept = summary.mean[-1] - weights @ summary.mean[:-1]
    terms = (
        [("intercept", intercept), *zip(feature_names, weights, strict=True)]
        if summary.n
        else []
    )
    return create_literal_table(
        vectors_df.sparkSession, terms, "term string, weight double"
    )


def health_index(
    failure_log: DataFrame, sensors: Sequence[str] = NON_FLAT_SENSORS
) -> DataFrame:
    """Project each cycle onto the first principal component of the sensor z-scores.

    The sign is chosen so that the index increases with `rul`. Cycles with a missing or non-finite
    sensor value are excluded.
    """
    labelled_df = with_rul(_get_valid_cycles(failure_log, sensors), failure_log)
    scaler, valid_df = run_concurrently(
        failure_log.sparkSession,
        lambda: Scaler.fit(failure_log),
        lambda: materialize(
            labelled_df.select(*cycle_key(labelled_df), "rul", *sensors)
        ),
    )
    _, mean, scatter = _scatter_with_label(
        valid_df, f"array({', '.join(sensors)})", len(sensors)
    )
    scales = np.array([scaler[sensor].scale or 1 for sensor in sensors])
    weights = (
        np.linalg.eigh(scatter[:-1, :-1] / np.outer(scales, scales)).eigenvectors[:, -1]
        / scales
    )
    if weights @ scatter[:-1, -1] < 0:
        weights = -weights
    health_sql = f"{_weighted_sum(sensors, weights)} AS health"
    return _centre_columns(valid_df, sensors, mean).selectExpr(
        *cycle_key(valid_df), "rul", health_sql
    )


def anomaly_scores(
    failure_log: DataFrame,
    service_log: DataFrame,
    sensors: Sequence[str] = NON_FLAT_SENSORS,
    threshold: float = 50.0,
) -> DataFrame:
    """Score service cycles by their squared Mahalanobis distance from a healthy baseline.

    The baseline is the first quarter of each failed engine's life. Cycles with a missing or
    non-finite sensor value are excluded. If the baseline covariance is singular, scores are null.
    """
    healthy_df = with_rul(_get_valid_cycles(failure_log, sensors), failure_log).filter(
        "time <= last_time / 4"
    )
    summary = scatter_matrix(healthy_df, f"array({', '.join(sensors)})", len(sensors))
    whitening = _whitening_matrix(summary)
    score_sql = double_literal(None)
    if whitening is not None:
        score_sql = " + ".join(
            f"pow({_weighted_sum(sensors, row)}, 2)" for row in whitening
        )
    return (
        _centre_columns(_get_valid_cycles(service_log, sensors), sensors, summary.mean)
        .selectExpr(*cycle_key(service_log), f"{score_sql} AS score")
        .withColumn("is_anomaly", coalesce(col("score") > threshold, lit(False)))
    )


def _get_valid_cycles(log: DataFrame, sensors: Sequence[str]) -> DataFrame:
    return get_latest_deliveries(log).filter(all_finite(sensors))


def _scatter_with_label(df: DataFrame, vector_sql: str, num_features: int) -> Scatter:
    return scatter_matrix(
        df, f"concat({vector_sql}, array(double(rul)))", num_features + 1
    )


def _whitening_matrix(summary: Scatter) -> np.ndarray | None:
    """Return the Cholesky whitening matrix, or None if the sample covariance is singular."""
    norms = np.sqrt(summary.scatter.diagonal())
    if not norms.all():
        return None
    correlation = summary.scatter / np.outer(norms, norms)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    return (
        np.tril(np.linalg.inv(np.linalg.cholesky(correlation)))
        / norms
        * np.sqrt(summary.n - 1)
    )


def _centre_columns(
    df: DataFrame, columns: Sequence[str], means: np.ndarray
) -> DataFrame:
    """Subtract the column means. `coalesce` makes the result non-nullable, which shrinks the generated code."""
    centred_exprs = {
        name: f"coalesce({name} - {double_literal(means[i])}, 0D)"
        for i, name in enumerate(columns)
    }
    return df.withColumns({name: expr(sql) for name, sql in centred_exprs.items()})


def _weighted_sum(columns: Sequence[str], weights: np.ndarray) -> str:
    terms = zip(columns, weights, strict=True)
    return " + ".join(
        f"{column} * {double_literal(weight)}" for column, weight in terms if weight
    )
