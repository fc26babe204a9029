"""Forecast evaluation for maintenance planning: warning lead times, prognostic scores and RUL bounds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    inline,
    when,
)

from fleetlife.functions import errors
from fleetlife.operators.groups import join_facts, join_group_facts
from fleetlife.operators.history import with_lagged_rows
from fleetlife.operators.ordering import with_rank
from fleetlife.schema import cycle_key, engine_key
from fleetlife.sources.scratch import materialize

WARNING_RUL = 30.0

# Cycles of error that multiply the penalty by e, for early and late forecasts (Saxena et al., 2008).
_EARLY_CYCLES = 13
_LATE_CYCLES = 10


def compute_warning_lead_times(
    pairs: DataFrame, threshold: float = WARNING_RUL
) -> DataFrame:
    """Compute the lead time of the first forecast at or below `threshold`, per model and failed engine.

    `retractions` counts how often a warning was followed by a forecast above the threshold.
    """
    series_cols = ["model", *engine_key(pairs)]
    flagged = pairs.withColumn("warns", col("pred_rul") <= threshold)
    return (
        with_lagged_rows(flagged, series_cols, ["warns"], 1)
        .groupBy(series_cols)
        .agg(
            expr("max(time + true_rul) AS lifetime"),
            expr("min(time) FILTER (WHERE warns) AS first_warning"),
            expr("max(true_rul) FILTER (WHERE warns) AS lead_cycles"),
            expr("count_if(previous1.warns AND NOT warns) AS retractions"),
        )
    )


def compute_warning_threshold_curve(
    pairs: DataFrame,
    thresholds: Sequence[int] = range(5, 61, 5),
    min_lead_time: int = 10,
) -> DataFrame:
    """Evaluate removing each engine from service at its first warning, per model and threshold.

    Maintenance needs `min_lead_time` cycles to respond. A warning with a shorter lead time is
    `too_late`, and any excess lead time counts as wasted life.
    """
    lead_time_exprs = [
        f"struct({threshold} AS threshold, max(true_rul) FILTER (WHERE pred_rul <= {threshold}) AS lead)"
        for threshold in thresholds
    ]
    lead_time = col("lead")
    return (
        pairs.groupBy("model", *engine_key(pairs))
        .agg(expr(f"array({', '.join(lead_time_exprs)}) AS leads"))
        .select("model", inline("leads"))
        .groupBy("model", "threshold")
        .agg(
            count("*").alias("units"),
            count_if(lead_time >= min_lead_time).alias("in_time"),
            count_if(lead_time < min_lead_time).alias("too_late"),
            count_if(lead_time.isNull()).alias("missed"),
            avg(when(lead_time >= min_lead_time, lead_time - min_lead_time)).alias(
                "mean_wasted_cycles"
            ),
        )
    )


def compute_prognostic_scores(
    pairs: DataFrame, rel_tolerance: float = 0.2, abs_tolerance: float = 10.0
) -> DataFrame:
    """Compute three metrics per model that weight errors by their maintenance impact.

    A forecast's penalty grows exponentially with its error, and faster for overestimated RUL than
    for underestimated RUL. `log_asymmetric_score` is log(1 + mean penalty), which is finite for any
    error. `relative_accuracy` is the fraction of forecasts within `rel_tolerance` of the true RUL.
    `mean_horizon` is the mean number of cycles before failure from which an engine's forecasts stay
    within `abs_tolerance` cycles of the true RUL, counting 0 if they never converge.
    """
    error = errors.abs_error()
    exponent = error / when(errors.residual() > 0, _EARLY_CYCLES).otherwise(
        _LATE_CYCLES
    )
    series_cols = ["model", *engine_key(pairs)]
    last_miss_rul = F.min(when(error > abs_tolerance, col("true_rul")))
    series_stats = materialize(
        pairs.groupBy(series_cols).agg(
            last_miss_rul.alias("miss"), F.max(exponent).alias("worst")
        )
    )
    # Log-sum-exp: subtract each model's maximum exponent to avoid overflow.
    max_exponents = series_stats.groupBy("model").agg(F.max("worst").alias("peak"))
    engine_scores = (
        join_group_facts(
            pairs,
            join_group_facts(series_stats, max_exponents, ["model"], spread=["unit"]),
            series_cols,
        )
        .groupBy(*series_cols, "peak")
        .agg(
            count("*").alias("n"),
            F.sum(exp(exponent - col("peak"))).alias("penalty"),
            count_if(error <= rel_tolerance * col("true_rul")).alias("accurate"),
            expr("max(if(true_rul >= miss, 0, true_rul)) AS horizon"),
        )
    )
    return engine_scores.groupBy("model").agg(
        expr("sum(n) AS n"),
        expr("max(peak) + ln(sum(penalty) / sum(n)) AS log_asymmetric_score"),
        expr("sum(accurate) / sum(n) AS relative_accuracy"),
        expr("avg(horizon) AS mean_horizon"),
    )


def with_safe_rul(
    predictions: DataFrame,
    calibration: DataFrame,
    alpha: Fraction = Fraction(1, 10),
    band_width: int = 10,
) -> DataFrame:
    """Add `safe_rul`, a lower bound on the true RUL with a miscoverage rate of about `alpha`.

    Uses split conformal prediction within `predicted_rul` bands of `band_width` cycles, since errors
    grow with the horizon. `calibration` contains `predicted_rul` and `true_rul` for held-out
    cycles. The bound is null for bands with too few calibration rows for `alpha`.
    """
    band = floor(col("predicted_rul") / band_width).alias("band")
    key_cols = cycle_key(calibration)
    residuals = calibration.select(
        band, expr("true_rul - predicted_rul AS margin"), *key_cols
    )
    margins = (
        with_rank(residuals, ["band"], ["margin", *key_cols])
        .filter(f"rank = (group_size + 1) * {alpha.numerator} div {alpha.denominator}")
        .select("band", "margin")
    )
    lower_bound = col("predicted_rul") + col("margin")
    return join_facts(predictions.select("*", band), margins, ["band"], "left").select(
        *predictions.columns,
        when(lower_bound < 0, 0.0).otherwise(lower_bound).alias("safe_rul"),
    )
