"""Fleet telemetry profiling: tables for sensor plots and dataset statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
    zeroifnull,
)

from fleetlife.functions.dates import utc_date
from fleetlife.functions.numeric import sample_std
from fleetlife.operators.cycles import (
    get_channel_name,
    get_current_cycles,
    get_distinct_cycle_keys,
    has_cycle_key,
    unpivot_readings,
    get_latest_deliveries,
    pad_missing_channels,
)
from fleetlife.operators.features import (
    build_level_features,
    build_rolling_features,
    compute_sensor_statistics,
)
from fleetlife.operators.labels import with_rul
from fleetlife.operators.ordering import with_running_totals
from fleetlife.operators.quantiles import approx_quantiles, compute_exact_medians
from fleetlife.operators.scaling import (
    Scaler,
    compute_moments,
    pool_moments,
    with_scaler_statistics,
)
from fleetlife.schema import SENSORS, cycle_key, engine_key
from fleetlife.sources.scratch import materialize

TRACE_UNITS = (1, 15, 70)
TRACE_SENSORS = ("s2", "s5")

# A theta sketch keeps the 2^14 smallest hashes. Its standard error is 0.8%, and unlike a
# HyperLogLog sketch, its estimate does not depend on row order.
_SKETCH_BITS = 14


def sensor_traces(
    log: DataFrame,
    units: Sequence[int] = TRACE_UNITS,
    sensors: Sequence[str] = TRACE_SENSORS,
) -> DataFrame:
    """Return long-format time series for the selected units and sensors, including null readings."""
    selected_cycles = get_current_cycles(log.filter(col("unit").isin(*units)))
    return selected_cycles.unpivot(cycle_key(log), list(sensors), "sensor", "value")


def compute_rolling_columns(
    log: DataFrame, scaler: Scaler, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the z-score, rolling mean and rolling standard deviation per cycle, including for flat sensors."""
    return compute_sensor_statistics(
        log, build_level_features(sensors) | build_rolling_features(sensors), scaler
    )


def unpivot_rolling_columns(
    rolling_df: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Unpivot the output of `compute_rolling_columns` to one row per sensor and cycle."""
    key_cols = cycle_key(rolling_df)
    value_cols = ["value", "roll_mean", "roll_std"]
    stack_args = ", ".join(
        f"'{sensor}', {sensor}, {sensor}_roll_mean, {sensor}_roll_std"
        for sensor in sensors
    )
    stacked = rolling_df.selectExpr(
        *key_cols,
        f"stack({len(sensors)}, {stack_args}) AS (sensor, {', '.join(value_cols)})",
    )
    return stacked.select("sensor", *key_cols, *value_cols)


def compute_wear_curves(failure_log: DataFrame) -> DataFrame:
    """Compute fleet-wide summary statistics for each sensor at each RUL value."""
    labelled = with_rul(get_latest_deliveries(failure_log), failure_log)
    readings = unpivot_readings(labelled, ["rul"], SENSORS).filter("value IS NOT NULL")
    return compute_moments(readings, ["rul"]).select(
        get_channel_name(SENSORS).alias("sensor"),
        "rul",
        "n",
        "mean",
        "min_value",
        "max_value",
        sample_std("variance", "n").alias("std"),
    )


def score_sensor_suitability(
    failure_log: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Score each sensor as an RUL predictor, using engines with at least `min_readings` readings of it.

    An engine's trend is the correlation of the sensor with time, or 0 if the sensor is constant.
    `agreement` is 1 if all trends have the same sign. `prognosability` (Coble and Hines, 2009)
    approaches 1 when readings at failure vary little relative to the change from first to last reading.
    """
    engine_cols = engine_key(failure_log)
    trend_expr = (
        "try_divide(covar_pop(value, time), stddev_pop(value) * stddev_pop(time))"
    )
    engine_stats = (
        unpivot_readings(
            get_latest_deliveries(failure_log), [*engine_cols, "time"], SENSORS
        )
        .filter("value IS NOT NULL")
        .groupBy(*engine_cols, "position")
        .agg(
            expr("count(*) AS readings"),
            expr(f"if(min(value) = max(value), 0D, {trend_expr}) AS trend"),
            expr("min_by(value, time) AS first"),
            expr("max_by(value, time) AS last"),
        )
        .filter(col("readings") >= min_readings)
    )
    return engine_stats.groupBy(get_channel_name(SENSORS).alias("sensor")).agg(
        expr("count(*) AS units"),
        expr("avg(trend) AS mean_trend"),
        expr("try_divide(abs(sum(trend)), sum(abs(trend))) AS agreement"),
        expr(
            "exp(-try_divide(stddev_pop(last), avg(abs(last - first)))) AS prognosability"
        ),
    )


def compute_dataset_statistics(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each named log's size, with missing-value counts and summary statistics per channel."""
    channel_key = ["dataset", "position"]
    value_counts = _count_values(logs)
    dataset_sizes = [
        get_distinct_cycle_keys(log).agg(
            lit(name).alias("dataset"),
            count_distinct(*engine_key(log)).alias("units"),
            count("*").alias("cycles"),
        )
        for name, log in logs.items()
    ]
    return (
        _compute_moments_from_counts(value_counts)
        .join(compute_exact_medians(value_counts, channel_key), channel_key, "left")
        .join(reduce(DataFrame.union, dataset_sizes), "dataset")
        .select(
            "dataset",
            get_channel_name().alias("channel"),
            "units",
            "cycles",
            (col("cycles") - col("n")).alias("missing"),
            "min_value",
            "max_value",
            "mean",
            "median",
            sample_std("variance", "n").alias("std"),
        )
    )


def compute_sensor_drift(training_log: DataFrame, service_log: DataFrame) -> DataFrame:
    """Measure each channel's drift between training and in-service data.

    `mean_shift` is in training standard deviations, `ks_distance` is the exact Kolmogorov-Smirnov
    statistic, and `left_flat` flags a channel that was constant in training but deviates in service.
    """
    value_counts = _count_values({"train": training_log, "service": service_log})
    statistics = materialize(
        with_scaler_statistics(_compute_moments_from_counts(value_counts))
    )
    train, service = (
        statistics.filter(col("dataset") == name).alias(name)
        for name in ("train", "service")
    )
    deviates_from_constant = (
        "train.min_value = train.max_value"
        " AND (service.min_value != train.min_value OR service.max_value != train.max_value)"
    )
    return (
        train.join(service, "position")
        .join(_compute_ks_distances(value_counts), "position", "left")
        .selectExpr(
            "train.channel",
            "train.n AS n_train",
            "service.n AS n_service",
            "(service.mean - train.mean) / train.scale AS mean_shift",
            "ks_distance",
            f"if(train.n > 0 AND service.n > 0, {deviates_from_constant}, NULL) AS left_flat",
        )
    )


def approx_sensor_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles per channel to describe the fleet's normal operating range."""
    readings = pad_missing_channels(unpivot_readings(get_latest_deliveries(log)))
    quantiles = approx_quantiles(readings, ["position"], "value", percentiles)
    return quantiles.select(
        get_channel_name().alias("channel"), "percent", "n", "value"
    )


def approx_active_units(log: DataFrame) -> DataFrame:
    """Count rows and estimate distinct units and cycles, per UTC month and overall (period `all`).

    The table is scanned once: the overall figures come from merging the monthly sketches.
    """
    monthly_sketches = (
        log.filter(has_cycle_key())
        .groupBy(trunc(utc_date("received_at"), "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("unit", _SKETCH_BITS).alias("units"),
            theta_sketch_agg(xxhash64("unit", "time"), _SKETCH_BITS).alias("cycles"),
        )
        .select(
            date_format("month", "yyyy-MM").alias("period"), "n_rows", "units", "cycles"
        )
    )
    overall_sketches = monthly_sketches.agg(
        lit("all"),
        zeroifnull(F.sum("n_rows")),
        theta_union_agg("units", _SKETCH_BITS),
        theta_union_agg("cycles", _SKETCH_BITS),
    )
    return monthly_sketches.union(overall_sketches).withColumns(
        {
            sketch_col: theta_sketch_estimate(sketch_col)
            for sketch_col in ("units", "cycles")
        }
    )


def _count_values(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each `value` per `dataset` and channel. Nulls get a count of 0.

    Sensor readings have low precision, so this single pass produces a table much smaller than the
    input, from which all exact statistics can be derived.
    """
    readings = [
        pad_missing_channels(unpivot_readings(get_latest_deliveries(log))).withColumn(
            "log_no", lit(log_index)
        )
        for log_index, log in enumerate(logs.values())
    ]
    return materialize(
        reduce(DataFrame.union, readings)
        .groupBy("log_no", "position", "value")
        .agg(count("value").alias("n"))
        .select(
            lit(list(logs))[col("log_no")].alias("dataset"), "position", "value", "n"
        )
    )


def _compute_moments_from_counts(value_counts: DataFrame) -> DataFrame:
    partial_moments = value_counts.selectExpr(
        "*",
        "value AS mean",
        "0D AS variance",
        "value AS min_value",
        "value AS max_value",
    )
    return pool_moments(partial_moments, ["dataset"])


def _compute_ks_distances(value_counts: DataFrame) -> DataFrame:
    """Compute the maximum absolute difference between the training and service CDFs per channel position."""
    pivoted_counts = value_counts.groupBy("position", "value").agg(
        *[
            expr(f"sum(if(dataset = '{name}', n, 0)) AS {name}")
            for name in ("train", "service")
        ]
    )
    cdf_diff = (
        "try_divide(train_before + train, train_overall)"
        " - try_divide(service_before + service, service_overall)"
    )
    return (
        with_running_totals(
            pivoted_counts, ["position"], ["value"], {"train": "sum", "service": "sum"}
        )
        .groupBy("position")
        .agg(expr(f"max(abs({cdf_diff})) AS ks_distance"))
    )
