"""Detect per-engine sensor faults: stuck readings and spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit

from fleetlife.functions import trailing
from fleetlife.functions.numeric import is_finite
from fleetlife.operators.cycles import get_channel_name, has_cycle_key
from fleetlife.operators.history import with_lagged_rows
from fleetlife.operators.ordering import with_running_totals
from fleetlife.operators.scaling import Scaler
from fleetlife.schema import NON_FLAT_SENSORS, SENSORS, cycle_key, engine_key

_READING = "readings[position]"


def find_stuck_runs(
    telemetry: DataFrame, sensors: Sequence[str] = NON_FLAT_SENSORS, min_rows: int = 10
) -> DataFrame:
    """Find maximal runs of at least `min_rows` identical consecutive readings. A null ends a run.

    To limit shuffle size, the first `min_rows - 1` rows of each run are filtered out. The first remaining
    row holds the run's start time, which is forward-filled to the rest regardless of run length.
    """
    engine_cols = engine_key(telemetry)
    is_stuck = " AND ".join(
        f"value = {trailing.lag(_READING, offset)}" for offset in range(min_rows)
    )
    start_time_expr = (
        f"if(value = {trailing.lag(_READING, min_rows)},"
        f" NULL, {trailing.lag('time', min_rows - 1)})"
    )
    stuck_readings = (
        _explode_sensor_windows(telemetry, sensors, min_rows)
        .filter(is_stuck)
        .filter(is_finite("value"))
        .selectExpr(
            *engine_cols, "position", "time", "value", f"{start_time_expr} AS start"
        )
    )
    return (
        with_running_totals(
            stuck_readings, [*engine_cols, "position"], ["time"], {"start": "max"}
        )
        .groupBy(
            *engine_cols,
            get_channel_name(sensors).alias("sensor"),
            coalesce("start", "start_before").alias("start_time"),
        )
        .agg(
            F.max("time").alias("end_time"),
            (count("*") + min_rows - 1).alias("n_rows"),
            F.max("value").alias("value"),
        )
    )


def detect_spikes(
    telemetry: DataFrame, scaler: Scaler, window_size: int = 5, threshold: float = 4.0
) -> DataFrame:
    """Find readings whose z-score is more than `threshold` from the mean of the previous `window_size` rows."""
    scale = lit([scaler[sensor].scale for sensor in SENSORS])[col("position")]
    return (
        _explode_sensor_windows(telemetry, SENSORS, window_size)
        .withColumn(
            "jump", expr(trailing.diff_from_prior_mean(_READING, window_size)) / scale
        )
        .filter((F.abs("jump") > threshold) & is_finite("jump"))
        .select(
            *cycle_key(telemetry),
            get_channel_name(SENSORS).alias("sensor"),
            "value",
            "jump",
        )
    )


def _explode_sensor_windows(
    telemetry: DataFrame, sensors: Sequence[str], lookback: int
) -> DataFrame:
    """Return one row per deduplicated cycle and sensor, exploding only after the shuffle and window."""
    with_readings = telemetry.filter(has_cycle_key()).withColumn(
        "readings", array(*sensors)
    )
    windows = with_lagged_rows(
        with_readings, engine_key(telemetry), ["time", "readings"], lookback
    )
    return windows.selectExpr("*", "posexplode(readings) AS (position, value)")
