"""Remaining useful life (RUL) labels, from run-to-failure logs or separate ground truth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlife.operators.cycles import has_cycle_key
from fleetlife.operators.history import LANE, with_lane
from fleetlife.schema import engine_key


def get_last_times(log: DataFrame) -> DataFrame:
    """Return one row per engine with `last_time`, the maximum time in its log."""
    return (
        log.filter(has_cycle_key())
        .groupBy(engine_key(log))
        .agg(F.max("time").alias("last_time"))
    )


def with_rul(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add `last_time` and `rul` for engines that failed at the last cycle of their `log`.

    The label is linear and uncapped, and 0 at failure.
    """
    return _join_last_times(df, _get_last_times_by_lane(log)).withColumn(
        "rul", col("last_time") - col("time")
    )


def with_true_rul(df: DataFrame, log: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add `last_time` and `true_rul` for engines that failed `final_rul` cycles after their `log` ends.

    Rows of engines without ground truth are kept with a null label.
    """
    last_times = _get_last_times_by_lane(log).join(
        ground_truth, engine_key(log), "left"
    )
    return (
        _join_last_times(df, last_times)
        .withColumn("true_rul", col("final_rul") + (col("last_time") - col("time")))
        .drop("final_rul")
    )


def _get_last_times_by_lane(log: DataFrame) -> DataFrame:
    """Return each engine's overall `last_time`, replicated for every lane in which it has cycles."""
    engine_cols = engine_key(log)
    return (
        with_lane(log.filter(has_cycle_key()))
        .groupBy(*engine_cols, LANE)
        .agg(F.max("time").alias("last_time"))
        .withColumn(
            "last_time", F.max("last_time").over(Window.partitionBy(*engine_cols))
        )
    )


def _join_last_times(df: DataFrame, last_times: DataFrame) -> DataFrame:
    join_keys = [*engine_key(last_times), LANE]
    return with_lane(df).join(last_times, join_keys, "left").drop(LANE)
