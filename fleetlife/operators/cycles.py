"""Deduplication of the delivery log to one current row per cycle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.numeric import finite_or_null
from fleetlife.operators.groups import deduplicate_by_version
from fleetlife.schema import CHANNELS, cycle_key, version_key


def has_cycle_key() -> Column:
    """Return a predicate that is true when both `unit` and `time` are non-null."""
    return expr("unit IS NOT NULL AND time IS NOT NULL")


def get_latest_deliveries(log: DataFrame) -> DataFrame:
    """Return the latest delivery per cycle. It replaces the whole row, so it can null out a reading."""
    return deduplicate_by_version(
        log.filter(has_cycle_key()), cycle_key(log), *version_key(log)
    )


def get_current_cycles(log: DataFrame) -> DataFrame:
    """Select the key, version and readings from `get_latest_deliveries`, nulling non-finite readings."""
    readings = [f"{finite_or_null(channel)} AS {channel}" for channel in CHANNELS]
    return get_latest_deliveries(log).selectExpr(
        *cycle_key(log), *version_key(log), *readings
    )


def get_distinct_cycle_keys(log: DataFrame) -> DataFrame:
    """Return the distinct keys of all delivered cycles, regardless of their readings."""
    return log.filter(has_cycle_key()).select(cycle_key(log)).distinct()


def unpivot_readings(
    df: DataFrame, id_cols: Sequence[str] = (), channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Unpivot to one row per reading, with its `position` in `channels` and a finite or null `value`.

    Grouping by a small integer is much cheaper than by a string; `get_channel_name` restores the name.
    """
    readings = df.selectExpr(
        *id_cols, f"posexplode(array({', '.join(channels)})) AS (position, value)"
    )
    return readings.withColumn("value", expr(finite_or_null("value")))


def get_channel_name(channels: Sequence[str] = CHANNELS) -> Column:
    """Return an expression that maps `position` to its channel name."""
    return expr(f"array({', '.join(map(repr, channels))})[position]")


def pad_missing_channels(readings: DataFrame) -> DataFrame:
    """Add a null row per position so that aggregates include every channel, even for empty input."""
    null_rows = readings.sparkSession.range(0, len(CHANNELS), 1, 1).selectExpr(
        "int(id) AS position"
    )
    return readings.unionByName(null_rows, allowMissingColumns=True)
