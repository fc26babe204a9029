"""Channel statistics, z-score standardization and flat sensor detection."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from fleetlife.functions.numeric import (
    double_literal,
    population_variance,
    precise_mean,
    sample_std,
)
from fleetlife.operators.cycles import (
    get_channel_name,
    unpivot_readings,
    get_latest_deliveries,
    pad_missing_channels,
)
from fleetlife.operators.groups import join_group_facts
from fleetlife.schema import CHANNELS, SCALER_SCHEMA, SETTINGS
from fleetlife.sources.scratch import create_literal_table

# A sensor is flat if the sample standard deviation of its z-scores is strictly below this threshold.
FLAT_THRESHOLD = 1e-3


def compute_moments(readings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, population variance and range per group and position from `unpivot_readings` output."""
    return readings.groupBy(*group_cols, "position").agg(
        count("value").alias("n"),
        precise_mean("value").alias("mean"),
        population_variance("value").alias("variance"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def pool_moments(
    partial_moments: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge `compute_moments` results for disjoint sets of readings into the moments of their union.

    Means are pooled as offsets from an initial estimate to avoid catastrophic cancellation.
    """
    key_cols = [*group_cols, "position"]
    mean_estimates = partial_moments.groupBy(key_cols).agg(
        expr("try_divide(sum(n * mean), sum(n)) AS estimate")
    )
    mean_offset = "try_divide(sum(n * (mean - estimate)), sum(n))"
    second_moment = "try_divide(sum(n * (variance + pow(mean - estimate, 2))), sum(n))"
    is_constant = "min(min_value) = max(max_value)"
    return (
        join_group_facts(partial_moments, mean_estimates, key_cols, spread=["mean"])
        .groupBy(key_cols)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr(
                f"if({is_constant}, min(min_value), min(estimate) + {mean_offset}) AS mean"
            ),
            expr(
                f"if({is_constant}, 0D, abs({second_moment} - pow({mean_offset}, 2))) AS variance"
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def with_scaler_statistics(channel_moments: DataFrame) -> DataFrame:
    """Add `channel`, `scale`, `raw_std`, `scaled_std` and `is_flat` to per-channel moments.

    The scale is the population standard deviation, or 1 for a constant channel, which then scales to 0.
    Flatness is tested after scaling, so a sensor that varies only slightly is not flat. Settings
    are never flagged as flat.
    """
    variance = col("variance")
    is_sensor = col("position") >= len(SETTINGS)
    return (
        channel_moments.withColumns(
            {
                "channel": get_channel_name(),
                "scale": when(variance == 0, 1.0).otherwise(sqrt(variance)),
                "raw_std": sample_std("variance", "n"),
            }
        )
        .withColumn("scaled_std", col("raw_std") / col("scale"))
        .withColumn(
            "is_flat",
            is_sensor & coalesce(col("scaled_std") < FLAT_THRESHOLD, lit(False)),
        )
    )


def fit_statistics(log: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each channel's scaler statistics over the current cycles, for the whole log or per group."""
    readings = unpivot_readings(get_latest_deliveries(log), group_cols)
    return with_scaler_statistics(
        compute_moments(
            readings if group_cols else pad_missing_channels(readings), group_cols
        )
    )


def standardize_groups(
    df: DataFrame, statistics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Standardize readings to z-scores using per-group statistics."""
    scalers = statistics.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("position", "mean", "scale"))).alias("_scaler")
    )
    z_scores = f"zip_with(array({', '.join(CHANNELS)}), _scaler, (x, own) -> (x - own.mean) / own.scale)"
    return (
        join_group_facts(df, scalers, group_cols)
        .withColumn("_z", expr(z_scores))
        .withColumns(
            {
                channel: expr(f"_z[{position}]")
                for position, channel in enumerate(CHANNELS)
            }
        )
        .drop("_scaler", "_z")
    )


@dataclass(frozen=True)
class ChannelScale:
    """Fitted scaling parameters for one channel. `mean` and `scale` are None if it has no readings."""

    channel: str
    position: int
    n: int | None
    mean: float | None
    scale: float | None
    is_flat: bool | None


@dataclass(frozen=True)
class Scaler:
    """Immutable z-score scaler with statistics for all 24 channels, in channel order."""

    channels: tuple[ChannelScale, ...]

    @classmethod
    def fit(cls, log: DataFrame) -> "Scaler":
        """Fit on the finite readings of the log's current cycles."""
        return cls.from_table(fit_statistics(log))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load from a table with `channel`, `mean` and `scale`. Raise ValueError for missing or invalid channels."""
        rows = [row.asDict() for row in table.take(len(CHANNELS) + 1)]
        rows_by_channel = {row["channel"]: row for row in rows}
        if len(rows) != len(CHANNELS) or set(rows_by_channel) != set(CHANNELS):
            actual_channels = [row["channel"] for row in rows]
            raise ValueError(
                f"A scaler must list each of {CHANNELS} once, not {actual_channels}."
            )

        channels = []
        for position, name in enumerate(CHANNELS):
            n, mean, scale, is_flat = map(
                rows_by_channel[name].get, ("n", "mean", "scale", "is_flat")
            )
            if n != 0 and (
                None in (mean, scale) or not math.isfinite(mean) or not scale > 0
            ):
                raise ValueError(
                    f"The scaler gives {name} mean {mean} and scale {scale}."
                )
            channels.append(ChannelScale(name, position, n, mean, scale, is_flat))
        return cls(tuple(channels))

    @property
    def flat_sensors(self) -> tuple[str, ...]:
        """Names of the sensors that were flat in the data used to fit the scaler."""
        return tuple(entry.channel for entry in self.channels if entry.is_flat)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per channel, matching `SCALER_SCHEMA`."""
        return create_literal_table(spark, map(astuple, self.channels), SCALER_SCHEMA)

    def __getitem__(self, channel: str) -> ChannelScale:
        return self.channels[CHANNELS.index(channel)]

    def centred(self, channel: str) -> str:
        """Return a SQL expression that subtracts the fitted mean from a channel's column."""
        return f"({channel} - {double_literal(self[channel].mean)})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize readings to z-scores, leaving other columns and null readings unchanged."""
        z_scores = {
            c: f"{self.centred(c)} / {double_literal(self[c].scale)} AS {c}"
            for c in CHANNELS
        }
        return df.selectExpr(
            *[z_scores.get(column, f"`{column}`") for column in df.columns]
        )
