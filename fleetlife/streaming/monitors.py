"""Streaming aggregations that keep state in Spark's state store and upsert changed rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_micros,
)

from fleetlife.functions.dates import utc_date, utc_week_start
from fleetlife.functions.numeric import is_finite
from fleetlife.operators.cycles import (
    get_channel_name,
    get_distinct_cycle_keys,
    has_cycle_key,
    unpivot_readings,
)
from fleetlife.operators.labels import with_rul
from fleetlife.operators.maintenance import WARNING_RUL
from fleetlife.operators.scaling import Scaler
from fleetlife.sources.keyed_table import KeyedTable, ranges_covering
from fleetlife.sources.scratch import materialize
from fleetlife.streaming.job import StreamJob

_ERROR_SUMS_SCHEMA = "model string, week_start date, batch_id bigint, n bigint, absolute double, squared double, signed double"


class Monitor(StreamJob):
    """A streaming aggregation whose output conforms to `schema` and is unique on `key`."""

    output_mode = "update"
    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class UnitStatus(Monitor):
    """Tracks each unit's cycle count and latest cycle from deliveries, and flags inactive units.

    Inactivity is measured relative to the fleet's latest delivery, so it is computed at read time.
    """

    schema = "unit bigint, cycles bigint, last_time bigint, last_reading_id bigint, heard_at timestamp"
    key = ("unit",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_threshold: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, folder)
        self._silence = idle_threshold

    def transform(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.filter(has_cycle_key()).select(
            "unit", "time", "reading_id", "received_at"
        )
        latest_reading = F.max(struct("time", "reading_id"))
        return (
            _with_first_occurrences(deliveries, ["unit", "time"])
            .groupBy("unit")
            .agg(
                count_if("is_first").alias("cycles"),
                latest_reading["time"].alias("last_time"),
                latest_reading["reading_id"].alias("last_reading_id"),
                F.max("received_at").alias("heard_at"),
            )
        )

    def result(self) -> DataFrame:
        status_df = self.table.read()
        last_seen_micros = unix_micros("heard_at")
        idle_micros = status_df.agg(F.max(last_seen_micros)).scalar() - last_seen_micros
        return status_df.withColumns(
            {
                "last_day": utc_date("heard_at"),
                "is_silent": idle_micros > self._silence // timedelta(microseconds=1),
            }
        ).drop("heard_at")


class DailyDrift(Monitor):
    """Aggregates z-scores of deduplicated deliveries per UTC day and channel, using a saved scaler."""

    schema = "day date, channel string, n bigint, mean_z double, max_abs_z double"
    key = ("day", "channel")

    def __init__(self, spark: SparkSession, folder: str, scaler: Scaler):
        super().__init__(spark, folder)
        self._scaler = scaler

    def transform(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.filter(has_cycle_key()).dropDuplicates(["reading_id"])
        scaled_df = self._scaler.transform(deliveries).withColumn(
            "day", utc_date("received_at")
        )
        return (
            unpivot_readings(scaled_df, ["day"])
            .filter("value IS NOT NULL")
            .groupBy("day", "position")
            .agg(
                count("*").alias("n"),
                avg("value").alias("mean_z"),
                F.max(F.abs("value")).alias("max_abs_z"),
            )
            .withColumn("channel", get_channel_name())
        )


class LowRulAlerts(Monitor):
    """Keeps one alert per model and unit, for its earliest forecast at or below `threshold`."""

    schema = (
        "model string, unit bigint, time bigint, forecast_id bigint, predicted_rul double, "
        "low_cycles bigint"
    )
    key = ("model", "unit")

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = WARNING_RUL
    ):
        super().__init__(spark, folder)
        self._threshold = threshold

    def transform(self, stream: DataFrame) -> DataFrame:
        is_low = is_finite("predicted_rul") & (col("predicted_rul") <= self._threshold)
        return (
            _with_first_occurrences(
                stream.filter(has_cycle_key() & is_low), ["model", "unit", "time"]
            )
            .groupBy("model", "unit")
            .agg(
                F.min(struct("time", "forecast_id", "predicted_rul")).alias("first"),
                count_if("is_first").alias("low_cycles"),
            )
            .select("model", "unit", "first.*", "low_cycles")
        )


class WeeklyErrors(StreamJob):
    """Computes weekly forecast error metrics per model, for cycles of engines known to have failed.

    Labels are materialized once, range-partitioned by unit, and a batch scans only the ranges it needs.
    Partial sums are keyed by batch ID, so a replayed batch overwrites its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str, failure_log: DataFrame):
        super().__init__(spark, folder)
        self._sums = KeyedTable(
            spark,
            f"{folder}/sums",
            _ERROR_SUMS_SCHEMA,
            ["model", "week_start", "batch_id"],
        )
        labels = with_rul(get_distinct_cycle_keys(failure_log), failure_log).select(
            "unit", "time", "rul"
        )
        self._labels = materialize(labels.orderBy("unit", "time"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            has_cycle_key() & is_finite("predicted_rul")
        ).dropDuplicates(["forecast_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        forecasts = materialize(batch_df)
        residual = col("rul") - col("predicted_rul")
        # Force a sort-merge join: sorted labels compress so well that Spark's file size estimate
        # would lead it to broadcast millions of rows.
        labels = self._labels.filter(ranges_covering(forecasts, "unit")).hint("merge")
        self._sums.upsert(
            forecasts.join(labels, ["unit", "time"])
            .groupBy("model", utc_week_start("scored_at").alias("week_start"))
            .agg(
                lit(batch_id).alias("batch_id"),
                count("*").alias("n"),
                F.sum(F.abs(residual)).alias("absolute"),
                F.sum(residual * residual).alias("squared"),
                F.sum(residual).alias("signed"),
            )
        )

    def result(self) -> DataFrame:
        return (
            self._sums.read()
            .groupBy("model", "week_start")
            .agg(
                expr("sum(n) AS n"),
                expr("sum(absolute) / sum(n) AS mae"),
                expr("sqrt(sum(squared) / sum(n)) AS rmse"),
                expr("sum(signed) / sum(n) AS bias"),
            )
        )


def _with_first_occurrences(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return all rows, plus a copy of each key's first occurrence flagged with `is_first`.

    Structured Streaming does not support distinct counts, so callers count the flagged rows instead.
    """
    first_occurrences = stream.dropDuplicates(key_cols).withColumn(
        "is_first", lit(True)
    )
    return stream.withColumn("is_first", lit(False)).unionByName(first_occurrences)
