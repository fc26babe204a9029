"""Conversion of predicted RUL to calendar due dates, based on each engine's usage rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    unix_micros,
    weekday,
    when,
)

from fleetlife.functions.dates import SECONDS_PER_DAY
from fleetlife.operators.cycles import has_cycle_key
from fleetlife.operators.groups import join_group_facts
from fleetlife.operators.history import with_lagged_rows
from fleetlife.operators.quantiles import compute_exact_medians
from fleetlife.sources.scratch import materialize

_MICROS_PER_SECOND = 1e6


def estimate_due_dates(latest_predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Estimate the UTC due date of each unit with a prediction, and count the units due that week.

    A cycle's arrival time is that of its first delivery. `seconds_per_cycle` is the median over an engine's
    adjacent cycles, which is robust to late deliveries. The due date is null unless that median is positive.
    """
    first_arrival = F.min(unix_micros("received_at")).alias("arrived")
    arrivals = materialize(
        log.filter(has_cycle_key()).groupBy("unit", "time").agg(first_arrival)
    )
    lagged = with_lagged_rows(arrivals, ["unit"], ["time", "arrived"], 1).filter(
        "previous1 IS NOT NULL"
    )
    interval = (
        expr("arrived - previous1.arrived")
        / _MICROS_PER_SECOND
        / expr("time - previous1.time")
    )
    medians = compute_exact_medians(
        lagged.groupBy("unit", interval.alias("value")).agg(count("*").alias("n")),
        ["unit"],
    )

    due_seconds = col("arrived") / _MICROS_PER_SECOND + col("predicted_rul") * col(
        "median"
    )
    due_day = when(
        col("median") > 0, floor(due_seconds / SECONDS_PER_DAY).try_cast("int")
    )
    due_dates = materialize(
        latest_predictions.join(arrivals, ["unit", "time"])
        .join(medians, "unit", "left")
        .select(
            "unit",
            col("time").alias("scored_time"),
            "predicted_rul",
            col("median").alias("seconds_per_cycle"),
            date_from_unix_date(due_day).alias("due_date"),
        )
        .withColumn("week_start", date_sub("due_date", weekday("due_date")))
    )
    weekly_counts = due_dates.groupBy("week_start").agg(count("*").alias("week_units"))
    joined = join_group_facts(
        due_dates, weekly_counts, ["week_start"], spread=["unit"], how="left"
    )
    return joined.select(*due_dates.columns, "week_units")
