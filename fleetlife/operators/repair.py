"""Forward-fill imputation of missing readings per engine."""

from pyspark.sql import DataFrame

from fleetlife.functions.numeric import finite_or_null
from fleetlife.operators.cycles import has_cycle_key
from fleetlife.operators.groups import join_facts
from fleetlife.operators.history import BLOCK, LANE, partition_with_overlap
from fleetlife.operators.ordering import with_running_totals
from fleetlife.schema import CHANNELS, SENSORS, cycle_key, engine_key
from fleetlife.sources.scratch import materialize


def fill_forward(log: DataFrame) -> DataFrame:
    """Return the current cycles with nulls forward-filled from the engine's last valid reading, if any.

    `filled` counts the imputed channels, `sensors_filled` flags whether any of them is a sensor, and
    `oldest_fill` is the maximum age, in cycles, of a fill value. No task needs an engine's full
    history: each time block is filled from its own rows, then from the last readings of earlier blocks.
    """
    key_cols = cycle_key(log)
    blocks = materialize(_fill_within_blocks(log))
    merged_ages = (
        "zip_with(ages, earlier, (age, reading) -> coalesce(age, time - reading.time))"
    )
    filled_df = join_facts(
        blocks, _get_prior_block_readings(blocks), [*engine_key(log), BLOCK], "left"
    ).selectExpr(
        *key_cols,
        *(
            f"coalesce({c}, earlier[{position}].value) AS {c}"
            for position, c in enumerate(CHANNELS)
        ),
        f"if(earlier IS NULL, ages, {merged_ages}) AS ages",
    )
    sensor_ages = ", ".join(f"ages[{CHANNELS.index(sensor)}]" for sensor in SENSORS)
    return filled_df.selectExpr(
        *key_cols,
        *CHANNELS,
        "size(filter(ages, age -> age > 0)) AS filled",
        f"greatest(0, {sensor_ages}) > 0 AS sensors_filled",
        "greatest(0, array_max(ages)) AS oldest_fill",
    )


def _fill_within_blocks(log: DataFrame) -> DataFrame:
    """Forward-fill the current cycles within each block, adding the readings' `ages` in channel order."""
    engine_cols = engine_key(log)
    block_window = (
        f"PARTITION BY {', '.join(engine_cols)}, {LANE}, {BLOCK} ORDER BY time"
    )
    cumulative_window = f"OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
    age_exprs = ", ".join(
        f"time - last(if({c} IS NULL, NULL, time), true) {cumulative_window}"
        for c in CHANNELS
    )
    return (
        partition_with_overlap(log.filter(has_cycle_key()), engine_cols, depth=0)
        .selectExpr(
            *cycle_key(log),
            LANE,
            BLOCK,
            *(f"{finite_or_null(c)} AS {c}" for c in CHANNELS),
        )
        .selectExpr(
            *cycle_key(log),
            BLOCK,
            f"lead(time) OVER ({block_window}) IS NULL AS is_last",
            f"array({age_exprs}) AS ages",
            *(f"last({c}, true) {cumulative_window} AS {c}" for c in CHANNELS),
        )
    )


def _get_prior_block_readings(blocks: DataFrame) -> DataFrame:
    """Return the time and value of each channel's last reading before each block, for multi-block engines."""
    engine_cols = engine_key(blocks)
    last_rows = blocks.filter("is_last")
    multi_block_engines = (
        last_rows.groupBy(engine_cols).count().filter("count > 1").select(engine_cols)
    )
    reading_exprs = [
        f"if({c} IS NULL, NULL, struct(time - ages[{position}] AS time, {c} AS value)) AS {c}"
        for position, c in enumerate(CHANNELS)
    ]
    last_readings = materialize(
        join_facts(last_rows, multi_block_engines, engine_cols).selectExpr(
            *engine_cols, BLOCK, *reading_exprs
        )
    )
    prior_readings = with_running_totals(
        last_readings, engine_cols, [BLOCK], dict.fromkeys(CHANNELS, "max")
    )
    prior_cols = ", ".join(f"{c}_before" for c in CHANNELS)
    return prior_readings.selectExpr(
        *engine_cols, BLOCK, f"array({prior_cols}) AS earlier"
    )
