"""Column groups, key columns and table schemas.

A *unit* is an engine and *time* is its cycle number. Every cycle has 24 *channels*: three
operating settings and 21 sensors. *RUL* is remaining useful life, in cycles. A *log* holds raw
records as received, so it may contain duplicates or corrections; a *cycles* table is deduplicated.
"""

from pyspark.sql import DataFrame

SETTINGS = ("op1", "op2", "op3")
SENSORS = tuple(f"s{number}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

# Sensors with zero variance in the deployed model's training data.
FLAT_SENSORS = ("s1", "s5", "s10", "s16", "s18", "s19")
NON_FLAT_SENSORS = tuple(sensor for sensor in SENSORS if sensor not in FLAT_SENSORS)

SEED = 42

READINGS_SCHEMA = ", ".join(f"{channel} double" for channel in CHANNELS)
DELIVERIES_SCHEMA = f"reading_id bigint, unit bigint, time bigint, {READINGS_SCHEMA}, received_at timestamp"
FORECASTS_SCHEMA = (
    "forecast_id bigint, model string, unit bigint, time bigint, predicted_rul double, "
    "scored_at timestamp"
)
TRUTH_SCHEMA = "unit bigint, final_rul bigint"
FAILURE_EVENTS_SCHEMA = "unit bigint, failed_at timestamp, closed_at timestamp"
TEXT_LINES_SCHEMA = "source string, kind string, line_no bigint, line string"
TRUTH_TEXTS_SCHEMA = "source string, content string"
# A deployed scaler requires only channel, mean and scale; omitted columns are read as null.
SCALER_SCHEMA = (
    "channel string, position int, n bigint, mean double, scale double, is_flat boolean"
)
TREES_SCHEMA = (
    "tree_id bigint, split_feature array<int>, split_threshold array<double>, "
    "left_child array<int>, right_child array<int>, node_value array<double>, "
    "node_weight array<bigint>, node_impurity array<double>"
)


def engine_key(df: DataFrame) -> list[str]:
    """Return the engine key columns, including `source` if present, as unit numbers restart per source."""
    return ["source", "unit"] if "source" in df.columns else ["unit"]


def cycle_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify one cycle of one engine."""
    return [*engine_key(df), "time"]


def version_key(df: DataFrame) -> list[str]:
    """Return the version columns (ingestion ID or line number), which are highest in a cycle's latest record.

    A DataFrame without a version column is assumed to have one row per cycle.
    """
    return [column for column in ("reading_id", "line_no") if column in df.columns]
