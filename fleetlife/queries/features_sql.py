"""DuckDB SQL equivalents of the queries in `features`.

Each statement has a fixed schema, so those using training features assume the default set of flat sensors.
"""

from fleetlife.queries import common_sql as sql
from fleetlife.queries.common_sql import (
    FAILURE_CTE,
    FEATURES,
    SERVICE_CTE,
    expand_template,
)
from fleetlife.schema import CHANNELS, NON_FLAT_SENSORS, SENSORS

TRAINING_FEATURES_CTE = f"{FAILURE_CTE}, {sql.build_self_scaled_cte('failure')}, {sql.build_complete_cycles_cte()}"
SCORING_FEATURES_CTE = f"{SERVICE_CTE}, {sql.build_deployed_scaled_cte('service')}, {sql.build_complete_cycles_cte()}"

LABEL_RUL = f"""
    WITH {FAILURE_CTE} SELECT unit, time, last_time AS lifetime, last_time - time AS rul FROM failure"""

ATTACH_TRUTH = f"""
    WITH {SERVICE_CTE}
    SELECT unit, time, last_time, final_rul + last_time - time AS true_rul
    FROM service LEFT JOIN service_truth USING (unit)"""

FIT_SCALER = f"""
    WITH {FAILURE_CTE}
    SELECT channel, list_position({list(CHANNELS)}, channel) - 1 AS position, count(value) AS n,
           if(min(value) = max(value), min(value), favg(value)) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM failure_readings GROUP BY channel"""

STANDARDIZE = f"""
    WITH {SERVICE_CTE}, {sql.build_deployed_scaled_cte("service")}
    SELECT unit, time, {expand_template("#", CHANNELS)} FROM scaled"""

FLAT_SENSORS = f"""
    WITH {FAILURE_CTE}, {sql.build_self_scaled_cte("failure")}, {sql.build_readings_cte("scaled")}
    SELECT channel AS sensor, count(raw.value) AS n, stddev_samp(raw.value) AS raw_std,
           stddev_samp(z.value) AS scaled_std, coalesce(scaled_std < 0.001, false) AS is_flat
    FROM failure_readings raw JOIN scaled_readings z USING (unit, time, channel)
    WHERE channel IN {SENSORS} GROUP BY channel"""

ROLLING_STATS = f"""
    WITH {SERVICE_CTE} SELECT unit, time, {sql.build_rolling_columns(SENSORS)} FROM service {sql.windows()}"""

SENSOR_TRENDS = f"""
    WITH {SERVICE_CTE} SELECT unit, time, {sql.build_trend_columns(NON_FLAT_SENSORS)} FROM service {sql.windows()}"""

ROLLING_PROFILES = f"""
    WITH {FAILURE_CTE}, {sql.build_self_scaled_cte("failure")}, {sql.build_readings_cte("scaled")}, profiles AS (
        SELECT *, {sql.build_rolling_columns(["value"])} FROM scaled_readings {sql.windows("unit, channel")}
    )
    SELECT channel AS sensor, unit, time, value, value_roll_mean AS roll_mean,
           value_roll_std AS roll_std
    FROM profiles WHERE channel IN {SENSORS}"""

INCOMPLETE_CYCLES = f"""
    WITH {SERVICE_CTE}, scaled AS (FROM service), {sql.build_complete_cycles_cte()}, counted AS (
        SELECT unit, time, row_number() OVER (PARTITION BY unit ORDER BY time) AS place,
               {expand_template("(# IS NULL)::int", CHANNELS, " + ")} AS null_channels
        FROM service
    )
    SELECT unit, time, CASE WHEN place < 5 THEN 'warm_up' WHEN null_channels > 0 THEN 'own_reading'
                            ELSE 'earlier_reading' END AS reason, null_channels
    FROM counted ANTI JOIN complete USING (unit, time)"""

ENGINEER_FEATURES = f"""
    WITH {TRAINING_FEATURES_CTE}
    SELECT unit, time, last_time - time AS rul, {expand_template("#", FEATURES)} FROM complete"""

PREPARE_SCORING = f"WITH {SCORING_FEATURES_CTE} SELECT unit, time, {expand_template('#', FEATURES)} FROM complete"

ASSEMBLE_FEATURES = f"""
    WITH {TRAINING_FEATURES_CTE}
    SELECT unit, time, last_time - time AS rul, [{expand_template("#", FEATURES)}] AS features FROM complete"""
