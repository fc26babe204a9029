"""DuckDB SQL for the final output tables of the queries in `streams`."""

from fleetlife.queries.common_sql import (
    FAILURE_CTE,
    LINES_CTE,
    expand_template,
    build_readings_cte,
)
from fleetlife.queries.features_sql import FIT_SCALER
from fleetlife.schema import CHANNELS

_DELIVERIES_CTE = """
    deliveries AS (
        SELECT DISTINCT ON (reading_id) *, make_timestamp(epoch_us(received_at)) AS utc
        FROM service_cycles WHERE unit IS NOT NULL AND time IS NOT NULL
    )"""

INGESTED_TEXT = f"""
    WITH {LINES_CTE}
    SELECT source, kind, unit, time, line_no, {expand_template("#", CHANNELS)} FROM accepted_lines
    QUALIFY row_number() OVER (PARTITION BY source, kind, unit, time ORDER BY line_no DESC) = 1"""

CURRENT_SCALER = f"SELECT * EXCLUDE (position) FROM ({FIT_SCALER})"

UNIT_STATUS = f"""
    WITH {_DELIVERIES_CTE}
    SELECT unit, count(DISTINCT time) AS cycles, max(time) AS last_time,
           last(reading_id ORDER BY time, reading_id) AS last_reading_id, max(utc)::date AS last_day,
           max(utc) < (SELECT max(utc) FROM deliveries) - INTERVAL 7 DAY AS is_silent
    FROM deliveries GROUP BY unit"""

DAILY_DRIFT = f"""
    WITH {_DELIVERIES_CTE}, {build_readings_cte("deliveries")}
    SELECT utc::date AS day, channel, count(*) AS n, avg((value - mean) / scale) AS mean_z,
           max(abs(value - mean) / scale) AS max_abs_z
    FROM deliveries_readings JOIN saved_scaler USING (channel) WHERE isfinite(value) GROUP BY ALL"""

LOW_RUL_ALERTS = """
    SELECT model, unit, time, forecast_id, predicted_rul,
           count(DISTINCT time) OVER (PARTITION BY model, unit) AS low_cycles
    FROM forecast_log
    WHERE unit IS NOT NULL AND time IS NOT NULL AND isfinite(predicted_rul) AND predicted_rul <= 30
    QUALIFY row_number() OVER (PARTITION BY model, unit ORDER BY time, forecast_id) = 1"""

WEEKLY_ERRORS = f"""
    WITH {FAILURE_CTE}, residuals AS (
        SELECT DISTINCT ON (forecast_id) model, last_time - time - predicted_rul AS residual,
               date_trunc('week', make_timestamp(epoch_us(scored_at)))::date AS week_start
        FROM forecast_log JOIN failure USING (unit, time) WHERE isfinite(predicted_rul)
    )
    SELECT model, week_start, count(*) AS n, avg(abs(residual)) AS mae,
           sqrt(avg(residual ** 2)) AS rmse, avg(residual) AS bias
    FROM residuals GROUP BY ALL"""
