"""DuckDB SQL equivalents of the queries in `quality`."""

from fleetlife.queries.common_sql import FAILURE_CTE, LINES_CTE, SERVICE_CTE, TRUTH_CTE
from fleetlife.schema import NON_FLAT_SENSORS, SENSORS

_STDDEV_EXPR = "CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END"

AUDIT_TELEMETRY_FILES = f"""
    WITH {LINES_CTE}, counts AS (
        SELECT source, kind, count(*) AS n_lines,
               count(*) FILTER (status = 'blank') AS blank,
               count(*) FILTER (status = 'too_many_fields') AS too_many_fields,
               count(*) FILTER (status = 'bad_key') AS bad_key,
               count(*) FILTER (status = 'bad_number') AS bad_number,
               count(*) FILTER (status = 'accepted') AS accepted,
               count(*) FILTER (status = 'accepted' AND len(fields) < 26) AS padded
        FROM lines GROUP BY ALL
    ), keys AS (
        SELECT source, kind, count(DISTINCT unit) AS units, count(DISTINCT (unit, time)) AS cycles
        FROM accepted_lines GROUP BY ALL
    )
    SELECT counts.*, coalesce(units, 0) AS units, accepted - coalesce(cycles, 0) AS superseded
    FROM counts LEFT JOIN keys USING (source, kind)"""

AUDIT_TRUTH_FILES = f"""
    WITH {LINES_CTE}, {TRUTH_CTE},
    tested AS (SELECT DISTINCT source, unit FROM accepted_lines WHERE kind = 'test'),
    counts AS (
        SELECT s.source, s.source IN (SELECT source FROM rul_texts) AS has_truth_file,
            (SELECT count(*) FROM tested t WHERE t.source = s.source) AS test_units,
            (SELECT count(final_rul) FROM truth t WHERE t.source = s.source) AS truth_values,
            (SELECT count(*) - count(final_rul) FROM truth t WHERE t.source = s.source) AS bad_values,
            (SELECT count(final_rul) FROM truth t JOIN tested USING (source, unit)
             WHERE t.source = s.source) AS matched
        FROM (SELECT source FROM lines WHERE kind = 'test' UNION SELECT source FROM rul_texts) s
    )
    SELECT *, test_units - matched AS units_without_truth,
           truth_values - matched AS values_without_unit
    FROM counts"""

AUDIT_UNIT_HISTORIES = """
    WITH arrivals AS (
        SELECT unit, time, count(*) AS copies, count(DISTINCT reading_id) AS ids,
               min(received_at) AS arrival
        FROM service_cycles WHERE unit IS NOT NULL AND time IS NOT NULL GROUP BY ALL
    ), marked AS (
        SELECT *, time - lag(time) OVER (PARTITION BY unit ORDER BY time) - 1 AS gap,
               arrival > min(arrival) OVER (PARTITION BY unit ORDER BY time DESC) AS late
        FROM arrivals
    )
    SELECT unit, sum(copies)::bigint AS n_rows, sum(copies - ids)::bigint AS repeated_rows,
           count(*) AS cycles, (sum(ids) - count(*))::bigint AS corrections,
           min(time) AS first_time, max(time) AS last_time,
           coalesce(sum(gap), 0)::bigint AS missing_cycles, coalesce(max(gap), 0) AS longest_gap,
           count(*) FILTER (late) AS late_cycles
    FROM marked GROUP BY unit"""

AUDIT_FAILURE_LOGS = """
    SELECT unit,
           CASE WHEN failed_at IS NULL THEN 'no_event' WHEN count(time) = 0 THEN 'no_log'
                WHEN closed_at IS NULL THEN 'open' ELSE 'closed' END AS status,
           count(DISTINCT time) AS cycles,
           cycles - count(DISTINCT time) FILTER (coalesce(received_at <= failed_at, true)) AS late_cycles,
           count(DISTINCT time) FILTER (received_at > closed_at) AS changed_after_close,
           max(time) - max(time) FILTER (received_at <= failed_at) AS label_shift
    FROM (FROM failure_cycles WHERE unit IS NOT NULL AND time IS NOT NULL)
    FULL JOIN (SELECT DISTINCT * FROM failure_events) USING (unit)
    GROUP BY unit, failed_at, closed_at"""

DATASET_STATISTICS = f"""
    WITH {FAILURE_CTE}, {SERVICE_CTE}
    SELECT dataset, channel, count(DISTINCT unit) AS units, count(*) AS cycles,
           count(*) - count(value) AS missing, min(value) AS min_value, max(value) AS max_value,
           favg(value) AS mean, median(value) AS median, {_STDDEV_EXPR} AS std
    FROM (SELECT 'failure' AS dataset, * FROM failure_readings
          UNION ALL SELECT 'service', * FROM service_readings)
    GROUP BY ALL"""

SENSOR_TRACES = f"""
    WITH {FAILURE_CTE}
    SELECT unit, time, channel AS sensor, value FROM failure_readings
    WHERE unit IN (1, 15, 70) AND channel IN ('s2', 's5')"""

WEAR_CURVES = f"""
    WITH {FAILURE_CTE}
    SELECT channel AS sensor, last_time - time AS rul, count(*) AS n, favg(value) AS mean,
           min(value) AS min_value, max(value) AS max_value, {_STDDEV_EXPR} AS std
    FROM failure_readings WHERE channel IN {SENSORS} AND value IS NOT NULL GROUP BY ALL"""

SENSOR_SUITABILITY = f"""
    WITH {FAILURE_CTE}, lives AS (
        SELECT channel, if(min(value) = max(value), 0, corr(value, time)) AS trend,
               first(value ORDER BY time) AS at_start, last(value ORDER BY time) AS at_end
        FROM failure_readings WHERE channel IN {SENSORS} AND value IS NOT NULL
        GROUP BY channel, unit HAVING count(*) >= 10
    )
    SELECT channel AS sensor, count(*) AS units, avg(trend) AS mean_trend,
           abs(sum(trend)) / nullif(sum(abs(trend)), 0) AS agreement,
           exp(-stddev_pop(at_end) / nullif(avg(abs(at_end - at_start)), 0)) AS prognosability
    FROM lives GROUP BY channel"""

SENSOR_DRIFT = f"""
    WITH {FAILURE_CTE}, {SERVICE_CTE}, pooled AS (
        SELECT channel, value, value AS t, NULL AS s FROM failure_readings
        UNION ALL SELECT channel, value, NULL, value FROM service_readings
    ), shares AS (
        SELECT *, count(t) OVER upto / nullif(count(t) OVER whole, 0)
                  - count(s) OVER upto / nullif(count(s) OVER whole, 0) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY channel), upto AS (PARTITION BY channel ORDER BY value)
    )
    SELECT channel, count(t) AS n_train, count(s) AS n_service,
           (favg(s) - favg(t)) / if(min(t) = max(t), 1, stddev_pop(t)) AS mean_shift,
           max(abs(gap)) AS ks_distance,
           CASE WHEN count(gap) > 0 THEN min(t) = max(t) AND min(value) < max(value) END AS left_flat
    FROM shares GROUP BY channel"""

STUCK_SENSORS = f"""
    WITH {SERVICE_CTE}, changes AS (
        SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY unit, channel ORDER BY time)
                  AS changed
        FROM service_readings WHERE channel IN {NON_FLAT_SENSORS}
    ), runs AS (
        SELECT *, sum(changed::int) OVER (PARTITION BY unit, channel ORDER BY time) AS run FROM changes
    )
    SELECT unit, channel AS sensor, min(time) AS start_time, max(time) AS end_time,
           count(*) AS n_rows, min(value) AS value
    FROM runs WHERE value IS NOT NULL GROUP BY unit, channel, run HAVING count(*) >= 10"""

SENSOR_SPIKES = f"""
    WITH {SERVICE_CTE}, scaled AS (
        SELECT *, (value - mean) / scale AS z FROM service_readings JOIN saved_scaler USING (channel)
    )
    SELECT unit, time, channel AS sensor, value, z - avg(z) OVER recent AS jump
    FROM scaled WHERE channel IN {SENSORS}
    WINDOW recent AS (PARTITION BY unit, channel ORDER BY time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(z) OVER recent = 5 AND abs(jump) > 4"""

LIFETIME_SURVIVAL = f"""
    WITH {FAILURE_CTE}, {SERVICE_CTE}, ages AS (
        SELECT last_time AS age, sum(has_failed)::bigint AS failed,
               (sum(count(*)) OVER (ORDER BY last_time DESC))::bigint AS at_risk
        FROM (SELECT unit, last_time, 1 AS has_failed FROM failure
              UNION SELECT unit, last_time, 0 FROM service)
        GROUP BY last_time
    )
    SELECT age, at_risk, failed, product(1 - failed / at_risk) OVER (ORDER BY age) AS survival
    FROM ages WHERE failed > 0"""
