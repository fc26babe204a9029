"""DuckDB reference SQL for the queries in `evaluation`."""

from fleetlife.queries.common_sql import FAILURE_CTE, METRIC_COLUMNS, expand_template
from fleetlife.schema import CHANNELS

_FORECASTS_CTE = """
    forecasts AS (
        FROM forecast_log WHERE unit IS NOT NULL AND time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model, unit, time ORDER BY forecast_id DESC) = 1
            AND isfinite(predicted_rul)
    )"""

PAIRS_CTE = f"""
    WITH {FAILURE_CTE}, {_FORECASTS_CTE}, pairs AS (
        SELECT model, unit, time, last_time - time AS true_rul, predicted_rul AS pred_rul,
               true_rul - pred_rul AS residual, abs(residual) AS abs_error
        FROM forecasts JOIN failure USING (unit, time)
    )"""

_RANKING_CTE = f"""
    {PAIRS_CTE}, ranking AS (
        SELECT model, unit, count(*) AS n, avg(abs_error) AS mae,
               row_number() OVER (PARTITION BY model ORDER BY mae, unit) AS rank
        FROM pairs GROUP BY model, unit
    ), roles AS (
        SELECT model, unnest(['low', 'medium', 'high']) AS role,
               unnest([1, count(*) // 2 + 1, count(*)]) AS rank
        FROM ranking GROUP BY model
    )"""

ROW_ERRORS = f"""
    {PAIRS_CTE}
    SELECT *, min(true_rul) OVER (PARTITION BY model) AS line_min,
           max(true_rul) OVER (PARTITION BY model) AS line_max
    FROM pairs"""

REGRESSION_METRICS = f"{PAIRS_CTE} SELECT model, count(*) AS n, {METRIC_COLUMNS} FROM pairs GROUP BY model"

UNIT_ERROR_RANKING = f"{_RANKING_CTE} FROM ranking"

REPRESENTATIVE_UNITS = f"""
    {_RANKING_CTE} SELECT model, role, unit, rank, mae FROM roles JOIN ranking USING (model, rank)"""

RUL_TIMELINES = f"""
    {_RANKING_CTE}
    SELECT model, role, unit, time, true_rul, pred_rul
    FROM roles JOIN ranking USING (model, rank) JOIN pairs USING (model, unit)"""

RESIDUAL_HISTOGRAM = f"""
    {PAIRS_CTE}, spans AS (
        SELECT model, if(min(residual) = max(residual), 0.5, 0) AS margin,
               min(residual) - margin AS lo, max(residual) + margin AS hi, unnest(range(1, 31)) AS bin
        FROM pairs GROUP BY model
    ), bins AS (
        SELECT model, bin::int AS bin, lo + (bin - 1) * ((hi - lo) / 30) AS low_edge,
               lo + bin * ((hi - lo) / 30) AS high_edge
        FROM spans
    )
    SELECT bins.*, count(residual) AS n
    FROM bins LEFT JOIN pairs
        ON bins.model = pairs.model AND residual >= low_edge AND (residual < high_edge OR bin = 30)
    GROUP BY ALL"""

RESIDUAL_DENSITY = f"""
    {PAIRS_CTE}, grid AS (
        SELECT model, min(residual) AS lo, max(residual) AS hi,
               stddev_samp(residual) * count(*) ** -0.2 AS h, unnest(range(1, 201)) AS point
        FROM pairs GROUP BY model HAVING lo < hi
    )
    SELECT model, point::int AS point, x,
           avg(exp(-(((x - residual) / h) ** 2) / 2)) / (h * sqrt(2 * pi())) AS density,
           density * count(*) * (hi - lo) / 30 AS frequency
    FROM (SELECT *, lo + (point - 1) * (hi - lo) / 199 AS x FROM grid) JOIN pairs USING (model)
    GROUP BY model, point, x, h, lo, hi"""

ERROR_BY_HORIZON = f"""
    {PAIRS_CTE}
    SELECT model, true_rul // 10 * 10 AS rul_from, count(*) AS n, count(DISTINCT unit) AS units,
           avg(true_rul) AS mean_true, avg(pred_rul) AS mean_pred, avg(abs_error) AS mae,
           count(*) FILTER (pred_rul > true_rul) AS overestimated
    FROM pairs GROUP BY ALL"""

COMPARE_MODELS = f"""
    {PAIRS_CTE}
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, count(DISTINCT unit) AS units,
           avg(a.abs_error) AS mae_a, avg(b.abs_error) AS mae_b,
           count(*) FILTER (a.abs_error < b.abs_error) AS wins_a,
           count(*) FILTER (b.abs_error < a.abs_error) AS wins_b
    FROM pairs a JOIN pairs b USING (unit, time) WHERE a.model < b.model GROUP BY ALL"""

WORST_CYCLES = f"""
    {PAIRS_CTE}
    SELECT model,
           (row_number() OVER (PARTITION BY model ORDER BY abs_error DESC, unit, time))::int AS rank,
           unit, time, true_rul, pred_rul, abs_error, {expand_template("#", CHANNELS)}
    FROM pairs JOIN failure USING (unit, time) QUALIFY rank <= 100"""

WARNING_LEAD_TIMES = f"""
    {PAIRS_CTE}, steps AS (
        SELECT *, lag(pred_rul) OVER (PARTITION BY model, unit ORDER BY time) AS earlier
        FROM pairs JOIN failure USING (unit, time)
    )
    SELECT model, unit, max(last_time) AS lifetime, min(time) FILTER (pred_rul <= 30) AS first_warning,
           lifetime - first_warning AS lead_cycles,
           count(*) FILTER (earlier <= 30 AND pred_rul > 30) AS retractions
    FROM steps GROUP BY model, unit"""

WARNING_THRESHOLD_CURVE = f"""
    {PAIRS_CTE}, warnings AS (
        SELECT model, unit, threshold, arg_min(true_rul, time) FILTER (pred_rul <= threshold) AS notice
        FROM (SELECT *, unnest(range(5, 61, 5))::int AS threshold FROM pairs) GROUP BY ALL
    )
    SELECT model, threshold, count(*) AS units, count(*) FILTER (notice >= 10) AS in_time,
           count(*) FILTER (notice < 10) AS too_late, count(*) - count(notice) AS missed,
           avg(notice - 10) FILTER (notice >= 10) AS mean_wasted_cycles
    FROM warnings GROUP BY ALL"""

PROGNOSTIC_SCORES = f"""
    {PAIRS_CTE}, settled AS (
        SELECT *, max(abs_error) OVER (PARTITION BY model, unit ORDER BY time DESC) <= 10 AS stays_close
        FROM pairs
    ), horizons AS (
        SELECT model, coalesce(max(true_rul) FILTER (stays_close), 0) AS horizon
        FROM settled GROUP BY model, unit
    )
    SELECT model, count(*) AS n,
           ln(avg(exp(if(residual > 0, residual / 13, -residual / 10)))) AS log_asymmetric_score,
           avg((5 * abs_error <= true_rul)::int) AS relative_accuracy,
           (SELECT avg(horizon) FROM horizons WHERE horizons.model = pairs.model) AS mean_horizon
    FROM pairs GROUP BY model"""

WRITE_PREDICTIONS = f"""
    WITH {_FORECASTS_CTE}
    SELECT model, unit, time, predicted_rul,
           row_number() OVER (PARTITION BY model ORDER BY unit, time) AS row_no
    FROM forecasts"""

EVALUATION_RUN = " UNION ALL ".join(
    f"""
    SELECT model, '{output}' AS output, count(written.{column}) AS n_rows,
           coalesce(sum(written.{column}), 0)::double AS total
    FROM ({REGRESSION_METRICS}) LEFT JOIN ({statement}) written USING (model) GROUP BY model"""
    for output, statement, column in (
        ("row_errors", ROW_ERRORS, "abs_error"),
        ("regression_metrics", REGRESSION_METRICS, "rmse"),
        ("unit_error_ranking", UNIT_ERROR_RANKING, "mae"),
        ("rul_timelines", RUL_TIMELINES, "true_rul"),
        ("residual_histogram", RESIDUAL_HISTOGRAM, "n"),
        ("residual_density", RESIDUAL_DENSITY, "density"),
    )
)
