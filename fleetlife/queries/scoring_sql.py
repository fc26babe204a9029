"""DuckDB SQL equivalents of the queries in `scoring`. Trees are traversed with a recursive CTE."""

from fleetlife.queries import common_sql as sql
from fleetlife.queries.features_sql import SCORING_FEATURES_CTE
from fleetlife.schema import CHANNELS

SERVICE_PREDICTIONS_CTE = (
    f"WITH RECURSIVE {SCORING_FEATURES_CTE}, {sql.build_forest_traversal_ctes()}"
)

TEST_FILE_PREDICTIONS_CTE = f"""
    WITH RECURSIVE {sql.LINES_CTE}, {sql.TRUTH_CTE}, {sql.build_text_cycles_cte("test")},
    {sql.build_deployed_scaled_cte("text_cycles")}, {sql.build_complete_cycles_cte("source, unit")},
    {sql.build_forest_traversal_ctes("source, unit")}"""

PREDICT_RUL = (
    f"{SERVICE_PREDICTIONS_CTE} SELECT unit, time, predicted_rul FROM predictions"
)

LATEST_RUL_RANKING = f"""
    {SERVICE_PREDICTIONS_CTE}, latest AS (
        SELECT unit, max(time) AS scored_time, arg_max(predicted_rul, time) AS predicted_rul
        FROM predictions GROUP BY unit
    )
    FROM (SELECT DISTINCT unit, last_time FROM service)
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY predicted_rul, unit) AS rank FROM latest)
    USING (unit)"""

MAINTENANCE_CALENDAR = f"""
    {SERVICE_PREDICTIONS_CTE}, arrivals AS (
        SELECT unit, time, min(epoch_us(received_at)) AS arrived FROM service_cycles
        WHERE unit IS NOT NULL AND time IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT unit, (arrived - lag(arrived) OVER history) / 1e6 / (time - lag(time) OVER history) AS pace
        FROM arrivals {sql.windows()}
    ), dated AS (
        SELECT unit, time AS scored_time, predicted_rul, seconds_per_cycle,
               CASE WHEN seconds_per_cycle > 0 THEN DATE '1970-01-01'
                   + floor((arrived / 1e6 + predicted_rul * seconds_per_cycle) / 86400)::int END AS due_date,
               date_trunc('week', due_date)::date AS week_start
        FROM predictions JOIN arrivals USING (unit, time)
        JOIN (SELECT unit, median(pace) AS seconds_per_cycle FROM steps GROUP BY unit) USING (unit)
        QUALIFY time = max(time) OVER (PARTITION BY unit)
    )
    SELECT *, nullif(count(week_start) OVER (PARTITION BY week_start), 0) AS week_units FROM dated"""

_READING_AGES = sql.expand_template(
    "time - max(if(# IS NULL, NULL, time)) OVER history", CHANNELS
)

REPAIR_AND_SCORE = f"""
    WITH RECURSIVE {sql.SERVICE_CTE}, repaired AS (
        SELECT * REPLACE ({sql.expand_template("last_value(# IGNORE NULLS) OVER history AS #", CHANNELS)}),
               list_filter([{_READING_AGES}], lambda age: age > 0) AS ages
        FROM service {sql.windows()}
    ), {sql.build_deployed_scaled_cte("repaired")}, {sql.build_complete_cycles_cte()}, {sql.build_forest_traversal_ctes()}, unrepaired AS (
        WITH scaled AS (FROM service), {sql.build_complete_cycles_cte()} SELECT unit, time, true AS was_complete FROM complete
    )
    SELECT unit, time, {sql.expand_template("#", CHANNELS)}, len(ages)::int AS filled,
           coalesce(list_max(ages), 0) AS oldest_fill, predicted_rul,
           predicted_rul IS NOT NULL AND was_complete IS NULL AS recovered
    FROM repaired LEFT JOIN predictions USING (unit, time) LEFT JOIN unrepaired USING (unit, time)"""

FEATURE_IMPORTANCES = f"""
    WITH {sql.NODES_CTE}, gains AS (
        SELECT n.tree_id, n.position, n.impurity - l.impurity - r.impurity AS gain,
               sum(gain) OVER (PARTITION BY n.tree_id) AS total
        FROM nodes n
        JOIN nodes l ON l.tree_id = n.tree_id AND l.node = n.left_child
        JOIN nodes r ON r.tree_id = n.tree_id AND r.node = n.right_child
        QUALIFY total > 0
    ), importances AS (
        SELECT feature, position::int AS position,
               coalesce(sum(gain / total) / (SELECT count(DISTINCT tree_id) FROM gains), 0) AS importance
        FROM names LEFT JOIN gains USING (position) GROUP BY feature, position
    )
    SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::int AS rank, rank <= 10 AS is_top
    FROM importances"""

PREDICTION_SPREAD = f"""
    {SERVICE_PREDICTIONS_CTE}
    SELECT unit, time, avg(value) AS predicted_rul, stddev_pop(value) AS tree_std,
           list_sort(list(value))[ceil(count(*) / 10)::int] AS low_rul,
           list_sort(list(value))[ceil(9 * count(*) / 10)::int] AS high_rul
    FROM votes GROUP BY unit, time"""

EXPLAIN_LATEST_PREDICTIONS = f"""
    {SERVICE_PREDICTIONS_CTE}, credits AS (
        SELECT unit, time, split_part(feature, '_', 1) AS channel,
               sum(child.value - above.value) AS credit
        FROM walk JOIN nodes child USING (tree_id, node)
        JOIN nodes above ON above.tree_id = walk.tree_id AND above.node = walk.parent
        JOIN names ON names.position = above.position
        GROUP BY ALL
    ), latest AS (
        SELECT unit, max(time) AS time, unnest((SELECT list(channel) FROM saved_scaler)) AS channel
        FROM complete GROUP BY unit
    )
    SELECT unit, channel, time,
           coalesce(credit, 0) / (SELECT count(*) FROM saved_forest) AS contribution,
           (SELECT avg(value) FROM nodes WHERE node = 0) AS base_rul
    FROM latest LEFT JOIN credits USING (unit, time, channel)"""

FOREST_SIZE_CURVE = f"""
    {SERVICE_PREDICTIONS_CTE}, misses AS (
        SELECT tree_id, final_rul + last_time - time
               - avg(value) OVER (PARTITION BY unit, time ORDER BY tree_id) AS miss
        FROM votes JOIN service_truth USING (unit)
    )
    SELECT (row_number() OVER (ORDER BY tree_id))::int AS n_trees, count(miss) AS n,
           avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
    FROM (SELECT tree_id FROM saved_forest) LEFT JOIN misses USING (tree_id) GROUP BY tree_id"""

LAST_CYCLE_BENCHMARK = f"""
    {TEST_FILE_PREDICTIONS_CTE}, misses AS (
        SELECT source, predicted_rul - final_rul AS miss
        FROM (SELECT DISTINCT source, unit, last_time AS time FROM text_cycles)
        LEFT JOIN predictions USING (source, unit, time) LEFT JOIN truth USING (source, unit)
    )
    SELECT source, count(*) AS engines, count(miss) AS graded, avg(abs(miss)) AS mae,
           sqrt(avg(miss ** 2)) AS rmse, count(*) FILTER (miss > 0) AS overestimated
    FROM misses GROUP BY source"""
