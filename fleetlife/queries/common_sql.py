"""Named subqueries that the DuckDB statements of the queries share.

They are written in the plainest way, with none of the library's care for scale, so that they check
it independently. Each function returns one or more entries of a WITH clause.
"""

from collections.abc import Iterable

from fleetlife.schema import CHANNELS, NON_FLAT_SENSORS, SENSORS, SETTINGS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, with the name in place of every `#`."""
    return separator.join(template.replace("#", name) for name in names)


def build_rolling_columns(sensors: Iterable[str]) -> str:
    """Rolling columns, for a query with the `windows` clause."""
    return expand_template(
        "CASE WHEN count(#) OVER five = 5 THEN avg(#) OVER five END AS #_roll_mean, "
        "CASE WHEN count(#) OVER five = 5 THEN stddev_samp(#) OVER five END AS #_roll_std",
        sensors,
    )


def build_trend_columns(sensors: Iterable[str]) -> str:
    """Trend columns, for a query with the `windows` clause."""
    return expand_template(
        "# - lag(#) OVER history AS #_delta, "
        "CASE WHEN count(#) OVER four = 4 THEN (# - lag(#, 3) OVER history) / 3 END AS #_slope",
        sensors,
    )


def windows(engine: str = "unit") -> str:
    """The WINDOW clause for `rolling` and `trends`."""
    order = f"PARTITION BY {engine} ORDER BY time"
    return (
        f"WINDOW history AS ({order}), four AS ({order} ROWS 3 PRECEDING),"
        f" five AS ({order} ROWS 4 PRECEDING)"
    )


def cycles(name: str) -> str:
    """`failure` or `service`: the table's current cycles, and `<name>_readings` in long form."""
    return f"""
    {name} AS (
        SELECT unit, time, reading_id, {expand_template("CASE WHEN isfinite(#) THEN # END AS #", CHANNELS)},
               max(time) OVER (PARTITION BY unit) AS last_time
        FROM {name}_cycles WHERE unit IS NOT NULL AND time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY unit, time ORDER BY reading_id DESC) = 1
    ), {build_readings_cte(name)}"""


def build_readings_cte(table: str) -> str:
    """`<table>_readings`: one row per cycle and channel."""
    return f"""
    {table}_readings AS (
        FROM {table} UNPIVOT INCLUDE NULLS (value FOR channel IN ({expand_template("#", CHANNELS)}))
    )"""


def build_self_scaled_cte(table: str) -> str:
    """`scaled`: z-scores under the table's own statistics."""
    z_score = (
        "CASE WHEN min(#) OVER () = max(#) OVER () THEN # - #"
        " ELSE (# - favg(#) OVER ()) / stddev_pop(#) OVER () END AS #"
    )
    return f"scaled AS (SELECT * REPLACE ({expand_template(z_score, CHANNELS)}) FROM {table})"


def build_deployed_scaled_cte(table: str) -> str:
    """`scaled`: z-scores under the deployed scaler."""
    z_score = (
        "(# - (SELECT mean FROM saved_scaler WHERE channel = '#'))"
        " / (SELECT scale FROM saved_scaler WHERE channel = '#') AS #"
    )
    return f"scaled AS (SELECT * REPLACE ({expand_template(z_score, CHANNELS)}) FROM {table})"


def build_complete_cycles_cte(engine: str = "unit") -> str:
    """`complete`: the complete cycles of `scaled`, with the features of the usual flat sensors."""
    return f"""
    complete AS MATERIALIZED (
        SELECT *, {build_rolling_columns(SENSORS)}, {build_trend_columns(NON_FLAT_SENSORS)} FROM scaled {windows(engine)}
        QUALIFY {expand_template("count(#) OVER five = 5", SENSORS, " AND ")}
            AND {expand_template("# IS NOT NULL", SETTINGS, " AND ")}
    )"""


def build_forest_traversal_ctes(engine: str = "unit") -> str:
    """`walk`, `votes` and `predictions` of the deployed forest for `complete`; needs RECURSIVE."""
    return f"""
    {NODES_CTE},
    inputs AS MATERIALIZED (
        SELECT {engine}, time, unnest(range({len(FEATURES)})) AS position,
               unnest([{expand_template("#", FEATURES)}]) AS x
        FROM complete
    ), walk AS (
        SELECT {engine}, time, last_time, tree_id, 0 AS node, NULL::int AS parent
        FROM complete JOIN nodes ON node = 0
        UNION ALL
        SELECT {engine}, time, last_time, tree_id, if(x <= threshold, left_child, right_child), node
        FROM walk JOIN nodes USING (tree_id, node) JOIN inputs USING ({engine}, time, position)
    ), votes AS (
        FROM walk JOIN nodes USING (tree_id, node) WHERE position < 0
    ), predictions AS (
        SELECT {engine}, time, last_time, avg(value ORDER BY tree_id) AS predicted_rul
        FROM votes GROUP BY ALL
    )"""


def build_text_cycles_cte(kind: str) -> str:
    """`text_cycles`: the current cycles of one kind of file, from `LINES`."""
    return f"""
    text_cycles AS (
        SELECT * EXCLUDE (kind, line_no), max(time) OVER (PARTITION BY source, unit) AS last_time
        FROM accepted_lines WHERE kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY source, unit, time ORDER BY line_no DESC) = 1
    )"""


FEATURES = (
    *SETTINGS,
    *NON_FLAT_SENSORS,
    *expand_template("#_roll_mean #_roll_std", SENSORS, " ").split(),
    *expand_template("#_delta #_slope", NON_FLAT_SENSORS, " ").split(),
)

NODES_CTE = f"""
    nodes AS MATERIALIZED (
        SELECT tree_id, unnest(range(len(split_feature))) AS node, unnest(split_feature) AS position,
               unnest(split_threshold) AS threshold, unnest(left_child) AS left_child,
               unnest(right_child) AS right_child, unnest(node_value) AS value,
               unnest(node_weight) * unnest(node_impurity) AS impurity
        FROM saved_forest
    ), names AS (
        SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS position
    )"""

_PARSED_READINGS = ", ".join(
    f"list_filter([try_cast(fields[{place}] AS double)], lambda x: isfinite(x))[1] AS {channel}"
    for place, channel in enumerate(CHANNELS, 3)
)

LINES_CTE = rf"""
    lines AS MATERIALIZED (
        SELECT source, kind, line_no, regexp_extract_all(line, '[^ \t\r]+') AS fields, CASE
            WHEN len(fields) = 0 THEN 'blank'
            WHEN len(fields) > 26 THEN 'too_many_fields'
            WHEN len(fields) < 2 OR fields[1] !~ '^[0-9]{{1,18}}$' OR fields[2] !~ '^[0-9]{{1,18}}$'
                THEN 'bad_key'
            WHEN len(list_filter(fields[3:], lambda field: NOT regexp_full_match(
                field, '[nN][aA][nN]|[+-]?([0-9]+|[0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
            ))) > 0 THEN 'bad_number'
            ELSE 'accepted' END AS status
        FROM telemetry_lines
    ), accepted_lines AS (
        SELECT source, kind, line_no, try_cast(fields[1] AS bigint) AS unit,
               try_cast(fields[2] AS bigint) AS time, {_PARSED_READINGS}
        FROM lines WHERE status = 'accepted'
    )"""

TRUTH_CTE = r"""
    truth_lines AS (
        SELECT source, generate_subscripts(parts, 1) AS unit,
               trim(unnest(parts), ' ' || chr(9) || chr(13)) AS text
        FROM (SELECT source, string_split(content, chr(10)) AS parts FROM rul_texts)
    ), truth AS (
        SELECT source, unit,
               CASE WHEN regexp_full_match(text, '[0-9]{1,18}') THEN text::bigint END AS final_rul
        FROM truth_lines WHERE text != ''
    )"""

METRIC_COLUMNS = """
    avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse, CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(true_rul) = max(true_rul) THEN (max(abs(residual)) = 0)::double
        ELSE 1 - avg(residual ** 2) / var_pop(true_rul) END AS r2"""

FAILURE_CTE = cycles("failure")
SERVICE_CTE = cycles("service")
