"""DuckDB equivalents of the queries in `modelling` that can be expressed in SQL."""

from fleetlife.queries.common_sql import FEATURES, expand_template
from fleetlife.queries.features_sql import TRAINING_FEATURES_CTE

FEATURE_RUL_CORRELATION = f"""
    WITH {TRAINING_FEATURES_CTE}, correlations AS (
        SELECT feature, count(*) AS n,
               CASE WHEN min(x) < max(x) AND min(last_time - time) < max(last_time - time)
                    THEN corr(x, last_time - time) END AS correlation
        FROM complete UNPIVOT (x FOR feature IN ({expand_template("#", FEATURES)})) GROUP BY feature
    )
    SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::int AS rank
    FROM correlations"""
