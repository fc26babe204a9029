"""Exact medians and approximate quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, get, lit, percentile_approx, posexplode

from fleetlife.operators.ordering import with_running_totals

# The rank error of an approximate quantile is at most group size / ACCURACY.
ACCURACY = 4000


def compute_exact_medians(
    value_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact `median` from the count `n` of each distinct `value`.

    For an even count, the two middle values are averaged. No task needs to hold an entire group.
    """
    return (
        with_running_totals(
            value_counts.filter("n > 0"), group_cols, ["value"], {"n": "sum"}
        )
        .filter("2 * n_before <= n_overall AND 2 * (n_before + n) >= n_overall")
        .groupBy(*group_cols)
        .agg(avg("value").alias("median"))
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and `percent`, with the count `n` and a quantile from a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(*group_cols)
        .agg(
            count(column).alias("n"),
            percentile_approx(column, probabilities, ACCURACY).alias("found"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent"))
        .select(*group_cols, "percent", "n", get("found", "place").alias(column))
    )
