"""Skew-tolerant ranks and cumulative aggregates within groups.

A plain window processes each group in a single task. Here rows are range-partitioned, each partition
is scanned by its own task, and only one partial aggregate per group and partition is exchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from fleetlife.sources.scratch import materialize

_RANGE = "_range"

# Aggregation name -> (aggregate function, function that merges two partial results).
_CUMULATIVE_AGGREGATES = {
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Add `<column>_before` and `<column>_overall` for each entry of `aggregations`.

    `aggregations` maps a column to "sum", "min" or "max". `_before` aggregates the group's strictly
    preceding rows, sorted by `order_cols`, which must not produce ties. In the first row it is 0 for
    a sum and null otherwise. `_overall` aggregates the whole group.

    Spark picks range boundaries by sampling, so the partitioned rows are materialized to keep the
    ranges stable across downstream stages and retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE, spark_partition_id()
        )
    )

    range_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, _RANGE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_aggs = []
    cross_range_aggs = []
    cumulative_cols = {}
    for column, agg_name in aggregations.items():
        aggregate, combine = _CUMULATIVE_AGGREGATES[agg_name]
        agg_expr = aggregate(column)
        before_col = f"{column}_before"
        partial_aggs.append(agg_expr.alias(column))
        cross_range_aggs.append(agg_expr.over(preceding_ranges).alias(before_col))
        cross_range_aggs.append(agg_expr.over(all_ranges).alias(f"{column}_overall"))
        cumulative_cols[before_col] = combine(
            col(before_col), agg_expr.over(preceding_rows)
        )

    range_totals = (
        partitioned.groupBy(*group_cols, _RANGE)
        .agg(*partial_aggs)
        .select(*group_cols, _RANGE, *cross_range_aggs)
    )
    return (
        partitioned.join(range_totals.hint("shuffle_hash"), [*group_cols, _RANGE])
        .withColumns(cumulative_cols)
        .drop(_RANGE)
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, the row's 1-based position within its group, and `group_size`."""
    counted = df.withColumn("_one", lit(1))
    return (
        with_running_totals(counted, group_cols, order_cols, {"_one": "sum"})
        .withColumns(
            {"rank": col("_one_before") + 1, "group_size": col("_one_overall")}
        )
        .drop("_one", "_one_before", "_one_overall")
    )
