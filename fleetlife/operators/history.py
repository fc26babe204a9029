"""Skew-tolerant lookback windows over time series of any length.

Partitioning a window by engine would send a long-lived engine's entire history to one task.
Instead, time is split into blocks, and each block gets overlap rows: copies of the rows just before it.
Windows are row-based and ignore time gaps, so overlap rows can come from any earlier block. The
mapping from rows to target blocks is precomputed from the keys alone. Only multi-block series are
joined to that mapping, and the resulting copies are unioned with the original rows.

Rows are shuffled by engine and lane. Per-engine attributes, such as lifetime, can then be joined
without a hot key or another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    sort_array,
    when,
)

from fleetlife.functions.blocks import BLOCK_CYCLES, lane_for_block, block_id, region_id
from fleetlife.operators.groups import join_facts, deduplicate_by_version
from fleetlife.schema import version_key

BLOCK = "_block"
LANE = "_lane"

_HASH_BUCKETS = 1 << 16


def with_lane(df: DataFrame) -> DataFrame:
    """Add the lane column if missing. An existing one is kept, as `df` may be partitioned by it."""
    return df if LANE in df.columns else df.withColumn(LANE, lane_for_block(block_id()))


def partition_with_overlap(
    df: DataFrame, series_cols: Sequence[str], depth: int
) -> DataFrame:
    """Partition rows into time blocks, each with copies of the preceding `depth` rows as overlap.

    Adds `BLOCK` and `LANE`; overlap rows have `BLOCK != block_id()`. Each cycle is deduplicated to
    its latest delivery. Deduplication reuses the sort that the windows need, so readings are
    shuffled only once, except in series where duplicates make a block oversized.
    """
    version_cols = version_key(df)
    is_multi_block, is_oversized = _build_series_filters(df, series_cols)

    base_df = df
    if is_oversized is not None:
        deduplicated = deduplicate_by_version(
            df.filter(is_oversized), [*series_cols, "time"], *version_cols
        )
        base_df = df.filter(~is_oversized).union(deduplicated)
    block_rows = base_df.withColumn(BLOCK, block_id())
    if depth and is_multi_block is not None:
        overlap = join_facts(
            base_df.filter(is_multi_block),
            _find_overlap_rows(df.filter(is_multi_block), series_cols, depth),
            [*series_cols, "time"],
        )
        block_rows = block_rows.unionByName(
            overlap.withColumn(BLOCK, explode("_borrowers")).drop("_borrowers")
        )

    shuffled = block_rows.withColumn(LANE, lane_for_block(col(BLOCK))).repartition(
        *series_cols, LANE
    )
    return deduplicate_by_version(
        shuffled, [*series_cols, LANE, BLOCK, "time"], *version_cols
    )


def with_lagged_rows(
    df: DataFrame, series_cols: Sequence[str], column_exprs: Sequence[str], depth: int
) -> DataFrame:
    """Return one row per cycle, adding `previous0` to `previous<depth>` as structs of the SQL `column_exprs`.

    `previous0` holds the current row's values and `previous<n>` the values at lag n, or null if the
    series has no such row. The result keeps `LANE` and is partitioned by series and lane.
    """
    block_window = (
        f"PARTITION BY {', '.join(series_cols)}, {LANE}, {BLOCK} ORDER BY time"
    )
    lag_exprs = [
        f"lag(previous0, {offset}) OVER ({block_window}) AS previous{offset}"
        for offset in range(1, depth + 1)
    ]
    return (
        partition_with_overlap(df, series_cols, depth)
        .selectExpr("*", f"struct({', '.join(column_exprs)}) AS previous0")
        .selectExpr("*", *lag_exprs)
        .filter(col(BLOCK) == block_id())
        .drop(BLOCK)
    )


def _build_series_filters(
    df: DataFrame, series_cols: Sequence[str]
) -> tuple[Column | None, Column | None]:
    """Build predicates for multi-block series and series with an oversized block (None if there are none).

    The predicates test a series' hash bucket, so they need no join and are bounded in size. A hash
    collision sends a normal series down the slower path too, but does not change its result.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(series_cols)}), {_HASH_BUCKETS})"
    flagged_buckets = (
        df.groupBy(*series_cols, block_id())
        .count()
        .groupBy(*series_cols)
        .agg(
            (count("*") > 1).alias("is_long"),
            (F.max("count") > 4 * BLOCK_CYCLES).alias("is_overfull"),
        )
        .filter("is_long OR is_overfull")
        .selectExpr(
            f"collect_set(if(is_long, {bucket_expr}, NULL))",
            f"collect_set(if(is_overfull, {bucket_expr}, NULL))",
        )
        .first()
    )
    is_multi_block, is_oversized = (
        (
            expr(f"{bucket_expr} IN ({', '.join(map(str, sorted(buckets)))})")
            if buckets
            else None
        )
        for buckets in flagged_buckets
    )
    return is_multi_block, is_oversized


def _find_overlap_rows(
    df: DataFrame, series_cols: Sequence[str], depth: int
) -> DataFrame:
    """Return the keys of rows to copy into later blocks, with the target blocks in `_borrowers`.

    Only a block's tail (its last `depth` rows) can be needed as overlap. A tail row's targets are
    the blocks of the next `depth` tail rows. To keep window partitions small, the search runs first
    within regions of many blocks, then across the rows at region boundaries. The second pass may
    add a few extra overlap rows, but these fall outside every window frame.
    """
    latest_times = F.slice(sort_array(collect_set("time"), asc=False), 1, depth)
    tail_rows = (
        df.groupBy(*series_cols, block_id().alias(BLOCK))
        .agg(latest_times.alias("times"))
        .select(*series_cols, BLOCK, explode("times").alias("time"))
        .withColumn("region", region_id())
    )

    def collect_next_blocks(window: WindowSpec) -> Column:
        return collect_set(BLOCK).over(window.rowsBetween(1, depth))

    region_window = Window.partitionBy(*series_cols, "region").orderBy("time")
    is_boundary = (
        lag("time", depth).over(region_window).isNull()
        | lead("time", depth).over(region_window).isNull()
    )
    region_targets = tail_rows.withColumns(
        {"blocks": collect_next_blocks(region_window), "at_edge": is_boundary}
    )

    # Interior rows stay partitioned by region; all boundary rows of a series share one window partition.
    boundary_window = Window.partitionBy(
        *series_cols, when(~col("at_edge"), col("region"))
    ).orderBy("time")
    target_blocks = array_remove(
        array_union("blocks", collect_next_blocks(boundary_window)), col(BLOCK)
    )
    return region_targets.select(
        *series_cols, "time", target_blocks.alias("_borrowers")
    ).filter("size(_borrowers) > 0")
