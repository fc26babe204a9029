"""Skew-tolerant per-group operations: deduplication, top-k and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from fleetlife.functions.blocks import block_id
from fleetlife.operators.ordering import with_rank
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.scratch import materialize, get_materialized_bytes

# A materialized lookup table is broadcast only if it is within both limits.
BROADCAST_ROWS = 100_000
BROADCAST_THRESHOLD_BYTES = 8 << 20
_SALTS_PER_PARTITION = 8


def deduplicate_by_version(
    df: DataFrame, key: Sequence[str], *version_cols: str
) -> DataFrame:
    """Keep the row with the highest version per key. Return `df` unchanged if `version_cols` is empty.

    Spark also applies the window group limit before the shuffle, so duplicates are dropped map-side.
    """
    if not version_cols:
        return df
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`. `order_cols` must not produce ties.

    Up to the window group limit threshold, each task shuffles only its local top `k` rows per group.
    Above it, a window would shuffle entire groups, so rows are ranked with range partitioning instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked = with_rank(df, group_cols, order_cols).drop("group_size")
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def join_facts(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a narrow lookup table and join it on non-skewed keys, broadcasting it if small."""
    materialized = materialize(lookup_df)
    return df.join(
        broadcast(materialized) if is_broadcastable(materialized) else materialized,
        list(join_keys),
        how,
    )


def join_group_facts(
    df: DataFrame,
    lookup_df: DataFrame,
    group_cols: Sequence[str],
    spread: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a narrow lookup table that has one row per group.

    The lookup table is materialized once and broadcast if small. Otherwise a salted shuffle join is
    used. The salt is a hash of the `spread` columns (unit and time block by default), and each lookup
    row is replicated only for the salts present in its group.
    If `group_cols` is empty, all rows form one group and the lookup values are added as literals.
    """
    if not group_cols:
        lookup_row = lookup_df.first()
        literals = {
            f.name: lit(lookup_row and lookup_row[f.name]).cast(f.dataType)
            for f in lookup_df.schema
        }
        return (df if lookup_row or how == "left" else df.limit(0)).withColumns(
            literals
        )

    materialized = materialize(lookup_df)
    if is_broadcastable(materialized):
        return df.join(broadcast(materialized), list(group_cols), how)
    salt_hash = xxhash64(*(spread or ("unit", block_id())))
    salted = df.withColumn(
        "_salt",
        pmod(salt_hash, _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    salted_lookup = (
        salted.select(*group_cols, "_salt")
        .distinct()
        .join(materialized, list(group_cols))
    )
    return salted.join(salted_lookup, [*group_cols, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame produced by `materialize` is small enough to broadcast."""
    return (
        get_materialized_bytes(df) <= BROADCAST_THRESHOLD_BYTES
        and df.coalesce(1).count() <= BROADCAST_ROWS
    )
