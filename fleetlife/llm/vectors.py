"""Shared vector search utilities: input validation, tiling and merging per-tile top-k matches.

Queries are hash-partitioned by id into *blocks* and candidates into *shards*, so duplicate vectors
do not cause skew. Each unit of work is a *tile*: one block searched against one shard.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fleetlife.functions.arrow import arrow_schema, to_matrix
from fleetlife.llm.arrays import expand_ranges, run_starts
from fleetlife.operators.groups import get_top_k_per_group
from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.scratch import materialize

BLOCK_ROWS = 2048
SHARD_ROWS = 8192


class Vectors(NamedTuple):
    """Ids in ascending order and a float64 matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray


# Takes a block of queries and a shard of candidates, and returns the matches as column arrays.
Search = Callable[[Vectors, Vectors], Sequence[np.ndarray]]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows whose `embedding` is non-empty and has only finite values.

    Rows with a null `vec_id` are dropped.
    """
    vectors = df.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(col("id").isNotNull() & (size("vector") > 0) & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically largest vector per id, add its dimension as `width`, and materialize."""
    deduplicated_df = vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    return materialize(deduplicated_df.withColumn("width", size("vector")))


def partition_for_id(num_partitions: int | Column) -> Column:
    """Return the zero-based hash partition of each row's `id`."""
    return pmod(xxhash64("id"), lit(num_partitions))


def num_partitions_for(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for `num_rows` rows (at least one)."""
    return max(1, math.ceil(num_rows / rows_per_partition))


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: int,
    search_fn: Search,
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to every tile. Each query must have one row per `shard` to search.

    Only vectors of the same dimension (`width`) are compared.
    """
    result_schema = arrow_schema(schema)

    def search_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(pc.equal(tile["is_query"], is_query)).sort_by("id")
            for is_query in (True, False)
        ]
        if not all(side.num_rows for side in sides):
            return result_schema.empty_table()
        match_columns = search_fn(
            *(
                Vectors(side["id"].to_numpy(), to_matrix(side["vector"]))
                for side in sides
            )
        )
        return pa.table(list(match_columns), schema=result_schema)

    columns = ("id", "vector", "width", "shard")
    tile_keys = ("width", "shard", "block")
    all_blocks = explode(sequence(lit(0), lit(blocks - 1)))
    combined_df = queries.select(
        *columns, partition_for_id(blocks).alias("block"), lit(True).alias("is_query")
    ).union(candidates.select(*columns, all_blocks, lit(False)))
    partitioned_df = combined_df.repartition(
        get_shuffle_partitions(combined_df.sparkSession), *tile_keys
    )
    return partitioned_df.groupBy(*tile_keys).applyInArrow(search_tile, schema)


def top_k_per_group(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` scores, ordered by group and then by descending score."""
    order = np.lexsort((ids, -scores, group_ids))
    group_starts = run_starts(group_ids[order])
    return order[
        expand_ranges(
            group_starts, np.diff(group_starts, append=len(order)).clip(max=k)
        )
    ]


def merge_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches across all tiles with their `rank`, breaking ties by lowest id."""
    ranked_df = get_top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", *matches.columns[1:])
