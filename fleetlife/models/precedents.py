"""Estimate remaining useful life by approximate nearest-neighbour search over failed engines' cycles.

The search uses an inverted file (IVF) index. Pivots are sampled from the failure cycles, each failure
cycle is assigned to the *cell* of its nearest pivot, and each query (a running engine) probes only
the cells of its nearest pivots. Large cells are split into parts and their queries into blocks, so
a task processes only one part and one block at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetlife.functions.arrow import to_lists, to_matrix
from fleetlife.operators.features import (
    ALL_FEATURES,
    build_feature_vectors,
    with_windows,
)
from fleetlife.operators.groups import (
    join_group_facts,
    deduplicate_by_version,
    get_top_k_per_group,
)
from fleetlife.operators.labels import with_rul
from fleetlife.operators.scaling import Scaler
from fleetlife.operators.splits import ticket
from fleetlife.schema import NON_FLAT_SENSORS
from fleetlife.session import get_shuffle_partitions, run_concurrently
from fleetlife.sources.scratch import materialize

# Cap on the pivot count, which is otherwise the square root of the number of failure cycles.
MAX_PIVOTS = 20_000
PROBES = 16

_TILE_ROWS = 4096
_DISTANCES_PER_BATCH = 1 << 17
_GROUPS_PER_MATCH = 4
# Well above the rounding error of a dot product of two signatures, relative to their squared norms.
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "unit bigint, time bigint, failed_unit bigint, failed_time bigint, matched_rul bigint, distance double"


def similar_failures(
    service_log: DataFrame, failure_log: DataFrame, scaler: Scaler, k: int = 5
) -> DataFrame:
    """Match each running unit's latest complete cycle to the nearest cycles of `k` failed units.

    Cycles are compared by the Euclidean distance of the scaled rolling means of the non-flat sensors.
    `estimated_rul` is the mean RUL of the matches. The search is approximate, but it expands for units
    with fewer than `k` matches until they have enough or every cell has been probed.
    """

    def build_signatures(log: DataFrame) -> DataFrame:
        rolling_means = [
            ALL_FEATURES[f"{sensor}_roll_mean"] for sensor in NON_FLAT_SENSORS
        ]
        return build_feature_vectors(
            with_windows(log, carry=NON_FLAT_SENSORS), rolling_means, scaler
        )

    queries_df, candidates_df = run_concurrently(
        service_log.sparkSession,
        lambda: materialize(
            deduplicate_by_version(build_signatures(service_log), ["unit"], "time")
        ),
        lambda: materialize(with_rul(build_signatures(failure_log), failure_log)),
    )
    num_pivots = min(MAX_PIVOTS, math.isqrt(candidates_df.count()))
    if not num_pivots:
        return _rank_matches(
            service_log.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    hashed_df = candidates_df.select(
        ticket(["unit", "time"]).alias("ticket"), "features"
    )
    pivots = to_matrix(
        hashed_df.orderBy("ticket").limit(num_pivots).toArrow()["features"]
    )
    index_df = materialize(
        candidates_df.withColumn("cell", _nearest_cells(pivots, 1)[0])
    )
    return _expanding_search(queries_df, index_df, pivots, k, PROBES)


def _expanding_search(
    queries_df: DataFrame,
    index_df: DataFrame,
    pivots: np.ndarray,
    k: int,
    num_probes: int,
) -> DataFrame:
    probes_df = materialize(
        queries_df.withColumn("cell", explode(_nearest_cells(pivots, num_probes)))
    )
    matches_df = materialize(_rank_matches(_search_cells(probes_df, index_df, k), k))
    completed_df = matches_df.filter(col("rank") == k).select("unit")
    pending_df = queries_df.join(completed_df, "unit", "left_anti")
    if num_probes >= len(pivots) or pending_df.isEmpty():
        return matches_df
    expanded_matches_df = _expanding_search(
        pending_df, index_df, pivots, k, 8 * num_probes
    )
    return matches_df.join(completed_df, "unit", "left_semi").unionByName(
        expanded_matches_df
    )


def _nearest_cells(pivots: np.ndarray, num_cells: int) -> Column:
    num_cells = min(num_cells, len(pivots))

    def get_smallest_indices(scores: np.ndarray) -> np.ndarray:
        if num_cells == 1:
            return scores.argmin(axis=1, keepdims=True)
        return np.argpartition(scores, num_cells - 1)[:, :num_cells].copy()

    @arrow_udf("array<bigint>")
    def find_nearest_pivots(features: pa.Array) -> pa.Array:
        return to_lists(
            np.concatenate(
                [
                    get_smallest_indices(scores)
                    for _, scores in _batched_distance_scores(
                        to_matrix(features), pivots
                    )
                ]
            )
        )

    return find_nearest_pivots("features")


def _batched_distance_scores(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `queries` with one score per query-candidate pair that increases with distance."""
    weights = np.vstack([-candidates.T, (candidates**2).sum(axis=1) / 2])
    augmented = np.column_stack([queries, np.ones(len(queries))])
    batch_size = _DISTANCES_PER_BATCH // len(candidates) + 1
    for start in range(0, len(queries), batch_size):
        yield queries[start : start + batch_size], augmented[
            start : start + batch_size
        ] @ weights


def _nearest_units(
    queries: np.ndarray, candidates: np.ndarray, units: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the index and distance of the best candidate from each of its `k` nearest units.

    `units` must be sorted and is split into groups. The k best-scoring groups contain k distinct units,
    so candidates that score worse than the k-th group minimum are pruned. Exact distances are computed
    and sorted only for the few that remain.
    """
    unit_offsets = np.unique(units, return_index=True)[1]
    k = min(k, len(unit_offsets))
    max_sq_norm = (candidates**2).sum(axis=1).max()
    group_offsets = unit_offsets[
        :: max(1, len(unit_offsets) // (_GROUPS_PER_MATCH * k))
    ]
    unit_idx = unit_offsets.searchsorted(np.arange(len(units)), "right") - 1
    indices = []
    distances = []
    for batch, scores in _batched_distance_scores(queries, candidates):
        bounds = np.partition(
            np.minimum.reduceat(scores, group_offsets, axis=1), k - 1
        )[:, k - 1]
        bounds += _ROUNDING_TOLERANCE * (max_sq_norm + (batch**2).sum(axis=1))
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(~(scores > bounds[:, None])), len(candidates)
        )
        pair_distances = np.linalg.norm(
            candidates[candidate_idx] - batch[query_idx], axis=1
        )
        order = np.lexsort((pair_distances, query_idx))
        order = order[
            np.sort(
                np.unique(
                    (query_idx * len(unit_offsets) + unit_idx[candidate_idx])[order],
                    return_index=True,
                )[1]
            )
        ]
        top_k = order[
            query_idx[order].searchsorted(np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        indices.append(candidate_idx[top_k])
        distances.append(pair_distances[top_k])
    return np.concatenate(indices), np.concatenate(distances)


def _search_cells(probes_df: DataFrame, index_df: DataFrame, k: int) -> DataFrame:
    """Return, per probe and cell part, the nearest cycle of each of the `k` nearest failed units."""

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.is_null(tile["rul"]))
        candidates = tile.filter(pc.is_valid(tile["rul"])).sort_by(
            [("unit", "ascending"), ("time", "ascending")]
        )
        indices = distances = np.empty((len(queries), 0), np.int64)
        if len(queries) and len(candidates):
            matrices = to_matrix(queries["features"]), to_matrix(candidates["features"])
            indices, distances = _nearest_units(
                *matrices, candidates["unit"].to_numpy(), k
            )
        left = queries.select(["unit", "time"]).take(
            np.arange(len(queries)).repeat(indices.shape[1])
        )
        right = candidates.select(["unit", "time", "rul"]).take(indices.ravel())
        output_cols = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
        return pa.table([*left.columns, *right.columns, distances.ravel()], output_cols)

    columns = ["cell", "unit", "time", "features"]
    combined_df = index_df.select(*columns, "rul").unionByName(
        probes_df.select(columns), allowMissingColumns=True
    )
    is_query = col("rul").isNull()
    bucket_counts_df = combined_df.groupBy("cell").agg(
        ceil(count_if(~is_query) / _TILE_ROWS).alias("parts"),
        ceil(count_if(is_query) / _TILE_ROWS).alias("blocks"),
    )

    def salt_or_replicate(is_salted: Column, count_col: str) -> Column:
        hash_bucket = array(pmod(xxhash64("unit", "time"), count_col))
        return explode(
            when(is_salted, hash_bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    tile_key = ["cell", "part", "block"]
    return (
        join_group_facts(
            combined_df,
            bucket_counts_df.filter("parts > 0 AND blocks > 0"),
            ["cell"],
            spread=["unit", "time"],
        )
        .withColumn("part", salt_or_replicate(~is_query, "parts"))
        .withColumn("block", salt_or_replicate(is_query, "blocks"))
        .repartition(get_shuffle_partitions(combined_df.sparkSession), *tile_key)
        .groupBy(tile_key)
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    nearest = F.min(struct("distance", "failed_time", "matched_rul")).alias("nearest")
    best_per_unit_df = (
        matches_df.groupBy("unit", "time", "failed_unit")
        .agg(nearest)
        .select("*", "nearest.*")
    )
    return get_top_k_per_group(
        best_per_unit_df, ["unit"], ["distance", "failed_unit"], k
    ).select(
        "unit",
        "rank",
        "time",
        "failed_unit",
        "failed_time",
        "distance",
        "matched_rul",
        avg("matched_rul").over(Window.partitionBy("unit")).alias("estimated_rul"),
    )
