"""Exact top-k inner product search over integer vectors using norm buckets (Teflioudi et al., 2015).

An inner product equals the product of the two norms and the cosine similarity. Given a query's score
threshold, a candidate's norm therefore determines the minimum cosine it needs to qualify.

- Across the cluster, an initial search of the highest-norm vectors gives each query a threshold.
  Candidates are grouped into norm bands, and a query skips bands that cannot reach its threshold.
- Within a shard, buckets are scanned in descending norm order. The query's current k-th best score
  gives a local cosine threshold. If it exceeds 1, the bucket is skipped. If it is high, coordinate
  pruning reads only vectors whose direction is close enough in the query's largest coordinates.
  Otherwise, length pruning reads vectors with a large enough norm. Remaining pairs are scored exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from fleetlife.llm import vectors
from fleetlife.llm.arrays import expand_ranges, run_starts
from fleetlife.llm.vectors import Vectors, top_k_per_group
from fleetlife.operators.groups import join_group_facts, get_top_k_per_group
from fleetlife.sources.scratch import materialize

BUCKET_ROWS = 512
BAND_RATIO = 1.25
# Below this cosine threshold, a coordinate's feasible interval covers most of a bucket.
COORDINATE_PRUNING_FROM = 0.9
FOCUS_COORDINATES = 4

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
# Relative tolerance that widens the bounds so floating-point error never prunes a tie.
_TOLERANCE = 1e-9
_QUERIES_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 1 << 18


def quantize(embedding: str, scale: float) -> Column:
    """Quantize each component to floor(scale * x) as a double. Null and non-finite values propagate."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Doubles this large are already integral, and `floor` would turn NaN into 0.
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(embedding, quantize_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and a long `score`.

    Both inputs need `vec_id` and an integer-valued `embedding`; see `quantize`. Self-matches are
    excluded, ties are broken by the smaller id, and a score that overflows 64 bits raises an error.

    Null ids and null, empty or non-finite vectors are dropped; zero vectors are kept. Rows are
    deduplicated by id, only vectors of equal dimension are compared, and empty input returns no rows.
    """
    queries, candidates = (
        vectors.deduplicate_by_id(vectors.filter_finite_vectors(df))
        for df in (queries, candidates)
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    queries, candidates = queries.withColumn("length", norm), candidates.withColumn(
        "length", norm
    )
    num_blocks = vectors.num_partitions_for(queries.count(), vectors.BLOCK_ROWS)

    def search(
        query_df: DataFrame, candidate_df: DataFrame, shard: Column
    ) -> DataFrame:
        inputs = (df.withColumn("shard", shard) for df in (query_df, candidate_df))
        return vectors.search_tiles(
            *inputs, num_blocks, partial(_search_shard, k), _MATCH_SCHEMA
        )

    top_by_norm = get_top_k_per_group(
        candidates, ["width"], [desc("length"), "id"], max(BUCKET_ROWS, k + 1)
    )
    thresholds = (
        search(queries, top_by_norm, lit(0))
        .groupBy(col("query_id").alias("id"))
        .agg(
            when(count("*") == k, F.min("score")).otherwise(-math.inf).alias("to_reach")
        )
    )

    # The range of a double allows at most a few thousand bands, so the list per dimension is small.
    banded = candidates.withColumn("band", floor(log(BAND_RATIO, col("length") + 1)))
    band_stats = materialize(
        banded.groupBy("width", "band").agg(
            F.max("length").alias("longest"),
            ceil(count("*") / vectors.SHARD_ROWS).alias("parts"),
        )
    )
    sharded = join_group_facts(
        banded, band_stats, ["width", "band"], spread=["id"]
    ).withColumn("part", vectors.partition_for_id(col("parts")))
    bands_by_width = band_stats.groupBy("width").agg(
        collect_list(struct("band", "longest", "parts")).alias("bands")
    )
    routed_queries = (
        join_group_facts(queries, bands_by_width, ["width"], spread=["id"])
        .join(thresholds, "id")
        .select("*", inline("bands"))
        .filter(col("length") * col("longest") * (1 + _TOLERANCE) >= col("to_reach"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    return vectors.merge_matches(
        search(routed_queries, sharded, struct("band", "part")), k
    )


def _search_shard(k: int, queries: Vectors, shard: Vectors) -> list[np.ndarray]:
    query_norms, shard_norms = (
        np.linalg.norm(side.matrix, axis=1) for side in (queries, shard)
    )
    norm_order = np.argsort(-shard_norms, kind="stable")
    thresholds = np.full(len(queries.ids), -np.inf)
    group_ids = ids = scores = np.empty(0, np.int64)

    for start in range(0, len(shard_norms), BUCKET_ROWS):
        rows = norm_order[start : start + BUCKET_ROWS]
        bucket = _Bucket(shard.matrix[rows], shard_norms[rows], k)
        matches = [(group_ids, ids, scores)]
        for query_idx, local_idx in bucket.survivors(
            queries.matrix, query_norms, thresholds
        ):
            not_self = queries.ids[query_idx] != shard.ids[rows[local_idx]]
            query_idx = query_idx[not_self]
            row_idx = rows[local_idx[not_self]]
            matches.append(
                (
                    query_idx,
                    shard.ids[row_idx],
                    _exact_products(queries.matrix, query_idx, shard.matrix, row_idx),
                )
            )

        group_ids, ids, scores = map(np.concatenate, zip(*matches, strict=True))
        top_k = top_k_per_group(group_ids, ids, scores, k)
        group_ids = group_ids[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
        group_starts = run_starts(group_ids)
        kth_idx = (
            group_starts[np.diff(group_starts, append=len(group_ids)) == k] + k - 1
        )
        thresholds[group_ids[kth_idx]] = scores[kth_idx]
    return [queries.ids[group_ids], ids, scores]


class _Bucket:
    """A bucket of vectors with similar norms, sorted by descending norm."""

    def __init__(self, matrix: np.ndarray, norms: np.ndarray, k: int):
        self._matrix = matrix
        self._lengths = norms
        self._k = k
        self._coordinate_lists = None

    def survivors(
        self, queries: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (query indices, row indices) for the pairs that remain after pruning."""
        # A product of two norms is either 0 or at least 1. At 0, the cosine does not affect the score.
        upper_bounds = query_norms * self._lengths[0]
        min_cosines = (
            np.where(upper_bounds > 0, thresholds / upper_bounds.clip(min=1), -1).clip(
                min=-1
            )
            - _TOLERANCE
        )
        active = np.flatnonzero(upper_bounds * (1 + _TOLERANCE) >= thresholds)
        active = active[np.argsort(min_cosines[active])]
        low_cosine, high_cosine = np.split(
            active, [np.searchsorted(min_cosines[active], COORDINATE_PRUNING_FROM)]
        )

        for prune, selected in (
            (self._by_length, low_cosine),
            (self._by_coordinates, high_cosine),
        ):
            for start in range(0, len(selected), _QUERIES_PER_BATCH):
                batch = selected[start : start + _QUERIES_PER_BATCH]
                query_idx, row_idx = prune(
                    queries[batch], query_norms[batch], min_cosines[batch]
                )
                yield batch[query_idx], row_idx

    def _by_length(
        self, queries: np.ndarray, query_norms: np.ndarray, min_cosines: np.ndarray
    ) -> tuple:
        """Prune by norm, scoring only vectors whose norm is large enough for at least one query."""
        num_eligible = np.count_nonzero(
            self._lengths >= min_cosines.min() * self._lengths[0]
        )
        products = queries @ self._matrix[:num_eligible].T
        upper_bounds = query_norms * self._lengths[0]
        thresholds = min_cosines * upper_bounds
        # Keep k + 1 matches because the bucket may contain the query itself.
        limit = self._k + 1
        over_limit = np.flatnonzero(
            np.count_nonzero(products >= thresholds[:, None], axis=1) > limit
        )
        if len(over_limit):
            thresholds[over_limit] = (
                np.partition(products[over_limit], -limit)[:, -limit]
                - _TOLERANCE * upper_bounds[over_limit]
            )
        return np.nonzero(products >= thresholds[:, None])

    def _by_coordinates(
        self, queries: np.ndarray, query_norms: np.ndarray, min_cosines: np.ndarray
    ) -> tuple:
        """Keep the vectors whose direction lies in the feasible interval of each focus coordinate."""
        directions, sorted_rows, sorted_values = self._sorted_coordinates()
        focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES]
        # Triangle inequality: two vectors' angles to an axis differ by at most the angle between them.
        angles = np.arccos(
            (np.take_along_axis(queries, focus_dims, 1) / query_norms[:, None]).clip(
                -1, 1
            )
        )
        max_angles = np.arccos(min_cosines.clip(max=1 - _TOLERANCE))[:, None]
        low = np.cos((angles + max_angles).clip(max=np.pi)) - math.sqrt(_TOLERANCE)
        high = np.cos((angles - max_angles).clip(min=0)) + math.sqrt(_TOLERANCE)

        starts = np.searchsorted(sorted_values, 4 * focus_dims[:, 0] + low[:, 0])
        sizes = (
            np.searchsorted(sorted_values, 4 * focus_dims[:, 0] + high[:, 0]) - starts
        )
        query_idx = np.repeat(np.arange(len(queries)), sizes)
        row_idx = sorted_rows[expand_ranges(starts, sizes)]
        for i in range(1, focus_dims.shape[1]):
            values = directions[row_idx, focus_dims[query_idx, i]]
            feasible = (low[query_idx, i] <= values) & (values <= high[query_idx, i])
            query_idx = query_idx[feasible]
            row_idx = row_idx[feasible]
        meets_min_norm = (
            self._lengths[row_idx] >= min_cosines[query_idx] * self._lengths[0]
        )
        return query_idx[meets_min_norm], row_idx[meets_min_norm]

    def _sorted_coordinates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unit vectors and a sorted index per coordinate, built lazily and cached.

        The indexes are concatenated, with values offset by 4 * coordinate so their ranges never overlap.
        """
        if self._coordinate_lists is None:
            directions = self._matrix / self._lengths.clip(min=1)[:, None]
            values = (directions + 4 * np.arange(directions.shape[1])).T
            rows = np.argsort(values, axis=1)
            self._coordinate_lists = (
                directions,
                rows.ravel(),
                np.take_along_axis(values, rows, 1).ravel(),
            )
        return self._coordinate_lists


def _exact_products(
    queries: np.ndarray, query_idx: np.ndarray, shard: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute int64 inner products for the given pairs. Partial sums may wrap if the result fits."""
    scores = np.empty(len(row_idx), np.int64)
    batch_size = max(1, _COMPONENTS_PER_BATCH // shard.shape[1])
    for start in range(0, len(row_idx), batch_size):
        left, right = (
            queries[query_idx[start : start + batch_size]],
            shard[row_idx[start : start + batch_size]],
        )
        if any(
            np.abs(values).max() >= 2.0**63
            for values in (left, right, np.einsum("ij,ij->i", left, right))
        ):
            raise OverflowError(
                "An inner product does not fit in 64 bits; quantize with a smaller scale."
            )
        scores[start : start + batch_size] = np.einsum(
            "ij,ij->i", left.astype(np.int64), right.astype(np.int64)
        )
    return scores
