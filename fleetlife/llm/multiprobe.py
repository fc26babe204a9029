"""Approximate maximum inner product search using multiprobe p-stable LSH.

Candidates are mapped onto a sphere by adding one coordinate, which reduces maximum inner product
search to Euclidean nearest neighbour search (Neyshabur and Srebro, 2015). Each table quantizes a few
Gaussian projections into slots (Datar et al., 2004). A query probes its own bucket and those one
slot away in some projections, most likely first (Lv et al., 2007). Results from all tables are
merged and reranked by exact inner product.

The number of probes needed depends on the data, so it is calibrated against brute-force search on a
sample of the queries.
"""

import heapq
import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, explode, lit, sequence, xxhash64

from fleetlife.llm import vectors
from fleetlife.llm.arrays import expand_ranges, sizes_to_offsets
from fleetlife.llm.vectors import Search, Vectors
from fleetlife.schema import SEED

_log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Bucket keys are reduced modulo this directory size, which is many times a shard's row count.
_DIRECTORY_SIZE = 1 << 21
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ProbeSettings:
    """LSH index parameters and the per-query probe budget.

    A query probes `probes` buckets in each shard, out of a possible `tables` * `perturbations`.
    If `probes` is None, it is calibrated to the smallest value at which `calibration_queries`
    sampled queries reach `target_recall` against their true neighbours among all candidates.
    """

    tables: int = 48
    projections: int = 12
    slot_width: float = 2.5
    perturbations: int = 192
    probes: int | None = None
    target_recall: float = 0.96
    calibration_queries: int = 256
    seed: int = SEED


class Calibration(NamedTuple):
    """A probe count and its recall on the sampled queries, measured against brute-force search."""

    probes: int
    recall: float


class _LshIndex:
    """The LSH tables for one shard."""

    def __init__(self, candidates: np.ndarray, settings: ProbeSettings):
        rng = np.random.default_rng(settings.seed)
        shape = (settings.tables, settings.projections)
        self._directions = (
            rng.normal(size=(candidates.shape[1] + 1, *shape)) / settings.slot_width
        )
        self._shifts = rng.random(shape)
        # Keys are linear in the slots, so computing a neighbouring bucket's key takes one addition.
        self._multipliers = rng.integers(_DIRECTORY_SIZE, size=shape)
        self._salts = rng.integers(_DIRECTORY_SIZE, size=settings.tables)
        self._moves = _perturbation_sets(settings.projections, settings.perturbations)

        scaled = candidates / np.abs(candidates).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        augmented = np.column_stack(
            [scaled / np.sqrt(sq_norms.max()), np.sqrt(1 - sq_norms / sq_norms.max())]
        )
        batches = np.split(
            augmented, range(_ROWS_PER_BATCH, len(augmented), _ROWS_PER_BATCH)
        )
        self.keys = (
            np.concatenate([self._hash(batch)[0] for batch in batches])
            % _DIRECTORY_SIZE
        )

        self._rows = np.argsort(self.keys, axis=None) // settings.tables
        self._directory = sizes_to_offsets(
            np.bincount(self.keys.ravel(), None, _DIRECTORY_SIZE)
        ).astype(np.int32)

    def probe_sequence(self, query: np.ndarray, probes: int) -> np.ndarray:
        """Return the keys of the top `probes` buckets across all tables, most likely first.

        Buckets are ranked by the sum of squared distances from the query to the slot boundaries
        that must be crossed to reach them. A lower cost means a more likely bucket.
        """
        query = query / np.abs(query).max()
        keys, slot_offsets = self._hash(np.append(query / np.linalg.norm(query), 0))
        distances = np.hstack([slot_offsets, 1 - slot_offsets])
        key_deltas = np.hstack([-self._multipliers, self._multipliers])
        boundary_order = np.argsort(distances, axis=1)
        costs = (
            np.take_along_axis(distances, boundary_order, 1) ** 2 @ self._moves
        ).ravel()
        perturbed_keys = (
            keys[:, None]
            + np.take_along_axis(key_deltas, boundary_order, 1) @ self._moves
        ).ravel()

        selected = np.argpartition(costs, min(probes, len(costs)) - 1)[:probes]
        return perturbed_keys[selected[np.argsort(costs[selected])]].astype(
            np.int64
        ) & (_DIRECTORY_SIZE - 1)

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the given buckets, in ascending order."""
        starts = self._directory[buckets]
        row_mask = np.zeros(len(self.keys), bool)
        row_mask[
            self._rows[expand_ranges(starts, self._directory[buckets + 1] - starts)]
        ] = True
        return np.flatnonzero(row_mask)

    def _hash(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = np.tensordot(points, self._directions, 1) + self._shifts
        slots = np.floor(projected)
        return (slots.astype(np.int64) * self._multipliers).sum(
            axis=-1
        ) + self._salts, projected - slots


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: ProbeSettings = ProbeSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding` columns. Every candidate is indexed, and a query never
    matches its own id. If its buckets in a shard hold at most `k` rows, it falls back to a full scan
    of the shard, so it gets `k` matches whenever that many exist. Ties go to the smaller id.

    Null ids and vectors that are null, empty, zero or non-finite are ignored. Inputs are deduplicated
    by id, vectors of different dimensions are never compared, and empty input produces no rows.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    probes = settings.probes or _calibrate(queries, candidates, k, settings).probes
    return _search_all_shards(
        queries,
        candidates,
        k,
        partial(_search_shard, k, probes, settings),
        _MATCH_SCHEMA,
    )


def calibrate(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: ProbeSettings = ProbeSettings(),
) -> Calibration:
    """Return the probe count that `approximate_neighbours` would choose, and its measured recall."""
    return _calibrate(
        _prepare_vectors(queries), _prepare_vectors(candidates), k, settings
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return vectors.deduplicate_by_id(
        vectors.filter_finite_vectors(df).filter(exists("vector", lambda x: x != 0))
    )


def _calibrate(
    queries: DataFrame, candidates: DataFrame, k: int, settings: ProbeSettings
) -> Calibration:
    sample = queries.orderBy(xxhash64("id", lit(settings.seed))).limit(
        settings.calibration_queries
    )
    schema = f"{_MATCH_SCHEMA}, probes double"
    ground_truth = _search_all_shards(
        sample, candidates, k, partial(_probes_needed, k, settings), schema
    )
    required_probes = ground_truth.select("probes").toArrow()["probes"].to_numpy()
    if not len(required_probes):
        return Calibration(settings.tables, 1.0)

    target_probes = np.quantile(
        required_probes, settings.target_recall, method="higher"
    )
    probes = int(
        np.clip(
            target_probes, settings.tables, settings.tables * settings.perturbations
        )
    )
    recall = float(np.mean(required_probes <= probes))
    level = logging.INFO if recall >= settings.target_recall else logging.WARNING
    _log.log(
        level,
        "%d probes find %.3f of the true neighbours of the sampled queries",
        probes,
        recall,
    )
    return Calibration(probes, recall)


def _search_all_shards(
    queries: DataFrame, candidates: DataFrame, k: int, search: Search, schema: str
) -> DataFrame:
    num_shards = vectors.num_partitions_for(candidates.count(), vectors.SHARD_ROWS)
    num_blocks = vectors.num_partitions_for(queries.count(), vectors.BLOCK_ROWS)
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    sharded_candidates = candidates.withColumn(
        "shard", vectors.partition_for_id(num_shards)
    )
    return vectors.merge_matches(
        vectors.search_tiles(
            replicated_queries, sharded_candidates, num_blocks, search, schema
        ),
        k,
    )


def _search_shard(
    k: int, probes: int, settings: ProbeSettings, queries: Vectors, shard: Vectors
) -> list:
    index = _LshIndex(shard.matrix, settings)
    matches = []
    for query_id, query in zip(*queries, strict=True):
        rows = index.rows_in(index.probe_sequence(query, probes))
        if len(rows) <= k:
            rows = np.arange(len(shard.ids))
        rows, scores = _rerank(query_id, query, shard, rows, k)
        matches.append((np.full(len(rows), query_id), shard.ids[rows], scores))
    return [np.concatenate(column) for column in zip(*matches, strict=True)]


def _probes_needed(
    k: int, settings: ProbeSettings, queries: Vectors, shard: Vectors
) -> list:
    """Return the exact top `k` matches in a shard, each with the number of probes needed to find it."""
    index = _LshIndex(shard.matrix, settings)
    matches = []
    for query_id, query in zip(*queries, strict=True):
        rows, scores = _rerank(query_id, query, shard, np.arange(len(shard.ids)), k)
        buckets = index.probe_sequence(query, settings.tables * settings.perturbations)
        probed_keys, first_probe = np.unique(buckets, return_index=True)
        positions = np.searchsorted(probed_keys, index.keys[rows]).clip(
            max=len(probed_keys) - 1
        )
        probes = np.where(
            probed_keys[positions] == index.keys[rows],
            first_probe[positions] + 1,
            np.inf,
        ).min(axis=1)
        matches.append((np.full(len(rows), query_id), shard.ids[rows], scores, probes))
    return [np.concatenate(column) for column in zip(*matches, strict=True)]


def _rerank(query_id: int, query: np.ndarray, shard: Vectors, rows: np.ndarray, k: int):
    """Return the top `k` rows by exact inner product and their scores. `rows` must be sorted ascending."""
    rows = rows[shard.ids[rows] != query_id]
    # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
    scores = np.einsum("ij,j->i", shard.matrix.take(rows, axis=0), query)
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return rows[top_k], scores[top_k]


def _perturbation_sets(num_projections: int, max_sets: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as columns of a 0/1 matrix.

    Boundaries are indexed by their distance from the query, so j and 2 * num_projections - 1 - j
    belong to the same projection and are mutually exclusive. The first set is empty and represents
    the query's own bucket.
    """
    num_boundaries = 2 * num_projections
    near_distances = np.arange(1, num_projections + 1) / (2 * (num_projections + 1))
    expected_costs = np.concatenate([near_distances, 1 - near_distances[::-1]]) ** 2

    selected, heap = [()], [(expected_costs[0], (0,))]
    while heap and len(selected) < max_sets:
        cost, boundaries = heapq.heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            selected.append(boundaries)
        last = boundaries[-1]
        if last + 1 < num_boundaries:
            heapq.heappush(
                heap,
                (
                    cost + expected_costs[last + 1] - expected_costs[last],
                    (*boundaries[:-1], last + 1),
                ),
            )
            heapq.heappush(
                heap, (cost + expected_costs[last + 1], (*boundaries, last + 1))
            )

    perturbations = np.zeros((num_boundaries, len(selected)))
    for column, boundaries in enumerate(selected):
        perturbations[list(boundaries), column] = 1
    return perturbations
