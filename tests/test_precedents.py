"""Tests that compare the nearest-neighbour search for similar failures with a brute-force search."""

import numpy as np
import pytest

from fleetlife.models import precedents
from fleetlife.queries import common_sql as sql
from fleetlife.queries import scoring
from fleetlife.schema import NON_FLAT_SENSORS
from tests.comparison import run_sql

ROLLING_MEAN_COLUMNS = [f"{sensor}_roll_mean" for sensor in NON_FLAT_SENSORS]


def load_signatures(table, data_dir):
    query = f"""
        WITH {sql.cycles(table)}, {sql.build_deployed_scaled_cte(table)}, {sql.build_complete_cycles_cte()}
        SELECT unit, time, last_time - time AS rul, {", ".join(ROLLING_MEAN_COLUMNS)} FROM complete ORDER BY unit, time"""
    return run_sql(query, data_dir).to_pandas().set_index(["unit", "time"])


def check_matches_and_get_distance_ratios(matches_df, data_dir, k):
    """Validate all matches and return each unit's ratio of total match distance to the brute-force minimum."""
    failures = load_signatures("failure", data_dir)
    latest = load_signatures("service", data_dir).groupby("unit").tail(1)
    matches_by_cycle = matches_df.orderBy("rank").toPandas().groupby(["unit", "time"])
    ratios = []
    assert set(matches_by_cycle.groups) == set(latest.index)
    for cycle, cycle_matches in matches_by_cycle:
        distances = np.sqrt(
            (
                (
                    failures[ROLLING_MEAN_COLUMNS]
                    - latest.loc[cycle, ROLLING_MEAN_COLUMNS]
                )
                ** 2
            ).sum(axis=1)
        )
        nearest_distances = distances.groupby("unit").min().nsmallest(k)
        matched_keys = list(
            zip(cycle_matches.failed_unit, cycle_matches.failed_time, strict=True)
        )
        assert list(cycle_matches["rank"]) == list(range(1, len(nearest_distances) + 1))
        assert (
            cycle_matches.failed_unit.is_unique
            and cycle_matches.distance.is_monotonic_increasing
        )
        assert list(cycle_matches.distance) == pytest.approx(
            list(distances[matched_keys])
        )
        assert list(cycle_matches.matched_rul) == list(failures.rul[matched_keys])
        assert list(cycle_matches.estimated_rul.unique()) == pytest.approx(
            [cycle_matches.matched_rul.mean()]
        )
        ratios.append(cycle_matches.distance.sum() / nearest_distances.sum())
    return np.array(ratios)


def test_match_distances_are_within_10_percent_of_optimal(spark, sample_fleet):
    assert (
        check_matches_and_get_distance_ratios(
            scoring.similar_failures(spark, sample_fleet), sample_fleet, 5
        ).max()
        < 1.1
    )


def test_search_expands_until_all_failed_units_are_found(
    awkward_fleet, service_log, failure_log, deployed_model, monkeypatch
):
    monkeypatch.setattr(precedents, "_TILE_ROWS", 9)
    matches_df = precedents.similar_failures(
        service_log, failure_log, deployed_model.scaler, k=100
    )
    assert check_matches_and_get_distance_ratios(
        matches_df, awkward_fleet, 100
    ) == pytest.approx(1)


@pytest.mark.parametrize("k", [1, 5, 500])
@pytest.mark.parametrize("offset", [0, 1e9])
def test_candidate_pruning_keeps_nearest_cycles_and_breaks_ties_by_key(k, offset):
    rng = np.random.default_rng(0)
    queries, candidates = (
        offset + rng.integers(3, size=(num_rows, 4)) / 3 for num_rows in (150, 2000)
    )
    units = np.sort(rng.integers(-100, 100, len(candidates)))
    indices, distances = precedents._nearest_units(queries, candidates, units, k)
    for query, actual_indices, actual_distances in zip(
        queries, indices, distances, strict=True
    ):
        all_distances = np.linalg.norm(candidates - query, axis=1)
        order = np.argsort(all_distances, kind="stable")
        expected = order[np.sort(np.unique(units[order], return_index=True)[1])[:k]]
        assert (list(actual_indices), list(actual_distances)) == (
            list(expected),
            list(all_distances[expected]),
        )


def test_candidate_pruning_limits_exact_distance_computations(monkeypatch):
    rng = np.random.default_rng(0)
    original_norm = np.linalg.norm
    batch_sizes = []
    queries = rng.normal(size=(100, 15))
    candidates = rng.normal(size=(4000, 15))
    monkeypatch.setattr(
        np.linalg,
        "norm",
        lambda x, axis: batch_sizes.append(len(x)) or original_norm(x, axis=axis),
    )
    precedents._nearest_units(queries, candidates, np.arange(len(candidates)) // 4, 5)
    assert 5 * len(queries) <= sum(batch_sizes) <= 10 * len(queries)
