"""Tests that compare approximate and sampled results with exact results."""

import numpy as np
import pytest

from fleetlife.operators.profiling import approx_active_units
from fleetlife.queries import (
    common_sql,
    evaluation,
    evaluation_sql,
    features_sql,
    quality,
    scoring,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, percent, population):
    assert (population == value).any()
    assert (population < value).mean() <= percent / 100 + 0.001
    assert (population <= value).mean() >= percent / 100 - 0.001


def test_approx_sensor_quantiles(spark, fleet):
    cycles = run_sql(f"WITH {common_sql.SERVICE_CTE} FROM service", fleet).to_pandas()
    quantiles = quality.approx_sensor_quantiles(spark, fleet).collect()
    assert len(quantiles) == 24 * 7
    for channel, percent, n, value in quantiles:
        assert n == cycles[channel].count()
        assert_is_quantile(value, percent, cycles[channel].dropna())


def test_approx_error_quantiles(spark, fleet):
    errors = (
        run_sql(evaluation_sql.ROW_ERRORS, fleet).to_pandas().groupby("model").abs_error
    )
    quantiles = evaluation.approx_error_quantiles(spark, fleet).collect()
    assert len(quantiles) == errors.ngroups * 5
    for model, percent, n, value in quantiles:
        assert n == len(errors.get_group(model))
        assert_is_quantile(value, percent, errors.get_group(model))


def test_approx_distinct_counts(spark, fleet):
    exact = run_sql(
        """
        SELECT coalesce(month, 'all') AS period, count(*) AS n_rows, count(DISTINCT unit) AS units,
               count(DISTINCT (unit, time)) AS cycles
        FROM (SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month FROM service_cycles)
        WHERE unit IS NOT NULL AND time IS NOT NULL GROUP BY ROLLUP (month) ORDER BY period
        """,
        fleet,
    ).to_pandas()
    estimates = quality.approx_active_units(spark, fleet).orderBy("period").toPandas()
    assert estimates[["period", "n_rows"]].equals(exact[["period", "n_rows"]])
    np.testing.assert_allclose(
        estimates[["units", "cycles"]], exact[["units", "cycles"]], rtol=0.03
    )


def test_distinct_counts_above_sketch_size_ignore_order_and_duplicates(spark):
    log_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id div 4 AS unit", "id AS time", "now() AS received_at"
    )
    (estimates,) = (
        approx_active_units(log_df).select("units", "cycles").distinct().collect()
    )
    assert estimates == pytest.approx((50_000, 200_000), rel=0.03)
    actual_df = approx_active_units(log_df.union(log_df).repartition(5))
    assert actual_df.select("units", "cycles").distinct().collect() == [estimates]


def test_binned_density_approximates_exact_density(spark, fleet):
    exact = (
        run_sql(evaluation_sql.RESIDUAL_DENSITY, fleet)
        .to_pandas()
        .set_index(["model", "point"])
    )
    estimates = (
        evaluation.approx_residual_density(spark, fleet)
        .toPandas()
        .set_index(["model", "point"])
    )
    assert sorted(estimates.index) == sorted(exact.index)
    max_errors = (estimates.density - exact.density).abs().groupby("model").max()
    assert (max_errors <= 0.001 * exact.density.groupby("model").max()).all()


def test_sampled_pairs_are_a_uniform_deterministic_subset(spark, fleet):
    pairs = run_sql(evaluation_sql.ROW_ERRORS, fleet).to_pandas()
    sample = evaluation.sample_true_vs_predicted(spark, fleet).toArrow()
    samples_by_model = sample.to_pandas().merge(pairs).groupby("model")
    for model, population in pairs.groupby("model"):
        model_sample = samples_by_model.get_group(model)
        assert sorted(model_sample.slot) == list(
            range(1, min(1000, len(population)) + 1)
        )
        assert set(model_sample.n) == {len(population)}
        for column in ("true_rul", "residual"):
            for value in population[column].quantile(np.linspace(0, 1, 21)):
                assert (
                    abs(
                        (model_sample[column] <= value).mean()
                        - (population[column] <= value).mean()
                    )
                    < 0.06
                )
    assert_same_rows(
        evaluation.sample_true_vs_predicted(spark, fleet), sample, tolerance=0
    )


def test_safe_rul_bounds_have_about_90_percent_coverage(spark, sample_fleet):
    ground_truth = run_sql(features_sql.ATTACH_TRUTH, sample_fleet).to_pandas()
    labelled = (
        scoring.safe_rul_bounds(spark, sample_fleet)
        .toPandas()
        .merge(ground_truth)
        .dropna()
    )
    assert len(labelled) > 150
    assert 0.8 < (labelled.true_rul >= labelled.safe_rul).mean() < 0.98
