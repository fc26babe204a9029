"""Tests for scaling and window features, using cases small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import lit

from fleetlife.operators import features
from fleetlife.operators.cycles import get_current_cycles, unpivot_readings
from fleetlife.operators.features import ALL_FEATURES, FeatureSet
from fleetlife.operators.profiling import sensor_traces
from fleetlife.operators.scaling import Scaler, compute_moments, pool_moments
from fleetlife.queries import features_sql
from fleetlife.queries.common_sql import FEATURES
from fleetlife.queries.features import split_rows, split_units
from fleetlife.schema import SENSORS
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.fleets import make_log


def collect_column(df, column):
    return [row[column] for row in df.orderBy("time").collect()]


def statistics_of(log_df):
    feature_definitions = features.build_rolling_features(
        ["s2"]
    ) | features.build_trend_features(["s2"])
    return features.compute_sensor_statistics(log_df, feature_definitions)


def test_window_features_are_null_until_window_is_full(spark):
    stats_df = statistics_of(make_log(spark, s2=[1, 2, 4, 7, 11, 16, 22]))
    assert collect_column(stats_df, "s2_roll_mean") == [None] * 4 + [5, 8, 12]
    assert collect_column(stats_df, "s2_roll_std")[4:] == pytest.approx(
        [4.062019, 5.612486, 7.176350]
    )
    assert collect_column(stats_df, "s2_delta") == [None, 1, 2, 3, 4, 5, 6]
    assert collect_column(stats_df, "s2_slope") == [None] * 3 + [2, 3, 4, 5]


@pytest.mark.parametrize("missing", [None, math.nan, math.inf])
def test_windows_with_missing_readings_are_incomplete(spark, missing):
    log_df = make_log(spark, s2=[1, 2, 4, missing, 11, 16, 22, 29, 37])
    assert collect_column(statistics_of(log_df), "s2_slope") == [None] * 7 + [6, 7]
    assert collect_column(statistics_of(log_df), "s2_roll_mean") == [None] * 8 + [23]
    assert collect_column(features.get_complete_cycle_keys(log_df), "time") == [9]
    assert collect_column(
        features.with_windows(log_df).filter("is_complete"), "time"
    ) == [9]


def test_constant_readings_have_exactly_zero_stddev(spark):
    stats_df = statistics_of(make_log(spark, s2=[7721.37] * 5))
    assert stats_df.filter("time = 5").select(
        "s2_roll_mean", "s2_roll_std"
    ).first() == (7721.37, 0)


def test_scaler_standardizes_readings_and_detects_flat_sensors(spark):
    log_df = make_log(
        spark, s1=[431.29] * 3, s2=[1, 2, 3], s3=[1.0, 1.0001, 1.0], s4=[None] * 3
    )
    scaler = Scaler.fit(log_df)
    scaled_df = scaler.transform(log_df)
    assert collect_column(scaled_df, "s1") == [0, 0, 0]
    assert collect_column(scaled_df, "s2") == pytest.approx([-1.224745, 0, 1.224745])
    assert collect_column(scaled_df, "s4") == [None] * 3
    assert set(SENSORS) - set(scaler.flat_sensors) == {"s2", "s3", "s4"}


def test_mean_is_numerically_stable_over_many_readings(spark):
    readings_df = spark.range(0, 2_000_000, 1, 1).selectExpr(
        "0 AS position", "2.684D + id % 2 / 1e4 AS value"
    )
    assert compute_moments(readings_df).first()["mean"] == pytest.approx(
        2.68405, abs=1e-13
    )


def test_pooled_moments_match_global_moments(failure_log, either_join):
    readings_df = unpivot_readings(get_current_cycles(failure_log), ["unit"])
    assert_same_rows(
        pool_moments(compute_moments(readings_df, ["unit"])),
        compute_moments(readings_df),
    )


def test_scaler_rejects_missing_channel_or_zero_scale(spark, deployed_model):
    scaler_df = deployed_model.scaler.to_table(spark)
    with pytest.raises(ValueError, match="each of"):
        Scaler.from_table(scaler_df.filter("channel != 's4'"))
    with pytest.raises(ValueError, match="scale 0"):
        Scaler.from_table(scaler_df.withColumn("scale", lit(0.0)))


def test_feature_order():
    assert FeatureSet().names == list(FEATURES)
    assert len(ALL_FEATURES) == 108
    assert len(FeatureSet(("s9",)).names) == 105
    assert FeatureSet(selected=("s4_slope", "op1")).channel_positions == [6, 0]


@pytest.mark.parametrize(
    "options",
    [{"flat_sensors": ("s22",)}, {"selected": ("s1_delta",)}, {"roll_window": 1}],
)
def test_rejects_invalid_feature_sets(options):
    with pytest.raises(ValueError):
        FeatureSet(**options)


def test_scaling_after_windows_equals_scaling_before(deployed_model, service_log):
    raw_df = features.build_feature_vectors(
        features.with_windows(service_log), ALL_FEATURES.values(), scaler=None
    )
    scaled_df = features.scale_features(
        raw_df, deployed_model.feature_set.features.values(), deployed_model.scaler
    )
    assert_same_rows(scaled_df, deployed_model.vectors(service_log))


def test_train_test_splits_cover_all_complete_cycles(spark, awkward_fleet):
    complete_cycles = run_sql(features_sql.ENGINEER_FEATURES, awkward_fleet).select(
        ["unit", "time"]
    )
    row_split = split_rows(spark, awkward_fleet).toArrow()
    unit_split = split_units(spark, awkward_fleet).toArrow()
    assert_same_rows(row_split.select(["unit", "time"]), complete_cycles)
    counts_by_unit = complete_cycles.group_by("unit").aggregate([("time", "count")])
    assert_same_rows(
        unit_split.select([0, 1]),
        counts_by_unit.rename_columns(["unit", "feature_rows"]),
    )
    for split, size_column in ((row_split, "test_rows"), (unit_split, "test_units")):
        assert set(split[size_column].to_pylist()) == {
            sum(split["is_test"].to_pylist()),
            math.ceil(len(split) / 5),
        }


def test_sensor_traces_use_predicate_pushdown_and_column_pruning(failure_log):
    scan = get_physical_plan(sensor_traces(failure_log)).rpartition("FileScan")[2]
    assert "In(unit, [1,15,70])" in scan
    assert "s2#" in scan
    assert "s3#" not in scan
