"""Tests for window operations over unit histories partitioned into blocks."""

import random

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from fleetlife.functions.blocks import BLOCK_CYCLES, REGION_CYCLES
from fleetlife.operators.history import with_lagged_rows
from fleetlife.operators.labels import with_rul
from fleetlife.sources.scratch import create_literal_table
from tests.comparison import get_physical_plan, count_shuffled_rows

_GAPS = [
    1,
    1,
    1,
    2,
    BLOCK_CYCLES - 1,
    BLOCK_CYCLES,
    5 * BLOCK_CYCLES,
    REGION_CYCLES,
    7 * REGION_CYCLES,
]


def generate_random_histories(num_units):
    rng = random.Random(1)
    histories = {}
    for unit in range(num_units):
        gaps = rng.sample(_GAPS, rng.randint(1, 5))
        times = [rng.choice([1, BLOCK_CYCLES - 3, REGION_CYCLES - 3, -5])]
        for _ in range(rng.randint(0, 60)):
            times.append(times[-1] + rng.choice(gaps))
        histories[unit] = times
    return histories


@pytest.mark.parametrize("depth", [1, 4, 10])
def test_lagged_rows_span_arbitrary_time_gaps(spark, either_join, depth):
    histories = generate_random_histories(200)
    rows = [(unit, time) for unit, times in histories.items() for time in times]
    lagged_df = with_lagged_rows(
        create_literal_table(spark, rows, "unit bigint, time bigint"),
        ["unit"],
        ["time"],
        depth,
    )
    lag_columns = [f"previous{lag}.time" for lag in range(1, depth + 1)]

    assert sorted(
        map(tuple, lagged_df.select("unit", "time", *lag_columns).collect())
    ) == [
        (
            unit,
            time,
            *[
                times[index - lag] if lag <= index else None
                for lag in range(1, depth + 1)
            ],
        )
        for unit, times in histories.items()
        for index, time in enumerate(times)
    ]


def test_lag_across_blocks_uses_latest_duplicate(spark):
    rows = [
        (1, 5, 2, "new"),
        (1, 5, 1, "old"),
        (1, 5, 2, "new"),
        (1, 3 * BLOCK_CYCLES, 3, "next"),
    ]
    log_df = create_literal_table(
        spark, rows, "unit bigint, time bigint, reading_id bigint, tag string"
    )
    lagged_df = with_lagged_rows(log_df, ["unit"], ["tag"], 2).orderBy("time")
    assert lagged_df.select("tag", "previous1.tag", "previous2.tag").collect() == [
        ("new", None, None),
        ("next", "new", None),
    ]


def test_long_history_is_distributed_across_partitions(spark):
    num_rows = 24 * BLOCK_CYCLES
    log_df = spark.range(num_rows).selectExpr("1L AS unit", "id AS time")
    labelled_df = with_rul(with_lagged_rows(log_df, ["unit"], ["time"], 1), log_df)
    partition_stats_df = labelled_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"),
        expr(
            f"count_if(previous1.time = time - 1 AND rul = {num_rows} - 1 - time) AS right"
        ),
    )
    partition_sizes, correct_counts = zip(
        *partition_stats_df.select("rows", "right").collect(), strict=True
    )
    assert (sum(partition_sizes), sum(correct_counts)) == (num_rows, num_rows - 1)
    assert max(partition_sizes) <= num_rows / 2


def test_readings_are_deduplicated_before_shuffle(spark):
    num_rows = 10 * BLOCK_CYCLES
    log_df = spark.range(num_rows).selectExpr(
        "1L AS unit", "least(id, 1) AS time", "id AS reading_id"
    )
    lagged_df = with_lagged_rows(log_df, ["unit"], ["reading_id"], 1)
    assert "Partial" in get_physical_plan(lagged_df).rpartition("Exchange")[2]
    assert lagged_df.orderBy("time").select(
        "reading_id", "previous1.reading_id"
    ).collect() == [
        (0, None),
        (num_rows - 1, 0),
    ]


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_regular_readings_are_shuffled_once_despite_skewed_units(spark, either_join):
    def make_skewed_log(num_regular_rows):
        regular_df = spark.range(num_regular_rows).selectExpr(
            "id div 100 + 10 AS unit", "id % 100 AS time", "id"
        )
        long_history_df = spark.range(300).selectExpr("1L", "id * 100", "id")
        duplicates_df = spark.range(5 * BLOCK_CYCLES).selectExpr("2L", "1L", "id")
        return (
            regular_df.union(long_history_df)
            .union(duplicates_df)
            .withColumnRenamed("id", "reading_id")
        )

    small_count, large_count = (
        count_shuffled_rows(with_lagged_rows(make_skewed_log(n), ["unit"], ["time"], 4))
        for n in (1000, 6000)
    )
    assert large_count - small_count == 5000


def test_feature_plan_has_one_shuffle_and_no_python_udfs(deployed_model, service_log):
    plan = get_physical_plan(deployed_model.vectors(service_log))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_labelling_does_not_reshuffle_features(deployed_model, service_log):
    plan = get_physical_plan(with_rul(deployed_model.vectors(service_log), service_log))
    assert plan.index("Window [lag") < plan.index("Exchange")
