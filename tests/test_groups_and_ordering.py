"""Tests for ranks, running totals, medians and joins over groups that span multiple partitions."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from fleetlife.operators.groups import join_group_facts, get_top_k_per_group
from fleetlife.operators.ordering import with_rank, with_running_totals
from fleetlife.operators.quantiles import compute_exact_medians
from fleetlife.sources.scratch import create_literal_table, materialize
from tests.comparison import assert_same_rows, get_physical_plan

_rng = random.Random(3)
ROWS = sorted(
    (_rng.choice("aaaaaabcd"), _rng.randint(1, 20), time, _rng.randint(-9, 9))
    for time in range(500)
)


@pytest.fixture
def table(spark):
    return create_literal_table(
        spark, ROWS[::-1], "name string, unit bigint, time bigint, value bigint"
    )


def test_running_totals_match_python_reference(table):
    totals_df = with_running_totals(
        table, ["name"], ["unit", "time"], {"value": "sum", "time": "min"}
    )
    expected = []
    for _, group in groupby(ROWS, lambda row: row[0]):
        _, _, times, values = zip(*group, strict=True)
        expected += [
            (sum(values[:index]), sum(values), min(times[:index], default=None))
            for index in range(len(times))
        ]
    sorted_df = totals_df.orderBy("name", "unit", "time")
    assert (
        sorted_df.select("value_before", "value_overall", "time_before").collect()
        == expected
    )


def test_ranking_without_groups(table):
    ranked_df = with_rank(table, [], [desc("time")])
    assert ranked_df.filter("rank = 500 - time AND group_size = 500").count() == 500


def test_top_k_is_unchanged_above_window_group_limit_threshold(table, configure):
    expected = get_top_k_per_group(table, ["name"], ["value", "time"], 7).toArrow()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    assert expected.num_rows == 28
    assert_same_rows(
        get_top_k_per_group(table, ["name"], ["value", "time"], 7), expected
    )


def test_group_facts_are_joined_to_all_matching_rows(table, either_join):
    counts_df = materialize(table.filter("name != 'd'").groupBy("name").count())
    group_sizes = Counter(name for name, *_ in ROWS)
    joined_df = join_group_facts(table, counts_df, ["name"]).select(
        *table.columns, "count"
    )
    assert sorted(joined_df.collect()) == [
        (*row, group_sizes[row[0]]) for row in ROWS if row[0] != "d"
    ]


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_large_group_facts_use_salted_join_instead_of_broadcast(table, either_join):
    plan = get_physical_plan(
        join_group_facts(table, table.groupBy("name").count(), ["name"])
    )
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_medians_of_odd_and_even_counts(spark):
    rows = [
        ("odd", 1.0, 1),
        ("odd", 2.0, 1),
        ("odd", 9.0, 1),
        ("even", 1.0, 2),
        ("even", 4.0, 2),
    ]
    rows += [("tied", 1.0, 1), ("tied", 5.0, 2), ("tied", 7.0, 1), ("none", None, 0)]
    medians_df = compute_exact_medians(
        create_literal_table(spark, rows, "name string, value double, n bigint"),
        ["name"],
    )
    assert dict(medians_df.collect()) == {"odd": 2.0, "even": 2.5, "tied": 5.0}
