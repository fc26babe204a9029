"""Tests for joining forecasts to observed failures and computing prognostic scores."""

import math
import re

import pytest

from fleetlife.operators.evaluation import (
    get_latest_forecasts,
    join_forecasts_to_failures,
)
from fleetlife.operators.maintenance import compute_prognostic_scores
from fleetlife.sources.scratch import create_literal_table
from fleetlife.sources.tables import read_table
from tests.comparison import get_physical_plan


def test_forecast_join_uses_one_sort_merge_join_and_no_hash_join(
    spark, awkward_fleet, failure_log, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    forecasts_df = get_latest_forecasts(
        read_table(spark, awkward_fleet, "forecast_log")
    )
    plan = get_physical_plan(join_forecasts_to_failures(forecasts_df, failure_log))
    assert "HashJoin" not in plan
    assert re.findall(r"\w+Join", plan.partition("FileScan")[0]) == ["SortMergeJoin"]


def test_prognostic_score_does_not_overflow_on_large_errors(spark):
    rows = [("far", 1, 1, 0, 10_000.0), ("far", 2, 1, 5, 5.0)]
    rows += [("near", 1, 1, 13, 0.0), ("near", 1, 2, 12, 32.0)]
    pairs_df = create_literal_table(
        spark,
        rows,
        "model string, unit long, time long, true_rul long, pred_rul double",
    )
    scores = dict(
        compute_prognostic_scores(pairs_df)
        .select("model", "log_asymmetric_score")
        .collect()
    )
    assert scores == pytest.approx(
        {"far": 1000 - math.log(2), "near": math.log((math.e + math.e**2) / 2)}
    )
