"""Tests for forward-filling missing readings within and across the blocks of a unit's history."""

from fleetlife.functions.blocks import BLOCK_CYCLES
from fleetlife.operators import repair
from fleetlife.operators.ordering import with_running_totals
from fleetlife.schema import CHANNELS
from fleetlife.sources.scratch import create_literal_table


def with_other_channels(df):
    return df.selectExpr(
        "*", *(f"1D AS {channel}" for channel in CHANNELS if channel != "s2")
    )


def test_forward_fill_spans_blocks_without_valid_readings(spark, either_join):
    late_time = 3 * BLOCK_CYCLES
    cycles = [
        (1, -1, None),
        (1, 1, 7.0),
        (1, 2, 8.0),
        (1, 2, None),
        (1, BLOCK_CYCLES, float("nan")),
    ]
    cycles += [
        (1, late_time, None),
        (1, late_time + 1, 9.0),
        (1, late_time + 3, None),
        (2, late_time, None),
        (None, 1, 5.0),
    ]
    rows = [(reading_id, *cycle) for reading_id, cycle in enumerate(cycles)]
    log_df = create_literal_table(
        spark, rows, "reading_id bigint, unit bigint, time bigint, s2 double"
    )
    filled_df = repair.fill_forward(with_other_channels(log_df)).orderBy("unit", "time")
    assert filled_df.select(
        "unit", "time", "s2", "filled", "sensors_filled", "oldest_fill"
    ).collect() == [
        (1, -1, None, 0, False, 0),
        (1, 1, 7, 0, False, 0),
        (1, 2, 7, 1, True, 1),
        (1, BLOCK_CYCLES, 7, 1, True, BLOCK_CYCLES - 1),
        (1, late_time, 7, 1, True, late_time - 1),
        (1, late_time + 1, 9, 0, False, 0),
        (1, late_time + 3, 9, 1, True, 2),
        (2, late_time, None, 0, False, 0),
    ]


def test_cross_block_fill_processes_only_block_ends_of_long_histories(
    spark, monkeypatch
):
    input_row_counts = []

    def running_totals_spy(df, *args):
        input_row_counts.append(df.count())
        return with_running_totals(df, *args)

    monkeypatch.setattr(repair, "with_running_totals", running_totals_spy)
    short_histories_df = spark.range(1000).selectExpr(
        "id div 10 + 1 AS unit", "id % 10 AS time", "id AS reading_id"
    )
    long_history_df = spark.range(2 * BLOCK_CYCLES).selectExpr("0L", "id", "id + 1000")
    log_df = with_other_channels(
        short_histories_df.union(long_history_df).selectExpr(
            "*", "if(time = 0, 5D, NULL) AS s2"
        )
    )
    assert (
        repair.fill_forward(log_df).filter("s2 = 5 AND oldest_fill = time").count()
        == log_df.count()
    )
    assert input_row_counts == [2]
