"""Data quality checks for input files and unit histories, to run before training or scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from fleetlife.operators.cycles import has_cycle_key
from fleetlife.operators.groups import join_group_facts
from fleetlife.operators.ordering import with_running_totals
from fleetlife.sources.data_files import FILE
from fleetlife.sources.scratch import materialize
from fleetlife.sources.telemetry_text import ACCEPTED, BLANK, FIELDS, REJECTIONS


def audit_telemetry_files(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status, plus the padded, superseded and unit counts of accepted lines."""
    is_accepted = col("status") == ACCEPTED
    line_counts = parsed.groupBy(*FILE, "status", "unit", "time").agg(
        count("*").alias("lines"), count_if(col("n_fields") < FIELDS).alias("short")
    )
    status_counts = [
        F.sum(when(col("status") == status, col("lines")).otherwise(0)).alias(status)
        for status in (BLANK, *REJECTIONS, ACCEPTED)
    ]
    return line_counts.groupBy(*FILE).agg(
        F.sum("lines").alias("n_lines"),
        *status_counts,
        F.sum(when(is_accepted, col("short")).otherwise(0)).alias("padded"),
        count_distinct(when(is_accepted, col("unit"))).alias("units"),
        F.sum(when(is_accepted, col("lines") - 1).otherwise(0)).alias("superseded"),
    )


def audit_truth_files(
    parsed_tests: DataFrame, truth: DataFrame, truth_files: DataFrame
) -> DataFrame:
    """Reconcile test units with ground truth values for each source.

    `truth_files` lists the `source` of every truth file, since an empty file has no truth rows.
    """
    is_accepted = col("status") == ACCEPTED
    presence_flags = (
        parsed_tests.select("source", "unit", is_accepted.alias("tested"))
        .unionByName(
            truth.select(
                "source", "unit", col("final_rul").isNotNull().alias("has_value")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            truth_files.select("source", lit(True).alias("has_file")),
            allowMissingColumns=True,
        )
    )
    unit_flags = presence_flags.groupBy("source", "unit").agg(
        *[F.max(flag).alias(flag) for flag in ("tested", "has_value", "has_file")]
    )
    is_tested = col("tested")
    has_value = col("has_value")
    return (
        unit_flags.groupBy("source")
        .agg(
            (count("has_file") > 0).alias("has_truth_file"),
            count_if(is_tested).alias("test_units"),
            count_if(has_value).alias("truth_values"),
            count_if(~has_value).alias("bad_values"),
            count_if(is_tested & has_value).alias("matched"),
        )
        .selectExpr(
            "*",
            "test_units - matched AS units_without_truth",
            "truth_values - matched AS values_without_unit",
        )
    )


def audit_unit_histories(deliveries: DataFrame) -> DataFrame:
    """Report each unit's duplicates, corrections, gaps and late cycles, which affect row-based windows.

    A cycle is late if it first arrived strictly after a later cycle of the same unit.
    """
    cycles = (
        deliveries.filter(has_cycle_key())
        .groupBy("unit", "time")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("reading_id").alias("versions"),
            F.min("received_at").alias("arrival"),
        )
    )
    # In descending order, the minimum time over the preceding rows is the time of the unit's next cycle.
    running_mins = with_running_totals(
        cycles, ["unit"], [desc("time")], {"time": "min", "arrival": "min"}
    )
    return running_mins.groupBy("unit").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows - versions) AS repeated_rows"),
        expr("count(*) AS cycles"),
        expr("sum(versions - 1) AS corrections"),
        expr("min(time) AS first_time"),
        expr("max(time) AS last_time"),
        expr("max(time) - min(time) - count(*) + 1 AS missing_cycles"),
        expr("coalesce(max(time_before - time - 1), 0) AS longest_gap"),
        expr("count_if(arrival > arrival_before) AS late_cycles"),
    )


def audit_failure_logs(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Report whether each failed unit's labels are final and how far they have shifted since the failure.

    Labels count down to the last cycle, so late-arriving cycles at the end of a log shift all of them.
    `status` is closed or open according to the unit's event, otherwise no_event or no_log. `late_cycles`
    counts cycles first received after the failure. They increased every label by `label_shift`, which is
    null if no cycle is known to have arrived before the failure. `changed_after_close` counts the cycles
    delivered after the log was closed.
    """
    events = materialize(events.select("unit", "failed_at", "closed_at").distinct())
    cycles = (
        deliveries.filter(has_cycle_key())
        .groupBy("unit", "time")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    unit_stats = (
        join_group_facts(cycles, events, ["unit"], how="left")
        .groupBy("unit")
        .agg(
            expr("count(*) AS cycles"),
            expr("count_if(first_at > failed_at) AS late_cycles"),
            expr("count_if(last_at > closed_at) AS changed_after_close"),
            expr(
                "max(time) - max(if(first_at <= failed_at, time, NULL)) AS label_shift"
            ),
        )
    )
    status = (
        when(isnull("failed_at"), "no_event")
        .when(isnull("cycles"), "no_log")
        .when(isnull("closed_at"), "open")
        .otherwise("closed")
    )
    counts = [
        zeroifnull(name).alias(name)
        for name in ("cycles", "late_cycles", "changed_after_close")
    ]
    return unit_stats.join(events, "unit", "full").select(
        "unit", status.alias("status"), *counts, "label_shift"
    )
