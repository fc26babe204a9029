"""Test streaming jobs on out-of-order input, with a failure and restart between micro-batches."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fleetlife.queries import common_sql, streams_sql
from fleetlife.sources.tables import read_table, stream_table
from fleetlife.streaming.ingest import TextIngest
from fleetlife.streaming.monitors import (
    DailyDrift,
    LowRulAlerts,
    UnitStatus,
    WeeklyErrors,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def survives(spark, awkward_fleet, tmp_path):
    """Return a function that asserts a job recovers from a crash and matches its reference SQL.

    The input table is randomly split into two halves. The job crashes after writing the first
    half but before Spark commits the batch to the checkpoint. A new instance then replays that
    batch and processes the second half.
    """

    def assert_recovers(job_class, table_name, reference_sql, **options):
        create_job = partial(job_class, spark, f"{tmp_path}/job", **options)
        rows = pq.read_table(f"{awkward_fleet}/{table_name}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(rows.num_rows), 2
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def write_batch_and_fail(batch_df, batch_id):
            create_job().apply(batch_df, batch_id)
            raise RuntimeError("power cut")

        pq.write_table(rows.take(batch_indices[0]), input_dir / "0.parquet")
        failing_job = create_job()
        failing_job.apply = write_batch_and_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.catch_up(stream_table(spark, str(tmp_path), table_name))

        pq.write_table(rows.take(batch_indices[1]), input_dir / "1.parquet")
        job = create_job()
        expected = run_sql(reference_sql, awkward_fleet)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), table_name))
        assert_same_rows(result_df.select(expected.column_names), expected)
        return job

    return assert_recovers


def test_text_ingest(survives, awkward_fleet):
    job = survives(TextIngest, "telemetry_lines", streams_sql.INGESTED_TEXT)
    rejected_sql = f"""
        WITH {common_sql.LINES_CTE}
        SELECT source, kind, line_no, status AS reason FROM lines WHERE status NOT IN ('blank', 'accepted')"""
    assert_same_rows(
        job.quarantine.read().drop("line"), run_sql(rejected_sql, awkward_fleet)
    )


def test_unit_status(survives):
    survives(UnitStatus, "service_cycles", streams_sql.UNIT_STATUS)


def test_daily_drift(survives, deployed_model):
    survives(
        DailyDrift,
        "service_cycles",
        streams_sql.DAILY_DRIFT,
        scaler=deployed_model.scaler,
    )


def test_low_rul_alerts(survives):
    survives(LowRulAlerts, "forecast_log", streams_sql.LOW_RUL_ALERTS)


def test_weekly_errors(survives, failure_log):
    survives(
        WeeklyErrors, "forecast_log", streams_sql.WEEKLY_ERRORS, failure_log=failure_log
    )
