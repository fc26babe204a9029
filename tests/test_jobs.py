"""End-to-end job tests, from input files or logs to persisted outputs."""

import math
import re
import shutil
from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest

from fleetlife.cli import main
from fleetlife.models import store
from fleetlife.operators.features import get_complete_cycle_keys
from fleetlife.plans.scoring import export_forecasts
from fleetlife.queries import common_sql, evaluation, features_sql, scoring, scoring_sql
from fleetlife.schema import FLAT_SENSORS
from fleetlife.sources.report_folder import ReportFolder
from tests.comparison import assert_same_rows, get_file_mtimes, run_sql
from tests.fleets import write_text_files


@pytest.fixture(scope="module")
def input_dir(sample_fleet, tmp_path_factory):
    return write_text_files(tmp_path_factory.mktemp("input"), sample_fleet)


@pytest.fixture(scope="module")
def labelled_cycles(awkward_fleet):
    table = run_sql(features_sql.ENGINEER_FEATURES, awkward_fleet)
    return table.select(["unit", "time", "rul"]).rename_columns({"rul": "true_rul"})


def test_score_command_writes_csv_and_diagnostics(
    spark, input_dir, sample_fleet, tmp_path, capsys
):
    main(
        [
            "score",
            "--input",
            input_dir,
            "--model",
            sample_fleet,
            "--output",
            str(tmp_path),
            "--with-truth",
        ]
    )

    labelled_sql = "FROM predictions LEFT JOIN truth USING (source, unit) ORDER BY ALL"
    expected = run_sql(
        f"{scoring_sql.TEST_FILE_PREDICTIONS_CTE} {labelled_sql}", sample_fleet
    ).to_pandas()
    actual = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("predictions/*/*.csv"))))
    assert list(actual.time) == list(expected.time)
    assert list(actual.predicted_RUL) == pytest.approx(list(expected.predicted_rul))
    assert "top 5 rows" in capsys.readouterr().out
    report = ReportFolder(spark, str(tmp_path))
    assert report.read("row_errors").count() == expected.final_rul.count()
    assert not report.missing("top_features", "residual_histogram", "residual_density")


def test_cli_lists_and_runs_queries(spark, awkward_fleet, tmp_path, capsys):
    main(["list"])
    assert "label_rul" in capsys.readouterr().out
    main(
        ["query", "label_rul", "--data", awkward_fleet, "--result", f"{tmp_path}/rows"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        run_sql(features_sql.LABEL_RUL, awkward_fleet),
    )


def test_training_with_custom_window_sizes(spark, input_dir, service_log, tmp_path):
    output_args = ["--model", f"{tmp_path}/model", "--report", f"{tmp_path}/report"]
    files = [f"{input_dir}/train_F00000{number}.txt" for number in (2, 3)]
    main(
        [
            "train",
            "--input",
            *files,
            *output_args,
            "--trees",
            "3",
            "--roll-window",
            "10",
            "--slope-window",
            "5",
        ]
    )
    model = store.load_model(spark, f"{tmp_path}/model")
    assert (model.feature_set.roll_window, model.feature_set.slope_window) == (10, 5)
    predictions_df = model.predict(service_log).dropna()
    assert_same_rows(
        predictions_df.select("unit", "time"), get_complete_cycle_keys(service_log, 9)
    )


def test_export_prints_preview_rows_for_each_model(spark, tmp_path, capsys):
    forecasts_df = spark.range(120 * 7).selectExpr(
        "id AS forecast_id",
        "'m' || id % 120 AS model",
        "1L AS unit",
        "id AS time",
        "1D AS predicted_rul",
    )
    export_forecasts(forecasts_df, str(tmp_path))
    preview_counts = Counter(
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()[1:]
    )
    assert preview_counts == {f"m{number}": 5 for number in range(120)}


def test_evaluation_rerun_preserves_existing_outputs(
    spark, awkward_fleet, empty_fleet, tmp_path
):
    first_result = evaluation.evaluation_run(
        spark, awkward_fleet, str(tmp_path)
    ).toArrow()
    original_mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(
        evaluation.evaluation_run(spark, empty_fleet, str(tmp_path)), first_result
    )
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_summary_is_written_once(spark, awkward_fleet, empty_fleet, tmp_path):
    residuals_sql = """
        SELECT unit, final_rul + last_time - time AS true_rul, true_rul - predicted_rul AS residual
        FROM predictions JOIN service_truth USING (unit) WHERE final_rul IS NOT NULL"""
    metrics_sql = f"{scoring_sql.SERVICE_PREDICTIONS_CTE} SELECT {common_sql.METRIC_COLUMNS} FROM ({residuals_sql})"
    (metrics,) = run_sql(metrics_sql, awkward_fleet).to_pylist()

    rows = scoring.report_summary(spark, awkward_fleet, str(tmp_path)).collect()
    assert len(rows) == 15
    assert {
        row.name: row.value for row in rows if row.section == "metric"
    } == pytest.approx(metrics)
    unit_mae_sql = f"SELECT unit::text, avg(abs(residual)) FROM ({residuals_sql}) GROUP BY unit ORDER BY 2"
    units, maes = (
        run_sql(f"{scoring_sql.SERVICE_PREDICTIONS_CTE} {unit_mae_sql}", awkward_fleet)
        .to_pydict()
        .values()
    )
    best_and_worst_maes = {row.name: row.value for row in rows if "unit" in row.section}
    assert best_and_worst_maes == pytest.approx(
        {units[0]: maes[0], units[-1]: maes[-1]}
    )
    assert all(row.display == f"{row.value:.2f}" for row in rows)
    assert sorted(
        scoring.report_summary(spark, empty_fleet, str(tmp_path)).collect()
    ) == sorted(rows)
