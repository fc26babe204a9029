"""Tests for reading telemetry and ground truth files and writing predictions. All test data is synthetic."""

import pytest

from fleetlife.queries.common_sql import LINES_CTE, TRUTH_CTE
from fleetlife.sources.folders import VersionedFolder
from fleetlife.sources.prediction_csv import write_prediction_csv
from fleetlife.sources.scratch import create_literal_table


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_csv_is_sorted_across_files_and_overwrites_existing_output(spark, tmp_path):
    schema = "model string, unit bigint, time bigint, predicted_rul double"
    rows = [
        ("new", unit, time, (time - 3) / 7)
        for unit in range(1, 13)
        for time in range(1, 13)
    ]
    write_prediction_csv(
        create_literal_table(spark, [("old", 1, 1, 0.0)], schema),
        str(tmp_path),
        "model",
    )
    write_prediction_csv(
        create_literal_table(spark, rows[::-1], schema), str(tmp_path), "model"
    )

    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("predictions/*/*.csv"))
    ]
    assert len(lines_per_file) > 1
    assert {lines[0] for lines in lines_per_file} == {"unit,time,predicted_RUL"}
    written_rows = [
        tuple(map(float, line.split(",")))
        for lines in lines_per_file
        for line in lines[1:]
    ]
    assert written_rows == [row[1:] for row in rows]
