"""Tests that the task count does not grow with the number of small files. All file contents are synthetic."""

import pytest

from fleetlife.session import get_shuffle_partitions
from fleetlife.sources.prediction_csv import (
    HEADER,
    read_numbered_prediction_csv,
    read_prediction_csv,
)
from tests.comparison import count_max_stage_tasks

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_files(spark, folder, text):
    """Write one file per source, with many more sources than the expected number of tasks per stage."""
    paths = {
        str(n): folder / f"source={n}" / "part-0"
        for n in range(get_shuffle_partitions(spark) + 40)
    }
    for path in paths.values():
        path.parent.mkdir(parents=True)
        path.write_text(text)
    return {source: str(path) for source, path in paths.items()}


@pytest.mark.parametrize("read", [read_prediction_csv, read_numbered_prediction_csv])
def test_prediction_file_listing_parallelism_is_capped(spark, tmp_path, read):
    paths = write_files(spark, tmp_path / "predictions", f"{HEADER}\n1,1,0.5\n")
    assert count_max_stage_tasks(
        spark, lambda: read(spark, str(tmp_path), "source")
    ) == get_shuffle_partitions(spark)
    assert sorted(
        row.source for row in read(spark, str(tmp_path), "source").collect()
    ) == sorted(paths)
