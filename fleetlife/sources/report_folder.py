"""Storage for named report tables, with writes that can resume after an interruption."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlife.session import map_concurrently
from fleetlife.sources import folders

logger = logging.getLogger(__name__)

# Maps table names to builder functions, so completed tables are skipped without being built.
Outputs = Mapping[str, Callable[[], DataFrame]]


class ReportFolder:
    """Stores each report table in its own Parquet subfolder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._folder}/{name}"

    def missing(self, *names: str) -> list[str]:
        """Return the given table names whose output is missing or incomplete."""
        return [
            name
            for name in names
            if not folders.is_finished(self._spark, self.path(name))
        ]

    def write_missing(self, outputs: Outputs) -> None:
        """Write missing or incomplete tables concurrently, leaving completed tables untouched."""

        def write_table(name: str) -> None:
            outputs[name]().write.mode("overwrite").parquet(self.path(name))
            folders.mark_finished(self._spark, self.path(name))

        missing = self.missing(*outputs)
        map_concurrently(self._spark, write_table, missing)
        logger.info(
            "Wrote the %d missing of %d tables in %s",
            len(missing),
            len(outputs),
            self._folder,
        )

    def read(self, *names: str) -> DataFrame:
        """Read one table, or the union of several tables with the same schema."""
        return self._spark.read.parquet(*map(self.path, names))
