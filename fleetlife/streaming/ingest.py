"""Streaming ingestion of telemetry text."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators.groups import deduplicate_by_version
from fleetlife.schema import READINGS_SCHEMA, TEXT_LINES_SCHEMA
from fleetlife.sources.data_files import FILE
from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.sources.telemetry_text import accepted_lines, parse_lines, rejected_lines
from fleetlife.streaming.job import StreamJob

_KEY = [*FILE, "unit", "time"]
_CYCLES_SCHEMA = f"source string, kind string, unit bigint, time bigint, line_no bigint, {READINGS_SCHEMA}"


class TextIngest(StreamJob):
    """Parses numbered lines, keeping the latest row per file and cycle. Invalid lines go to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cycles = KeyedTable(
            spark, f"{folder}/cycles", _CYCLES_SCHEMA, _KEY, ["line_no"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"{TEXT_LINES_SCHEMA}, reason string",
            [*FILE, "line_no"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(batch_df).persist()
        try:
            self.quarantine.upsert(rejected_lines(parsed_df).distinct())
            self._cycles.upsert(
                deduplicate_by_version(accepted_lines(parsed_df), _KEY, "line_no")
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        return self._cycles.read()
