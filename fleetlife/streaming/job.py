"""Base class for streaming jobs with an output folder, a checkpoint and an idempotent batch handler.

Corrections arrive weeks late, so jobs use no watermark and never drop late data. On restart Spark
replays the uncommitted batch, and since every sink is an upsert, no rows are lost or duplicated.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlife.session import session_defaults
from fleetlife.sources import scratch

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` or, by default, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_defaults(stream.sparkSession, _STATE_STORE_DEFAULTS):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._apply_and_tidy)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            self.apply(batch_df, batch_id)
