"""Intermediate tables in the cluster's shared checkpoint folder.

A table written there survives executor loss, truncates the lineage of wide plans, and lets each
reader prune the columns it does not need.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlife.sources import folders

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the enclosing `scope` (or else the application) exits."""
    folder = f"{_get_shared_root(spark)}/fleetlife-{purpose}-{uuid.uuid4().hex}"
    cleanup = folders.create_temp_folder(spark, folder)
    if cleanup_stack := _scratch_scope.get():
        cleanup_stack.callback(cleanup)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required in long-running applications.

    DataFrames built in the block cannot be used afterwards.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a scan of it, or `df` itself if already materialized."""
    if df in _materialized_paths:
        return df
    spark = df.sparkSession
    path = f"{new_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def get_materialized_bytes(df: DataFrame) -> int:
    """Return the total file size of a DataFrame returned by `materialize`."""
    return folders.size_in_bytes(df.sparkSession, _materialized_paths[df])


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the plan, so the JVM reads it without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlife-"))
    return sc.getCheckpointDir()
