"""Write binary files directly from tasks and commit them with a manifest.

Each task writes to a unique temporary file and renames it on completion. Final names and contents
depend only on the task's rows, so writes from retried or speculative tasks are idempotent. The
manifest is written last, and readers see only the files it lists.

Tasks access the folder through `pyarrow.fs`, so both Hadoop and Arrow must support its URI scheme.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fleetlife.session import get_shuffle_partitions
from fleetlife.sources import folders


def prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Return the output folder's full URI. Raise `FileExistsError` if it already has committed output."""
    if _manifest_versions(spark, folder).latest():
        raise FileExistsError(f"{folder} already holds a committed output.")
    return folders.resolve_uri(spark, folder)


@contextmanager
def create(address: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is renamed to `name` only if the block succeeds."""
    file_system, folder = _resolve_filesystem(address)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(address: str, name: str) -> pa.NativeFile:
    """Open a committed file for random-access reads."""
    file_system, folder = _resolve_filesystem(address)
    return file_system.open_input_file(f"{folder}/{name}")


def commit(files: DataFrame, folder: str) -> DataFrame:
    """Evaluate `files` to trigger the file writes, then save and return its rows as the manifest."""
    _manifest_versions(files.sparkSession, folder).write(files)
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file. Raise an error if an incomplete job left no manifest."""
    return _manifest_versions(spark, folder).read()


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest to distribute its files evenly across reader tasks."""
    return manifest.repartition(
        max(1, min(manifest.count(), get_shuffle_partitions(manifest.sparkSession)))
    )


def _manifest_versions(spark: SparkSession, folder: str) -> folders.VersionedFolder:
    return folders.VersionedFolder(spark, f"{folder}/manifest")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
