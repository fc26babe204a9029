"""Directory utilities for any file system that Spark can write to.

No renames or locks are used. An output is committed only once its success marker exists, and the
marker is written last, so the protocol is also safe on object stores.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def has_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any files, searching recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount() > 0


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which is independent of host and working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_file_uri(spark: SparkSession, path: str) -> str:
    """Like `resolve_uri`, but raise `FileNotFoundError` if the path is missing or is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        raise FileNotFoundError(f"There is no file {path}.")
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the success marker, unless Spark's committer already has."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker_path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_temp_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder, which must not already exist, and return a callback that deletes it.

    If the callback is never called, the folder is deleted when the application exits.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    return cleanup


class VersionedFolder:
    """Numbered version subfolders, each committed atomically. Supports only a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def path(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.folder}/v{version:08d}"

    def finished(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        return list(filter(self._is_finished, self._begun()))

    def latest(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next(filter(self._is_finished, reversed(self._begun())), None)

    @contextmanager
    def add(self) -> Iterator[int]:
        """Yield a new version number and commit that version if the block exits without error."""
        version = max(self._begun(), default=0) + 1
        yield version
        mark_finished(self._spark, self.path(version))

    def write(self, df: DataFrame) -> None:
        """Write `df` to Parquet as a new version."""
        with self.add() as version:
            df.write.parquet(self.path(version))

    def read(self) -> DataFrame:
        """Read the latest version committed by `write`."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.folder} has no finished version.")
        return self._spark.read.parquet(self.path(version))

    def _begun(self) -> list[int]:
        return [
            int(name[1:])
            for name in glob_names(self._spark, f"{self.folder}/v{'[0-9]' * 8}")
        ]

    def _is_finished(self, version: int) -> bool:
        return is_finished(self._spark, self.path(version))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
