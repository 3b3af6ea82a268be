"""Hadoop FileSystem helpers for small files on any file system that Spark can access."""

from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths in ``folder`` that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def last_glob_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last ``glob_paths`` result, if any, without fetching the others from the JVM."""
    statuses = _glob(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a random output path under ``parent``, registered for ``remove_owned_folder``."""
    path = f"{parent}/{prefix}-{uuid4().hex[:12]}"
    _owned_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete an ``allocate_owned_folder`` path or a direct child. Return False for other paths."""
    if _owned_folders.isdisjoint([path, path.rpartition("/")[0]]):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not move {path} to {new_path}.")


def sizes(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Return the size in bytes of each file in ``folder`` that matches a glob pattern."""
    return [status.getLen() for status in _glob(spark, folder, pattern)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write.

    Raises ``FileExistsError`` if the file exists and ``overwrite`` is false.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not overwrite and fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    file_context.rename(temp_path, hadoop_path, options)


class TemporaryFolder:
    """A new folder with a random name, deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/stage-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
