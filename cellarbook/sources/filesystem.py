"""File and directory operations that DataFrames lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_PARALLEL_REQUESTS = 6


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return sorted entry names starting with ``prefix``; empty if the directory is missing."""
    fs, hadoop_path = _resolve(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so it resolves the same way in every task."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.exists(hadoop_path) else 0


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file whose presence or content records job progress."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.writeBytes(text)


def write_markers(spark: SparkSession, paths: Iterable[str], text: str = "") -> None:
    """Write marker files concurrently, since each requires a round trip to the file system."""
    with ThreadPoolExecutor(_MAX_PARALLEL_REQUESTS) as pool:
        list(pool.map(lambda path: write_marker(spark, path, text), paths))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, source = _resolve(spark, path)
    _, destination = _resolve(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {new_path}.")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A randomly named directory under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"Could not make a new folder at {self.path}.")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
