"""Read and write named files from Spark tasks, such as one workbook per shop and month.

Spark's writers generate their own file names and cannot write raw binary files, so this module
uses Arrow's file systems (local, HDFS, S3, GCS and Azure).
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellarbook.sources import filesystem

_BUFFER_BYTES = 1 << 20


@dataclass
class TaskFolder:
    """A shared folder accessed from tasks. The file system is opened lazily, inside the task."""

    uri: str

    @cached_property
    def _opened(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a stream for an atomic write, so failed or retried tasks publish no partial file."""
        fs, root = self._opened
        path = f"{root}/{name}"
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
        fs.move(temp_path, path)

    def put(self, name: str, content: bytes) -> None:
        """Write ``content`` to a file atomically."""
        with self.create(name) as stream:
            stream.write(content)

    def get(self, name: str) -> bytes:
        """Read a file as bytes."""
        fs, root = self._opened
        with fs.open_input_stream(f"{root}/{name}") as stream:
            return stream.read()


def _arrow_uri(spark_uri: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", spark_uri)


def task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Resolve a Spark path to a ``TaskFolder``."""
    return TaskFolder(_arrow_uri(filesystem.absolute_uri(spark, path)))


def open_file(uri: str) -> pa.NativeFile:
    """Open a buffered stream over the raw bytes of a file listed by Spark."""
    fs, path = FileSystem.from_uri(_arrow_uri(uri))
    return fs.open_input_stream(path, None, _BUFFER_BYTES)


def file_content(folder: TaskFolder, name: Column | str) -> Column:
    """Return each named file's bytes, or null for a missing name, without listing the folder."""

    @F.arrow_udf("binary")
    def read(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and folder.get(name) for name in names.to_pylist()], pa.binary()
        )

    return read(name)
