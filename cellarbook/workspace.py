"""Utilities for storing intermediate results and running independent steps concurrently.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources import filesystem

SLOW_BYTES_PER_TASK = 16 << 20

# Spark reports at least this size for a source with no statistics.
_UNKNOWN_SIZE = 1 << 60


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellarbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared folder."""
    return (output_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}").rstrip(
        "/"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return filesystem.TemporaryFolder(spark, shared_folder(spark)).path


class ScratchTables:
    """Scratch tables that are deleted together, by ``release`` or on exiting a ``with`` block."""

    def __init__(self) -> None:
        self._folders: list[filesystem.TemporaryFolder] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new scratch table in the shared folder and read it back."""
        spark = rows.sparkSession
        folder = filesystem.TemporaryFolder(spark, shared_folder(spark))
        self._folders.append(folder)
        rows.write.parquet(f"{folder.path}/rows")
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")

    def release(self) -> None:
        """Delete all tables stored so far. They cannot be read afterwards."""
        while self._folders:
            self._folders.pop().remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is kept until the application exits.

    Unlike caching, this truncates the lineage, lets each reader prune columns, and provides the
    size statistics Spark uses to choose a broadcast join.
    """
    return ScratchTables().store(rows)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``done``, materializing each result before deleting the previous one."""
    scratch = ScratchTables()
    rows = scratch.store(rows)
    while not done(rows):
        with scratch:
            scratch = ScratchTables()
            rows = scratch.store(step(rows))
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to suit the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the size of the source files of ``rows`` from plan statistics, without a scan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition, round-robin or by ``keys``, before CPU-heavy work such as decompression.

    Spark's default partitions are too large for such work and would leave cores idle. This
    creates at least one partition per core, and more as the input grows.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(num_cores, get_input_size_bytes(rows) // SLOW_BYTES_PER_TASK), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for actions run inside the ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
