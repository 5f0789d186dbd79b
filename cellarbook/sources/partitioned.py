"""A Parquet table that is updated incrementally by overwriting only the affected partitions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarbook.operators.joins import lookup_join
from cellarbook.sources import filesystem
from cellarbook.sources.tables import empty_dataframe, write_table

# A new snapshot table gets one shop bucket per month for every this many cluster cores.
CORES_PER_BUCKET = 8

# Salt each partition across up to this many write tasks; Spark splits oversized ones further.
_WRITERS_PER_PARTITION = 8

_BUCKETS_MARKER = "_SHOP_BUCKETS_"

# Table path suffixes for the latest staged update and a marker that is non-empty during a swap.
_STAGING_DIR = ".staged"
_SWAP_MARKER = ".swap"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table at ``path`` with a bounded number of partitions.

    ``partitioning`` maps each partition column to the SQL expression that computes it. Partitions
    are identified by relative path, such as ``period=2024-06-01/shop_bucket=3``.

    Partition overwrites are not atomic, so each update is first written in full to a staging
    directory. If the job fails during the swap, the next update completes it from the staged copy
    without data loss. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Mapping[str, str]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(expr) for name, expr in self.partitioning.items()}
        )

    def _partition(self) -> Column:
        path_exprs = (f"'{name}=' || {name}" for name in self.partitioning)
        return F.expr(" || '/' || ".join(path_exprs))

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table that was never written is empty."""
        if partitions is None:
            top_level_prefix = f"{next(iter(self.partitioning))}="
            partitions = filesystem.list_names(self.spark, self.path, top_level_prefix)
        paths = [f"{self.path}/{partition}" for partition in partitions]
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that ``rows`` belong to."""
        return [
            row[0]
            for row in self._placed(rows).select(self._partition()).distinct().collect()
        ]

    def _write(self, rows: DataFrame, path: str, mode: str) -> list[str]:
        observation = Observation()
        (
            self._placed(rows.selectExpr(*self.schema.names))
            .withColumn("_writer", F.expr(f"pmod(hash(*), {_WRITERS_PER_PARTITION})"))
            .hint("rebalance", *self.partitioning, "_writer")
            .drop("_writer")
            .observe(observation, F.collect_set(self._partition()).alias("partitions"))
            .write.option("partitionOverwriteMode", "static")
            .parquet(path, mode, partitionBy=list(self.partitioning))
        )
        return list(observation.get["partitions"])

    def _swap_in_staged(self) -> None:
        filesystem.write_marker(self.spark, self.path + _SWAP_MARKER, "under way")
        staged_df = self.spark.read.schema(self.schema).parquet(
            self.path + _STAGING_DIR
        )
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partitionBy=list(self.partitioning))
        filesystem.write_marker(self.spark, self.path + _SWAP_MARKER)

    def append(self, rows: DataFrame) -> list[str]:
        """Append ``rows`` and return the partitions written."""
        return self._write(rows, self.path, "append")

    def update(
        self, transform: Callable[[DataFrame], DataFrame], partitions: list[str]
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows."""
        if filesystem.get_file_size(self.spark, self.path + _SWAP_MARKER):
            self._swap_in_staged()
        staged_partitions = self._write(
            transform(self.read(partitions)), self.path + _STAGING_DIR, "overwrite"
        )
        if staged_partitions:
            self._swap_in_staged()
        for empty_partition in set(partitions or ()) - set(staged_partitions):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partitioning)
            write_table(empty_df, f"{self.path}/{empty_partition}")

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Replace all existing rows that match ``keys_df`` with ``rows``. Idempotent.

        The key columns must determine the partition. Keys with no new rows are deleted. Pass the
        keys' ``partitions`` if they are already known.
        """

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            unmatched_df = lookup_join(
                existing_df, keys_df, keys_df.columns, "left_anti"
            )
            return unmatched_df.unionByName(rows.selectExpr(*self.schema.names))

        self.update(
            replace_matching_rows,
            self.partitions_of(keys_df) if partitions is None else partitions,
        )


def get_or_init_bucket_count(spark: SparkSession, folder: str, suggested: int) -> int:
    """Return the bucket count stored in ``folder``, initializing it to ``suggested`` if unset."""
    for marker in filesystem.list_names(spark, folder, _BUCKETS_MARKER):
        return int(marker.removeprefix(_BUCKETS_MARKER))
    filesystem.write_marker(spark, f"{folder}/{_BUCKETS_MARKER}{suggested}")
    return suggested


def snapshot_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> PartitionedTable:
    """Return the table ``<folder>/<name>``, partitioned by month and shop bucket to limit rewrites.

    The bucket count is derived from the size of the first cluster to use ``folder``. It is stored
    there and shared by all its tables, so a snapshot maps to the same partition in each.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = get_or_init_bucket_count(
        spark, folder, max(1, int(num_cores / CORES_PER_BUCKET))
    )
    partitioning = {
        "period": "period",
        "shop_bucket": f"pmod(xxhash64(shop_id), {num_buckets})",
    }
    return PartitionedTable(spark, f"{folder}/{name}", schema, partitioning)
