"""The three exports that every shop sends each month, and their control totals."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join
from cellarbook.operators.tally import union_by_name
from cellarbook.schemas import (
    EXPECTED_VALUES_SCHEMA,
    EXPORT_KINDS,
    PROJECTED_COLUMNS,
    SNAPSHOT_KEYS,
)
from cellarbook.sources import filesystem
from cellarbook.sources.tables import empty_dataframe, read_input


class Exports(NamedTuple):
    """Raw or cleaned export DataFrames covering any number of snapshots."""

    erp: DataFrame
    """Prices and stock, by ``product_id``."""
    bridge: DataFrame
    """The mapping from ``product_id`` to ``id_web``, the web shop's SKU."""
    web: DataFrame
    """Titles and units sold, by ``sku``."""

    @classmethod
    def from_stacked(cls, df: DataFrame, *extra_columns: str) -> "Exports":
        """Split ``df`` by ``export_kind``, keeping the required columns and ``extra_columns``."""
        exports = cls._make(
            df.where(F.col("export_kind") == kind) for kind in EXPORT_KINDS
        )
        return exports.needed_columns(*extra_columns)

    def needed_columns(self, *extra_columns: str) -> "Exports":
        """Select the columns required for reconciliation, plus ``extra_columns``."""
        keys = ["src_row", *SNAPSHOT_KEYS]
        return self.map(
            lambda kind, df: df.select(
                *keys, *PROJECTED_COLUMNS[kind].names, *extra_columns
            )
        )

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over ``(kind, df)`` pairs."""
        return zip(EXPORT_KINDS, self)

    def map(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Exports":
        """Apply ``transform(kind, df)`` to each export."""
        return Exports._make(transform(kind, df) for kind, df in self.items())

    def where(self, condition: Column) -> "Exports":
        """Apply the same filter to all three exports."""
        return self.map(lambda _, df: df.where(condition))

    def within(self, snapshots_df: DataFrame) -> "Exports":
        """Filter each export to the given snapshots."""
        return self.map(
            lambda _, df: lookup_join(df, snapshots_df, SNAPSHOT_KEYS, "left_semi")
        )

    def stacked(self) -> DataFrame:
        """Union all exports into one DataFrame, tagged with ``export_kind``."""
        return union_by_name(
            df.select(F.lit(kind).alias("export_kind"), "*")
            for kind, df in self.items()
        )

    def snapshots(self) -> DataFrame:
        """Return the distinct snapshot keys across all exports."""
        return union_by_name(df.select(*SNAPSHOT_KEYS) for df in self).distinct()


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the raw exports from ``data_dir``."""
    return Exports._make(
        read_input(spark, data_dir, f"{kind}_export") for kind in EXPORT_KINDS
    )


def read_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually entered control totals, one row per snapshot. The table is optional."""
    if not filesystem.exists(spark, f"{data_dir}/expected_values.parquet"):
        return empty_dataframe(spark, EXPECTED_VALUES_SCHEMA)
    return read_input(spark, data_dir, "expected_values").distinct()
