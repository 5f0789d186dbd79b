"""Per-snapshot materialized views, updated as the three exports arrive.

A stream-stream join won't work because results need retractions: a late row can supersede its
duplicate, and any new price shifts the premium threshold for the whole snapshot. Instead, each
batch is appended to a log of received rows, from which the affected snapshots are recomputed.
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellarbook.operators.joins import lookup_join
from cellarbook.plans.reconcile.cleaning import is_usable
from cellarbook.plans.reconcile.revenue import reconcile, revenue_totals
from cellarbook.plans.segments.labels import PREMIUM, with_segments
from cellarbook.schemas import (
    LANDING_COLUMNS,
    PROJECTED_COLUMNS,
    REVENUE_TOTALS_SCHEMA,
    SEGMENT_LIST_SCHEMA,
    SNAPSHOT_KEYS,
    SNAPSHOT_PRODUCT_KEYS,
    select_fields,
)
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.partitioned import PartitionedTable, snapshot_table
from cellarbook.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_foreach_batch_query,
)
from cellarbook.workspace import cached, resolve_output_folder


def _project_columns(kind: str, rows: DataFrame) -> DataFrame:
    return rows.select(*LANDING_COLUMNS.names, *PROJECTED_COLUMNS[kind].names)


@dataclass(frozen=True)
class SnapshotView:
    """A materialized view computed by applying ``derive`` to each snapshot's revenue lines."""

    name: str
    schema: StructType
    derive: Callable[[DataFrame], DataFrame]
    reads_lines_twice: bool = False

    def table(self, spark: SparkSession, folder: str) -> PartitionedTable:
        """Return the view's backing table under ``folder``."""
        return snapshot_table(spark, folder, self.name, self.schema)

    def apply_batch(self, batch_df: DataFrame, folder: str) -> None:
        """Append unioned export rows to the log and recompute the affected snapshots.

        A retried batch appends its rows again, which is safe because cleaning deduplicates by key.
        """
        spark = batch_df.sparkSession
        received_log = snapshot_table(
            spark, folder, f"received/{self.name}", batch_df.schema
        )
        partitions = received_log.append(batch_df)
        affected_keys_df = batch_df.select(*SNAPSHOT_KEYS).distinct()
        exports_df = lookup_join(
            received_log.read(partitions), affected_keys_df, SNAPSHOT_KEYS, "left_semi"
        )
        lines_df = reconcile(Exports.from_stacked(exports_df))
        with cached(lines_df) if self.reads_lines_twice else nullcontext():
            self.table(spark, folder).replace(
                affected_keys_df, self.derive(lines_df), partitions
            )

    def maintain(
        self, feeds: Exports, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a query that updates the view from the three raw export streams."""
        valid_feeds = feeds.map(lambda kind, rows: rows.where(is_usable(kind))).map(
            _project_columns
        )
        return start_foreach_batch_query(
            valid_feeds.stacked().drop("landed_at"),
            lambda batch_df, _: self.apply_batch(batch_df, folder),
            f"{folder}/progress/{self.name}",
            trigger,
        )

    def replay(self, exports: Exports) -> DataFrame:
        """Build the view in a new folder by replaying historical exports, and return it."""
        spark = exports.erp.sparkSession
        folder = resolve_output_folder(spark)
        replay(
            lambda *feeds: self.maintain(Exports(*feeds), folder),
            *exports.map(_project_columns),
        )
        return self.table(spark, folder).read()


REVENUE_VIEW = SnapshotView("revenue_totals", REVENUE_TOTALS_SCHEMA, revenue_totals)

PREMIUM_VIEW = SnapshotView(
    "premium_products",
    select_fields(
        SEGMENT_LIST_SCHEMA,
        *SNAPSHOT_PRODUCT_KEYS,
        "sku",
        "product_name",
        "price",
        "z_score",
    ),
    lambda lines_df: with_segments(lines_df).where(F.col("segment") == PREMIUM),
    reads_lines_twice=True,
)


def stream_snapshot_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports through ``REVENUE_VIEW`` and return the monthly revenue totals."""
    return REVENUE_VIEW.replay(read_exports(spark, data_dir))


def stream_premium_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports through ``PREMIUM_VIEW`` and return the final premium product list."""
    return PREMIUM_VIEW.replay(read_exports(spark, data_dir))
