"""Readiness and data quality monitors for the input feeds.

Both are streaming aggregations. Their state holds one small row per day or per snapshot,
regardless of input volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.functions.months import is_late
from cellarbook.plans.reconcile.cleaning import is_usable
from cellarbook.schemas import (
    DATE,
    EXPORT_KINDS,
    LONG,
    SNAPSHOT_KEYS,
    SNAPSHOT_COLUMNS,
    TEXT,
    TIMESTAMP,
    WEB_COLUMNS,
    build_schema,
)
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.partitioned import PartitionedTable, snapshot_table
from cellarbook.sources.tables import read_input
from cellarbook.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_foreach_batch_query,
)
from cellarbook.workspace import cached, resolve_output_folder

_READINESS_SCHEMA = build_schema(
    SNAPSHOT_COLUMNS,
    erp_rows=LONG,
    bridge_rows=LONG,
    web_rows=LONG,
    ready_at=TIMESTAMP,
    last_landed_at=TIMESTAMP,
    status=TEXT,
)

_LANDING_QUALITY_SCHEMA = build_schema(
    landing_day=DATE,
    n_rows=LONG,
    n_blank=LONG,
    n_products=LONG,
    n_missing_sales=LONG,
    n_late=LONG,
)


def snapshot_readiness(exports: Exports) -> DataFrame:
    """Compute per snapshot: rows per export, when all three first had data, and arrival status."""
    export_kind = F.col("export_kind")
    landed_at = F.col("landed_at")
    arrival_times = {
        kind: F.when(export_kind == kind, landed_at) for kind in EXPORT_KINDS
    }
    counts = {
        f"{kind}_rows": F.count(timestamp) for kind, timestamp in arrival_times.items()
    }
    ready_at = F.when(
        F.least(*counts.values()) > 0, F.greatest(*map(F.min, arrival_times.values()))
    )
    arrivals_df = exports.map(
        lambda _, df: df.select(*SNAPSHOT_KEYS, "landed_at")
    ).stacked()
    snapshots_df = arrivals_df.groupBy(*SNAPSHOT_KEYS).agg(
        *(count.alias(name) for name, count in counts.items()),
        ready_at.alias("ready_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    status = (
        F.when(F.col("ready_at").isNull(), "incomplete")
        .when(is_late("last_landed_at"), "late")
        .otherwise("on_time")
    )
    return snapshots_df.withColumn("status", status)


def landing_quality(web: DataFrame) -> DataFrame:
    """Count total, blank and late rows, products, and products with null sales per arrival day."""
    is_blank = F.expr(" AND ".join(f"{name} IS NULL" for name in WEB_COLUMNS.names))
    is_product = is_usable("web")
    return web.groupBy(F.col("landed_at").cast("date").alias("landing_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_blank).alias("n_blank"),
        F.count_if(is_product).alias("n_products"),
        F.count_if(is_product & F.col("total_sales").isNull()).alias("n_missing_sales"),
        F.count_if(is_late()).alias("n_late"),
    )


def readiness_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table for ``snapshot_readiness``."""
    return snapshot_table(spark, folder, "readiness", _READINESS_SCHEMA)


def landing_quality_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table for ``landing_quality``."""
    partition_exprs = {"landing_year": "year(landing_day)"}
    return PartitionedTable(
        spark, f"{folder}/landing_quality", _LANDING_QUALITY_SCHEMA, partition_exprs
    )


def _upsert(table: PartitionedTable, updates_df: DataFrame, keys: list[str]) -> None:
    with cached(updates_df) as cached_df:
        table.replace(cached_df.select(*keys), cached_df)


def maintain_readiness(
    feeds: Exports, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Track whether each snapshot is on time for the run on the 15th, late or incomplete."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        _upsert(
            readiness_table(updates_df.sparkSession, folder), updates_df, SNAPSHOT_KEYS
        )

    checkpoint_dir = f"{folder}/progress/readiness"
    num_cores = feeds.erp.sparkSession.sparkContext.defaultParallelism
    return start_foreach_batch_query(
        snapshot_readiness(feeds),
        upsert_batch,
        checkpoint_dir,
        trigger,
        state_partitions=num_cores,
    )


def maintain_landing_quality(
    web: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that updates the web feed's daily data quality counts."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        _upsert(
            landing_quality_table(updates_df.sparkSession, folder),
            updates_df,
            ["landing_day"],
        )

    checkpoint_dir = f"{folder}/progress/landing_quality"
    return start_foreach_batch_query(
        landing_quality(web), upsert_batch, checkpoint_dir, trigger, state_partitions=4
    )


def stream_snapshot_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports through ``maintain_readiness`` and return the final table."""
    folder = resolve_output_folder(spark)
    arrival_dfs = [
        df.select(*SNAPSHOT_KEYS, "landed_at") for df in read_exports(spark, data_dir)
    ]
    replay(lambda *feeds: maintain_readiness(Exports(*feeds), folder), *arrival_dfs)
    return readiness_table(spark, folder).read()


def stream_landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the web export through ``maintain_landing_quality`` and return the final table."""
    folder = resolve_output_folder(spark)
    web_df = read_input(spark, data_dir, "web_export")
    replay(lambda feed: maintain_landing_quality(feed, folder), web_df)
    return landing_quality_table(spark, folder).read()
