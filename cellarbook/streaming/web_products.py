"""Streaming cleaning and deduplication of web products, independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.plans.reconcile.cleaning import is_usable
from cellarbook.schemas import (
    INPUT_SCHEMAS,
    LONG,
    SNAPSHOT_SKU_KEYS,
    TIMESTAMP,
    build_schema,
    select_fields,
)
from cellarbook.sources.partitioned import PartitionedTable, snapshot_table
from cellarbook.sources.tables import read_input
from cellarbook.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_foreach_batch_query,
)
from cellarbook.workspace import resolve_output_folder

_VALUE_COLUMNS = ["src_row", "post_title", "total_sales"]
_TABLE_SCHEMA = build_schema(
    select_fields(INPUT_SCHEMAS["web_export"], *SNAPSHOT_SKU_KEYS, *_VALUE_COLUMNS),
    n_copies=LONG,
    last_landed_at=TIMESTAMP,
    batch_id=LONG,
)


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    return snapshot_table(spark, folder, "web_products", _TABLE_SCHEMA)


def upsert_web_rows(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert raw web rows into the affected partitions of the table.

    Each stored row records the ID of the last batch applied to it, so a retried batch is not
    double-counted, even if the first attempt wrote only some of its partitions.
    """
    table = _table(batch_df.sparkSession, folder)
    incoming_df = batch_df.where(is_usable("web")).select(
        *SNAPSHOT_SKU_KEYS,
        *_VALUE_COLUMNS,
        F.lit(1).alias("n_arrived"),
        F.col("landed_at").alias("last_landed_at"),
    )
    n_existing = F.coalesce(F.max("n_copies"), F.lit(0))
    n_incoming = F.count("n_arrived")
    already_applied = F.max("batch_id").eqNullSafe(batch_id)

    def merge(existing_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).groupBy(*SNAPSHOT_SKU_KEYS)
        return grouped.agg(
            *(F.min_by(name, "src_row").alias(name) for name in _VALUE_COLUMNS),
            F.when(already_applied, n_existing)
            .otherwise(n_existing + n_incoming)
            .alias("n_copies"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    table.update(merge, table.partitions_of(incoming_df))


def maintain_web_products(
    web: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate by snapshot and SKU, keeping the lowest ``src_row`` in any arrival order."""
    return start_foreach_batch_query(
        web,
        lambda batch_df, batch_id: upsert_web_rows(batch_df, batch_id, folder),
        f"{folder}/progress/web_products",
        trigger,
    )


def read_web_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned web products with their occurrence counts and latest arrival times."""
    return _table(spark, folder).read().drop("batch_id")


def stream_clean_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the web export through ``maintain_web_products`` and return the final table."""
    folder = resolve_output_folder(spark)
    required_columns = [*SNAPSHOT_SKU_KEYS, *_VALUE_COLUMNS, "post_type", "landed_at"]
    web_df = read_input(spark, data_dir, "web_export").select(*required_columns)
    replay(lambda feed: maintain_web_products(feed, folder), web_df)
    return read_web_products(spark, folder)
