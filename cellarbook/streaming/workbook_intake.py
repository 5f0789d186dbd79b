"""Streaming ingestion of each export's latest workbook into a raw layer of sheet rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cellarbook.operators.joins import lookup_join
from cellarbook.schemas import (
    DELIVERY_KEYS,
    DELIVERY_COLUMNS,
    LONG,
    SNAPSHOT_EXPORT_KEYS,
    TEXT,
    build_schema,
    select_fields,
)
from cellarbook.sources.deliveries import deduplicate_deliveries, get_latest_deliveries
from cellarbook.sources.partitioned import PartitionedTable, snapshot_table
from cellarbook.sources.tables import read_input
from cellarbook.sources.workbooks import sheet_rows
from cellarbook.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_foreach_batch_query,
)
from cellarbook.workspace import cached, resolve_output_folder

log = logging.getLogger(__name__)

_ARRIVAL_COLUMNS = [*DELIVERY_KEYS, "landed_at"]


def delivery_log(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the log of each workbook's row count or error (``damage``). May contain duplicates."""
    schema = build_schema(
        select_fields(DELIVERY_COLUMNS, *_ARRIVAL_COLUMNS), n_rows=LONG, damage=TEXT
    )
    return snapshot_table(spark, folder, "delivery_log", schema)


def raw_layer_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of raw text rows from each export's latest workbook (none if corrupt)."""
    schema = build_schema(
        select_fields(DELIVERY_COLUMNS, *DELIVERY_KEYS),
        row_no=LONG,
        cells=ArrayType(TEXT),
    )
    return snapshot_table(spark, folder, "raw_rows", schema)


def ingest_workbooks(batch_df: DataFrame, folder: str) -> None:
    """Log a batch of workbooks and load those that are now the latest for their export.

    The latest delivery is determined from the log, so stale out-of-order deliveries and retried
    batches leave the raw layer unchanged.
    """
    spark = batch_df.sparkSession
    log_table = delivery_log(spark, folder)
    raw_table = raw_layer_table(spark, folder)
    files_df = deduplicate_deliveries(batch_df).select(*_ARRIVAL_COLUMNS, "file_bytes")
    parsed_df = (
        sheet_rows(files_df).drop("header").withColumn("cells", F.col("cells.text"))
    )
    parse_error = F.max("damage")
    status_df = parsed_df.groupBy(*_ARRIVAL_COLUMNS).agg(
        F.when(parse_error.isNull(), F.max("row_no")).alias("n_rows"),
        parse_error.alias("damage"),
    )
    with cached(parsed_df), cached(status_df):
        partitions = log_table.append(status_df)
        if not status_df.dropna(subset="damage").isEmpty():
            log.warning(
                "Unreadable workbooks have landed; see damage in %s", log_table.path
            )
        latest_df = get_latest_deliveries(log_table.read(partitions)).join(
            status_df, DELIVERY_KEYS, "left_semi"
        )
        updates_df = lookup_join(
            parsed_df,
            latest_df.where(F.col("damage").isNull()),
            ["file_id"],
            "left_semi",
        )
        raw_table.replace(
            latest_df.select(*SNAPSHOT_EXPORT_KEYS), updates_df, partitions
        )


def maintain_raw_layer(
    files: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that ingests workbooks into the raw layer as they arrive."""
    checkpoint_dir = f"{folder}/progress/raw_rows"
    return start_foreach_batch_query(
        files,
        lambda batch_df, _: ingest_workbooks(batch_df, folder),
        checkpoint_dir,
        trigger,
    )


def read_intake_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's delivery count and its latest workbook's read status and row count."""
    latest = F.max(F.struct("landed_at", "file_id", "n_rows"))
    by_export = delivery_log(spark, folder).read().groupBy(*SNAPSHOT_EXPORT_KEYS)
    return by_export.agg(
        latest.file_id.alias("file_id"),
        latest.landed_at.alias("landed_at"),
        F.count_distinct("file_id").alias("n_deliveries"),
        latest.n_rows.isNotNull().alias("readable"),
        latest.n_rows.alias("n_rows"),
    )


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivered workbooks through ``maintain_raw_layer`` and return the final status."""
    folder = resolve_output_folder(spark)
    files_df = read_input(spark, data_dir, "workbook_files")
    replay(lambda feed: maintain_raw_layer(feed, folder), files_df)
    return read_intake_status(spark, folder)
