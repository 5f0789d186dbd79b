"""Incremental updates to the stored revenue table from corrected CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cellarbook.operators.joins import lookup_join
from cellarbook.plans.reconcile.revenue import reconcile
from cellarbook.schemas import (
    PROJECTED_COLUMNS,
    PRODUCT_REVENUE_SCHEMA,
    SNAPSHOT_KEYS,
    SNAPSHOT_EXPORT_KEYS,
    build_schema,
)
from cellarbook.sources.csv_deliveries import csv_records
from cellarbook.sources.deliveries import (
    delivery_problems,
    get_earliest_deliveries,
    get_latest_deliveries,
    get_valid_exports,
)
from cellarbook.sources.partitioned import PartitionedTable, snapshot_table
from cellarbook.sources.tables import read_input, write_findings
from cellarbook.workspace import materialize, resolve_output_folder


def revenue_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the revenue table, where ``run_no`` identifies the run that wrote each row."""
    schema = build_schema(PRODUCT_REVENUE_SCHEMA, run_no=IntegerType())
    return snapshot_table(spark, folder, "product_revenue", schema)


def overwrite_snapshots(files: DataFrame, folder: str, run_no: int) -> None:
    """Overwrite revenue for the snapshots in ``files``, which must have one delivery per export.

    Products absent from a correction are deleted. A snapshot with a missing or invalid file is
    left unchanged and listed in ``skipped_snapshots``.
    """
    records = materialize(csv_records(files, PROJECTED_COLUMNS))
    path = f"{folder}/skipped_snapshots/run_no={run_no}"
    problems = write_findings(delivery_problems(records), path, "skipped snapshots")
    delivered_snapshots = records.where(F.col("row_no") == 0).select(*SNAPSHOT_KEYS)
    valid_snapshots = lookup_join(
        delivered_snapshots, problems, SNAPSHOT_KEYS, "left_anti"
    )
    revenue = reconcile(get_valid_exports(records, problems)).withColumn(
        "run_no", F.lit(run_no)
    )
    revenue_table(files.sparkSession, folder).replace(valid_snapshots, revenue)


def corrected_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery of each export for snapshots with any redelivered export."""
    exports = files.groupBy(*SNAPSHOT_EXPORT_KEYS).agg(
        (F.min("file_id") < F.max("file_id")).alias("again")
    )
    corrected_snapshots = materialize(exports.where("again").select(*SNAPSHOT_KEYS))
    return get_latest_deliveries(
        lookup_join(files, corrected_snapshots, SNAPSHOT_KEYS, "left_semi")
    )


def rerun_corrected_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the initial deliveries, reprocess only corrected snapshots, and return the table."""
    folder = resolve_output_folder(spark, output_dir)
    files = read_input(spark, data_dir, "csv_files")
    overwrite_snapshots(get_earliest_deliveries(files), folder, run_no=1)
    overwrite_snapshots(corrected_deliveries(files), folder, run_no=2)
    return revenue_table(spark, folder).read()
