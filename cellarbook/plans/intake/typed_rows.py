"""Parsing of all delivered files into typed rows, including superseded deliveries.

A file that does not match its declared schema is rejected entirely, because a partially read export
would look like a smaller catalog. Rejected files are listed with their reason in
``<output_dir>/rejected_files``. No cleaning is applied: blank and duplicate rows are preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.schemas import (
    DELIVERY_KEYS,
    ERP_COLUMNS,
    SNAPSHOT_KEYS,
    WEB_COLUMNS,
    select_fields,
)
from cellarbook.sources.csv_deliveries import csv_records
from cellarbook.sources.deliveries import (
    filter_data_rows,
    deduplicate_deliveries,
    rejected_files,
)
from cellarbook.sources.tables import read_input, write_findings
from cellarbook.sources.workbooks import workbook_records
from cellarbook.workspace import materialize, resolve_output_folder

_WEB_SHEET_COLUMNS = select_fields(
    WEB_COLUMNS, "sku", "post_type", "post_title", "total_sales", "post_date"
)
_WEB_CSV_COLUMNS = select_fields(
    WEB_COLUMNS, "sku", "post_type", "post_title", "post_excerpt", "total_sales"
)


def reject_invalid_files(
    records: DataFrame, row_number: Column, output_dir: str | None
) -> DataFrame:
    """Report invalid files and return the data rows of the valid ones."""
    records = materialize(records)
    path = f"{resolve_output_folder(records.sparkSession, output_dir)}/rejected_files"
    rejected = write_findings(rejected_files(records), path, "rejected files")
    valid_rows = filter_data_rows(records, rejected, ["file_id"])
    return valid_rows.select(
        "file_id",
        row_number,
        *SNAPSHOT_KEYS,
        *valid_rows.drop(*DELIVERY_KEYS, "row_no").columns,
    )


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the workbook deliveries in ``data_dir``."""
    return deduplicate_deliveries(read_input(spark, data_dir, "workbook_files"))


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the CSV deliveries in ``data_dir``."""
    return deduplicate_deliveries(read_input(spark, data_dir, "csv_files"))


def _sheet_row() -> Column:
    return (F.col("row_no") + 1).alias("sheet_row")


def _record_no() -> Column:
    return F.col("row_no").alias("record_no")


def read_erp_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read prices and stock from ERP workbooks. ``sheet_row`` is the 1-based spreadsheet row."""
    records = workbook_records(load_workbooks(spark, data_dir), {"erp": ERP_COLUMNS})
    return reject_invalid_files(records, _sheet_row(), output_dir)


def read_web_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read listings from web workbooks, restoring SKUs and dates that were stored as numbers."""
    records = workbook_records(
        load_workbooks(spark, data_dir), {"web": _WEB_SHEET_COLUMNS}
    )
    return reject_invalid_files(records, _sheet_row(), output_dir)


def read_erp_csv_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the ERP CSV files by column position, ignoring header names."""
    records = csv_records(
        load_csv_files(spark, data_dir), {"erp": ERP_COLUMNS}, by_position=True
    )
    return reject_invalid_files(records, _record_no(), output_dir)


def read_web_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the web CSV files by header name, leaving multi-line text and numeric SKUs intact."""
    records = csv_records(load_csv_files(spark, data_dir), {"web": _WEB_CSV_COLUMNS})
    return reject_invalid_files(records, _record_no(), output_dir)
