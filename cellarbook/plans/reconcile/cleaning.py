"""Clean and deduplicate each export to one row per key, so that joins don't silently fan out.

Invalid rows are filtered out before deduplication, which keeps the earliest row per key.
An incomplete row or an image attachment therefore never displaces a later valid row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.missing import any_missing
from cellarbook.operators.checks import (
    Check,
    is_zero,
    key_metrics,
    measure_keys,
    check_results,
)
from cellarbook.operators.dedup import keep_first, enforce_one_to_one
from cellarbook.operators.tally import sum_metrics
from cellarbook.schemas import BUSINESS_COLUMNS, ERP_COLUMNS, EXPORT_KEY, SNAPSHOT_KEYS
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.tables import read_input, write_findings, write_table
from cellarbook.workspace import resolve_output_folder

# Columns that must be populated in a clean export. Cleaning keeps a web product without
# total_sales, so that the check reports it instead of its revenue being silently dropped.
REQUIRED_COLUMNS = {
    "erp": ERP_COLUMNS.names,
    "bridge": ["product_id"],
    "web": ["sku", "total_sales"],
}


def is_usable(kind: str) -> Column:
    """Return the predicate for valid rows: complete ERP rows, or mappings and web products with a key."""
    if kind == "erp":
        return ~any_missing(ERP_COLUMNS)
    has_key = F.col(EXPORT_KEY[kind]).isNotNull()
    return has_key & (F.col("post_type") == "product") if kind == "web" else has_key


def clean_export(kind: str, rows: DataFrame) -> DataFrame:
    """Keep the earliest valid row per snapshot and key, with its business columns unchanged."""
    keys = [*SNAPSHOT_KEYS, EXPORT_KEY[kind]]
    non_key_columns = set(rows.columns) - set(keys)
    value_columns = [
        name
        for name in (*BUSINESS_COLUMNS[kind].names, "delivered")
        if name in non_key_columns
    ]
    valid_rows = rows.where(is_usable(kind)).selectExpr(
        *keys, "src_row", *value_columns
    )
    return keep_first(valid_rows, keys, ["src_row"])


def clean_exports(exports: Exports) -> Exports:
    """Clean all three exports."""
    return exports.map(clean_export)


def deduplicate_bridge_links(bridge: DataFrame) -> DataFrame:
    """Deduplicate the raw bridge so that each product and SKU appears at most once per snapshot."""
    links = bridge.select(*SNAPSHOT_KEYS, "product_id", "id_web", "src_row")
    return enforce_one_to_one(
        links, "product_id", "id_web", "src_row", by=SNAPSHOT_KEYS
    )


def measure_clean(kind: str, clean_df: DataFrame) -> DataFrame:
    """Compute the metrics required by ``clean_checks``."""
    return measure_keys(
        clean_df, SNAPSHOT_KEYS, [EXPORT_KEY[kind]], REQUIRED_COLUMNS[kind], kind
    )


def clean_and_measure(kind: str, rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean an export and return its keys, ``extra_columns`` and a struct of per-row metrics.

    The metrics reuse the partitioning from deduplication, so they need no extra shuffle.
    """
    clean_df = clean_export(kind, rows)
    keys = [*SNAPSHOT_KEYS, EXPORT_KEY[kind]]
    metrics = F.struct(*key_metrics(clean_df, keys, REQUIRED_COLUMNS[kind], kind))
    return clean_df.select(*keys, *extra_columns, metrics.alias(f"{kind}_figures"))


def clean_checks(kind: str) -> list[Check]:
    """Return the key uniqueness check, followed by a missing value check per required column."""
    missing_checks = [
        is_zero(f"{kind}_missing_{name}") for name in REQUIRED_COLUMNS[kind]
    ]
    return [is_zero(f"{kind}_repeated_keys"), *missing_checks]


def write_clean_export(kind: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Clean and write one export, then validate the written table and report failed checks."""
    folder = resolve_output_folder(rows.sparkSession, output_dir)
    stored = write_table(clean_export(kind, rows), f"{folder}/clean_{kind}")
    totals = sum_metrics(SNAPSHOT_KEYS, measure_clean(kind, stored))
    failed_checks = totals.select(
        *SNAPSHOT_KEYS, F.inline(check_results(clean_checks(kind)))
    ).where("NOT passed")
    write_findings(
        failed_checks,
        f"{folder}/clean_{kind}_failures",
        f"failed checks of the {kind} export",
    )
    return stored


def load_clean(spark: SparkSession, data_dir: str) -> Exports:
    """Read and clean the exports in ``data_dir``."""
    return clean_exports(read_exports(spark, data_dir))


def clean_erp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one complete ERP row per product. Suspicious values, such as negative prices, are kept.

    The output is checked for duplicate keys and missing values; see ``clean_erp_failures``.
    """
    return write_clean_export(
        "erp", read_input(spark, data_dir, "erp_export"), output_dir
    )


def clean_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one mapping per ERP product. Its SKU may be null or shared with other products.

    The earliest row is kept even if only a later one has a SKU. Failed checks on the output are
    written to ``clean_bridge_failures``.
    """
    return write_clean_export(
        "bridge", read_input(spark, data_dir, "bridge_export"), output_dir
    )


def clean_web(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one product row per SKU with all its columns, dropping blank rows and attachments.

    Products with a missing ``total_sales`` are kept, and their snapshots are listed in
    ``clean_web_failures``.
    """
    return write_clean_export(
        "web", read_input(spark, data_dir, "web_export"), output_dir
    )


def load_one_to_one_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bridge as a strict one-to-one mapping; a shared SKU maps to the lowest product id."""
    return deduplicate_bridge_links(read_input(spark, data_dir, "bridge_export"))
