"""Audits of the rows dropped by cleaning and the cases where its rules affect the result."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.missing import all_missing
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.reconcile.cleaning import is_usable
from cellarbook.schemas import (
    BUSINESS_COLUMNS,
    EXPORT_KEY,
    PROJECTED_COLUMNS,
    SNAPSHOT_KEYS,
    SNAPSHOT_SKU_KEYS,
)
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.tables import read_input, write_table
from cellarbook.workspace import materialize, resolve_output_folder, run_concurrently


def _drop_reason(kind: str) -> Column:
    return (
        F.when(is_usable(kind), "duplicate")
        .when(all_missing(BUSINESS_COLUMNS[kind]), "blank")
        .when(F.col(EXPORT_KEY[kind]).isNull(), "no_key")
        .otherwise("not_product" if kind == "web" else "incomplete")
    )


def find_dropped_rows(kind: str, rows: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with a ``reason`` and, for duplicates, ``kept_src_row``.

    Duplicate keys are computed from the key columns alone. There are usually few, in which case
    Spark broadcasts them and the wide raw rows are never shuffled.
    """
    keys = [*SNAPSHOT_KEYS, EXPORT_KEY[kind]]
    usable = is_usable(kind).eqNullSafe(True)
    duplicate_keys = (
        rows.where(is_usable(kind))
        .groupBy(*keys)
        .agg(F.min("src_row").alias("kept_src_row"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return (
        lookup_join(rows, materialize(duplicate_keys), keys, "left")
        .where(~usable | (F.col("src_row") > F.col("kept_src_row")))
        .select(
            *rows.columns,
            _drop_reason(kind).alias("reason"),
            F.when(usable, F.col("kept_src_row")).alias("kept_src_row"),
        )
    )


def find_conflicts(kind: str, rows: DataFrame) -> DataFrame:
    """Return keys whose usable rows have conflicting values in a column used for reconciliation."""
    key = EXPORT_KEY[kind]
    versions = (
        rows.where(is_usable(kind))
        .groupBy(*SNAPSHOT_KEYS, *PROJECTED_COLUMNS[kind].names)
        .agg(F.count("*").alias("n_rows"), F.min("src_row").alias("src_row"))
    )
    key_stats = versions.groupBy(*SNAPSHOT_KEYS, F.col(key).alias("key_text")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("src_row").alias("kept_src_row"),
    )
    conflicts = key_stats.where(F.col("n_versions") > 1)
    return conflicts.withColumn("key_text", F.col("key_text").cast("string"))


def find_irregular_sku_pairs(web: DataFrame) -> DataFrame:
    """Return SKUs that lack the expected pair of a product and one attachment with equal sales."""
    post_types = ["product", "attachment"]
    count_aggs, sales_aggs = [], []
    for post_type in post_types:
        matching_src_row = F.when(F.col("post_type") == post_type, F.col("src_row"))
        count_aggs.append(F.count(matching_src_row).alias(f"n_{post_type}s"))
        sales_aggs.append(
            F.min_by("total_sales", matching_src_row).alias(f"{post_type}_sales")
        )
    posts = web.where(F.col("sku").isNotNull() & F.col("post_type").isin(post_types))
    pairs = posts.groupBy(*SNAPSHOT_SKU_KEYS).agg(*count_aggs, *sales_aggs)
    finding = (
        F.when(F.col("n_products") == 0, "orphan")
        .when(F.col("n_attachments") == 0, "no_twin")
        .when(
            ~F.col("product_sales").eqNullSafe(F.col("attachment_sales")),
            "sales_differ",
        )
        .when(F.col("n_attachments") > 1, "several_twins")
    )
    metric_columns = pairs.drop(*SNAPSHOT_SKU_KEYS).columns
    classified = pairs.select(
        *SNAPSHOT_SKU_KEYS, finding.alias("finding"), *metric_columns
    )
    return classified.dropna(subset="finding")


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full dropped rows to quarantine tables, and return their identifiers and reasons.

    The ``reason`` is ``blank``, ``no_key``, ``incomplete`` (ERP), ``not_product`` (web) or
    ``duplicate``. The quarantined and clean rows together make up each export.
    """
    folder = resolve_output_folder(spark, output_dir)

    def quarantine_export(kind: str, rows: DataFrame) -> DataFrame:
        stored = write_table(
            find_dropped_rows(kind, rows), f"{folder}/quarantine/{kind}"
        )
        return stored.select("src_row", *SNAPSHOT_KEYS, "reason", "kept_src_row")

    tasks = [
        partial(quarantine_export, *export)
        for export in read_exports(spark, data_dir).items()
    ]
    return Exports(*run_concurrently(spark, *tasks)).stacked()


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys with conflicting values, where keeping the first row may be wrong.

    Returns one row per key, with its number of distinct versions and the row that was kept.
    """
    return read_exports(spark, data_dir).map(find_conflicts).stacked()


def attachment_twin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SKUs that violate the pairing that web cleaning assumes when it drops all attachments.

    The ``finding`` is ``orphan`` (no product), ``no_twin``, ``sales_differ`` or ``several_twins``.
    """
    return find_irregular_sku_pairs(read_input(spark, data_dir, "web_export"))
