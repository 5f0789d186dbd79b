"""Revenue per product and per snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import to_money_decimal, line_revenue
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.reconcile.cleaning import clean_exports
from cellarbook.plans.reconcile.merging import merge_exports
from cellarbook.schemas import PRODUCT_REVENUE_SCHEMA, SNAPSHOT_KEYS
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.tables import write_table
from cellarbook.workspace import resolve_output_folder


def compute_revenue_lines(merged: DataFrame) -> DataFrame:
    """Compute price times units sold per product, rounded to cents. Zero and negative lines are kept."""
    revenue = line_revenue(F.col("price"), F.col("total_sales"))
    return merged.withColumn("revenue", revenue).select(*PRODUCT_REVENUE_SCHEMA.names)


def reconcile(exports: Exports) -> DataFrame:
    """Clean and join the raw exports, then compute their revenue lines."""
    return compute_revenue_lines(merge_exports(clean_exports(exports)))


def measure_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Build the ``<prefix>_rows`` and exact ``<prefix>_revenue`` metrics to be summed per snapshot."""
    return measure(
        lines,
        SNAPSHOT_KEYS,
        **{f"{prefix}_rows": 1, f"{prefix}_revenue": to_money_decimal("revenue")},
    )


def revenue_totals(lines: DataFrame, *snapshots: DataFrame) -> DataFrame:
    """Aggregate products, units and exact revenue per snapshot; ``snapshots`` without lines get zeros."""
    metrics = measure(
        lines,
        SNAPSHOT_KEYS,
        n_products=1,
        n_units=F.col("total_sales"),
        total_revenue=to_money_decimal("revenue"),
    )
    totals = sum_metrics(SNAPSHOT_KEYS, metrics, *snapshots)
    return totals.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports in ``data_dir`` and compute their revenue lines."""
    return reconcile(read_exports(spark, data_dir))


def product_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's monthly revenue: its ERP price times the units sold online."""
    path = f"{resolve_output_folder(spark, output_dir)}/product_revenue"
    return write_table(load_revenue(spark, data_dir), path)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue for every shop and month with export data, or 0 if no rows join."""
    exports = read_exports(spark, data_dir)
    return revenue_totals(reconcile(exports), exports.snapshots())
