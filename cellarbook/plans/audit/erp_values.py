"""Audits of ERP values that pass cleaning's completeness checks but are invalid or inconsistent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.audit.links import trace_erp_products
from cellarbook.plans.reconcile.cleaning import clean_export, load_clean
from cellarbook.schemas import SHOP_PRODUCT_KEYS, SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS
from cellarbook.sources.exports import Exports
from cellarbook.sources.tables import read_input

# An unmatched on-sale product is inconsistent with the web shop only if the exports are present
# and it has a SKU to look up. ``is_alone`` means that its snapshot has no web or no bridge rows.
INCONSISTENCY_RULES = {
    "negative_stock": "stock_quantity < 0",
    "instock_without_stock": "stock_status = 'instock' AND stock_quantity <= 0",
    "outofstock_with_stock": "stock_status = 'outofstock' AND stock_quantity > 0",
    "onsale_but_export_absent": "onsale_web = 1 AND is_alone",
    "onsale_but_not_mapped": "onsale_web = 1 AND NOT is_alone AND sku IS NULL",
    "onsale_but_not_online": "onsale_web = 1 AND NOT (is_alone OR sku IS NULL OR is_merged)",
    "online_but_not_onsale": "onsale_web = 0 AND is_merged",
}

# A price at least this factor above or below the product's median is flagged as a data entry error.
PRICE_ANOMALY_FACTOR = 5

# Minimum months of price history needed to distinguish an outlier from the usual price.
MIN_MONTHS = 3


def find_inconsistencies(clean: Exports) -> DataFrame:
    """Return one row per clean ERP row and matching ``finding`` from ``INCONSISTENCY_RULES``."""
    findings = F.array(
        *(F.when(F.expr(rule), name) for name, rule in INCONSISTENCY_RULES.items())
    )
    row_counts = sum_metrics(
        SNAPSHOT_KEYS,
        *(measure(df, SNAPSHOT_KEYS, **{kind: 1}) for kind, df in clean.items()),
    )
    missing_export_flags = row_counts.select(
        *SNAPSHOT_KEYS, (F.least("web", "bridge") == 0).alias("is_alone")
    )
    evaluated = lookup_join(
        trace_erp_products(clean), missing_export_flags, SNAPSHOT_KEYS
    ).select(
        *SNAPSHOT_PRODUCT_KEYS,
        F.explode(findings).alias("finding"),
        "onsale_web",
        "stock_quantity",
        "stock_status",
    )
    return evaluated.dropna(subset="finding")


def find_price_anomalies(clean_erp: DataFrame) -> DataFrame:
    """Return prices that are not positive or are far from the product's median positive price."""
    # A product has one clean row per month, so the number of months bounds each window partition.
    product_window = Window.partitionBy(*SHOP_PRODUCT_KEYS)
    price = F.col("price")
    usual_price = F.col("usual_price")
    positive_price = F.when(price > 0, price)
    median = F.when(
        F.count(positive_price).over(product_window) >= MIN_MONTHS,
        F.median(positive_price).over(product_window),
    )
    finding = (
        F.when(price <= 0, "not_positive")
        .when(price >= usual_price * PRICE_ANOMALY_FACTOR, "too_high")
        .when(price * PRICE_ANOMALY_FACTOR <= usual_price, "too_low")
    )
    with_median = clean_erp.select(
        *SNAPSHOT_PRODUCT_KEYS, "price", median.alias("usual_price")
    )
    return with_median.withColumn("finding", finding).dropna(subset="finding")


def erp_flag_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose stock status or online flag contradicts their stock or the web shop."""
    return find_inconsistencies(load_clean(spark, data_dir))


def price_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely price typos. A missing decimal point passes every check and skews the premium list."""
    return find_price_anomalies(
        clean_export("erp", read_input(spark, data_dir, "erp_export"))
    )
