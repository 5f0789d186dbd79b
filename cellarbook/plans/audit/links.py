"""Audits of products that the join drops or fans out, and of the mappings that cause it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import to_money_decimal
from cellarbook.operators.joins import lookup_join, never_broadcast
from cellarbook.plans.reconcile.cleaning import load_clean
from cellarbook.plans.reconcile.merging import select_sku_mappings, web_products
from cellarbook.plans.reconcile.revenue import load_revenue
from cellarbook.schemas import (
    SHOP_PRODUCT_KEYS,
    SNAPSHOT_PRODUCT_KEYS,
    SNAPSHOT_SKU_KEYS,
)
from cellarbook.sources.exports import Exports


def trace_erp_products(clean: Exports) -> DataFrame:
    """Return every clean ERP row with its mapped ``sku`` and ``is_mapped`` and ``is_merged`` flags."""
    bridge = select_sku_mappings(clean.bridge).withColumn("is_mapped", F.lit(True))
    web_skus = clean.web.select(*SNAPSHOT_SKU_KEYS, F.lit(True).alias("is_merged"))
    mapped = clean.erp.join(never_broadcast(bridge), SNAPSHOT_PRODUCT_KEYS, "left")
    joined = lookup_join(mapped, never_broadcast(web_skus), SNAPSHOT_SKU_KEYS, "left")
    return joined.fillna(False, ["is_mapped", "is_merged"])


def trace_web_products(clean: Exports) -> DataFrame:
    """Return every clean web product with its mapped ERP product id and price.

    ``mapped_product_id`` is the lowest product id mapped to the SKU. ``price`` comes from the
    lowest one that also has an ERP row, so it is null exactly when the SKU is unmatched.
    """
    prices = clean.erp.select(*SNAPSHOT_PRODUCT_KEYS, "price")
    priced_product_id = F.when(F.col("price").isNotNull(), F.col("product_id"))
    per_sku = (
        select_sku_mappings(clean.bridge)
        .join(never_broadcast(prices), SNAPSHOT_PRODUCT_KEYS, "left")
        .groupBy(*SNAPSHOT_SKU_KEYS)
        .agg(
            F.min("product_id").alias("mapped_product_id"),
            F.min_by("price", priced_product_id).alias("price"),
        )
    )
    return web_products(clean.web).join(
        never_broadcast(per_sku), SNAPSHOT_SKU_KEYS, "left"
    )


def find_unmatched_web_products(clean: Exports) -> DataFrame:
    """Return web products that are missing from the merged rows, with the ``reason``."""
    reason = F.when(F.col("mapped_product_id").isNull(), "no_mapping").otherwise(
        "no_erp_row"
    )
    unmatched = trace_web_products(clean).where(F.col("price").isNull())
    return unmatched.select(
        *SNAPSHOT_SKU_KEYS,
        "product_name",
        "total_sales",
        reason.alias("reason"),
        "mapped_product_id",
    )


def find_unmatched_erp_products(clean: Exports) -> DataFrame:
    """Return ERP products that are missing from the merged rows, with the ``reason``."""
    reason = (
        F.when(~F.col("is_mapped"), "no_bridge_row")
        .when(F.col("sku").isNull(), "no_web_id")
        .otherwise("not_on_web")
    )
    unmatched = trace_erp_products(clean).where(~F.col("is_merged"))
    return unmatched.select(
        *SNAPSHOT_PRODUCT_KEYS,
        "onsale_web",
        "price",
        "stock_quantity",
        F.col("sku").alias("id_web"),
        reason.alias("reason"),
    )


def find_shared_skus(lines: DataFrame) -> DataFrame:
    """Return SKUs on multiple revenue lines, with the revenue beyond that of their lowest product id."""
    counted_revenue = F.sum(to_money_decimal("revenue"))
    surplus_revenue = counted_revenue - to_money_decimal(
        F.min_by("revenue", "product_id")
    )
    per_sku = lines.groupBy(*SNAPSHOT_SKU_KEYS).agg(
        F.count("*").alias("n_products"),
        F.min("product_id").alias("first_product_id"),
        F.max("total_sales").alias("total_sales"),
        counted_revenue.cast("double").alias("counted_revenue"),
        surplus_revenue.cast("double").alias("surplus_revenue"),
    )
    return per_sku.where(F.col("n_products") > 1)


def suggest_links_from_history(clean: Exports) -> DataFrame:
    """Suggest each unmatched ERP product's last matched SKU, if that SKU is now unmatched too."""
    history_window = Window.partitionBy(*SHOP_PRODUCT_KEYS).orderBy("period")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    link = F.when(
        F.col("is_merged"), F.struct("sku", F.col("period").alias("from_period"))
    )
    unmatched_erp = (
        trace_erp_products(clean)
        .withColumn("last_link", F.last(link, ignorenulls=True).over(history_window))
        .where(~F.col("is_merged"))
        .select(*SNAPSHOT_PRODUCT_KEYS, "last_link.*", "price")
    )
    suggestions = lookup_join(
        unmatched_erp, find_unmatched_web_products(clean), SNAPSHOT_SKU_KEYS
    )
    return suggestions.select(
        *SNAPSHOT_PRODUCT_KEYS, "sku", "from_period", "price", "total_sales"
    )


def unmatched_web_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List web products whose sales are missing from revenue because the join drops them.

    The ``reason`` is ``no_mapping``, or ``no_erp_row`` if the mapped product is not in the ERP.
    """
    return find_unmatched_web_products(load_clean(spark, data_dir))


def erp_products_not_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ERP products that have no web match and therefore no revenue in the report.

    The ``reason`` is ``no_bridge_row``, ``no_web_id`` or ``not_on_web``.
    """
    return find_unmatched_erp_products(load_clean(spark, data_dir))


def fanout_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SKUs whose sales are counted once for each of several ERP products.

    ``surplus_revenue`` is how much the totals would fall if only the lowest product id kept the SKU.
    """
    return find_shared_skus(load_revenue(spark, data_dir))


def repair_links_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest restoring previously valid links, since most broken links are simple omissions.

    Only the most recent link is considered, and ``from_period`` is the month it last matched. The
    same SKU may be suggested for more than one product.
    """
    return suggest_links_from_history(load_clean(spark, data_dir))
