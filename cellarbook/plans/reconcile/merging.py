"""Join ERP prices and stock to web sales through the bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.joins import bridge_join
from cellarbook.plans.reconcile.cleaning import load_clean
from cellarbook.schemas import SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS, SNAPSHOT_SKU_KEYS
from cellarbook.sources.exports import Exports
from cellarbook.sources.tables import write_table
from cellarbook.workspace import resolve_output_folder


def select_sku_mappings(bridge: DataFrame) -> DataFrame:
    """Select the bridge's join keys, renaming ``id_web`` to ``sku`` to match the web export."""
    return bridge.select(*SNAPSHOT_PRODUCT_KEYS, F.col("id_web").alias("sku"))


def web_products(web: DataFrame) -> DataFrame:
    """Select the join keys, ``product_name`` and ``total_sales`` from the web export."""
    return web.select(
        *SNAPSHOT_SKU_KEYS, F.col("post_title").alias("product_name"), "total_sales"
    )


def merge_exports(clean: Exports) -> DataFrame:
    """Return one row per ERP product that maps to a web product in the same snapshot.

    SKUs must match exactly. Products that share a SKU each get its full sales, which the join
    check then reports.
    """
    erp = clean.erp.select(
        *SNAPSHOT_PRODUCT_KEYS, "price", "stock_quantity", "stock_status"
    )
    bridge = select_sku_mappings(clean.bridge)
    web = web_products(clean.web)
    return bridge_join(erp, bridge, web, "product_id", "sku", by=SNAPSHOT_KEYS).select(
        *SNAPSHOT_PRODUCT_KEYS,
        "sku",
        "product_name",
        "price",
        "stock_quantity",
        "stock_status",
        "total_sales",
    )


def load_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and join the exports in ``data_dir``."""
    return merge_exports(load_clean(spark, data_dir))


def merge_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's ERP price and stock joined with its web title and sales.

    Unmatched products are dropped here; the ``audit`` reports list them.
    """
    return write_table(
        load_merged(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/merged",
    )
