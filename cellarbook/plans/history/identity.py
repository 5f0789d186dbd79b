"""Entity resolution for products whose ERP id or SKU changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.components import connected_components
from cellarbook.operators.joins import lookup_join, never_broadcast
from cellarbook.plans.reconcile.cleaning import clean_export
from cellarbook.schemas import SHOP_PRODUCT_KEYS
from cellarbook.sources.tables import read_input
from cellarbook.workspace import materialize


def group_linked_products(clean_bridge: DataFrame) -> DataFrame:
    """Group each shop's products into connected components by shared SKUs, across all months.

    The smallest product id for a SKU is its ``owner``, and the SKU's other products get an edge
    to that owner. This keeps the edge count linear rather than quadratic in the products per SKU,
    and excludes the many products that share no SKU from the graph.
    """
    shop_sku_keys = ["shop_id", "id_web"]
    links = materialize(clean_bridge.select(*SHOP_PRODUCT_KEYS, "id_web").distinct())
    non_null_links = links.where(F.col("id_web").isNotNull())
    sku_owners = non_null_links.groupBy(*shop_sku_keys).agg(
        F.min("product_id").alias("owner")
    )
    edges = lookup_join(non_null_links, never_broadcast(sku_owners), shop_sku_keys)
    components = connected_components(edges, ["shop_id"], "product_id", "owner")

    # Count each SKU only for its owner to avoid double counting in the group total.
    memberships = (
        links.select(
            *SHOP_PRODUCT_KEYS,
            F.col("product_id").alias("group_id"),
            F.lit(0).alias("owned")
        )
        .union(sku_owners.select("shop_id", "owner", "owner", F.lit(1)))
        .union(components.select("shop_id", "node", "component", F.lit(0)))
    )
    products = materialize(
        memberships.groupBy(*SHOP_PRODUCT_KEYS).agg(
            F.min("group_id").alias("group_id"), F.sum("owned").alias("owned")
        )
    )
    group_counts = products.groupBy("shop_id", "group_id").agg(
        F.count("*").alias("n_products"), F.sum("owned").alias("n_skus")
    )
    return lookup_join(
        products, never_broadcast(group_counts), ["shop_id", "group_id"], "left"
    ).select(*SHOP_PRODUCT_KEYS, "group_id", "n_products", "n_skus")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product id to the smallest id transitively linked to it by the monthly mappings.

    Returns one row per shop and product, with that ``group_id`` and the group's product and SKU
    counts.
    """
    bridge = read_input(spark, data_dir, "bridge_export")
    return group_linked_products(clean_export("bridge", bridge))
