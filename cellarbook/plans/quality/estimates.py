"""Approximate market-wide statistics from fixed-size sketches, without sorting or shuffling rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.plans.reconcile.merging import load_merged
from cellarbook.sources.exports import Exports, read_exports

PRICE_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# The column of each export that identifies a product within a shop, used for distinct counts.
_PRODUCT_COLUMN = {"erp": "product_id", "bridge": "id_web", "web": "sku"}

# Sketches of 2**14 entries are exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14

# Partial sketches from the map tasks are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_price_quantiles(products: DataFrame) -> DataFrame:
    """Return approximate price quantiles per month. Each value is an actual price from that month."""
    quantiles = F.percentile_approx("price", PRICE_QUANTILES, _QUANTILE_ACCURACY)
    monthly_quantiles = products.groupBy("period").agg(
        F.count("*").alias("n_prices"), quantiles.alias("quantiles")
    )
    quantile_entries = F.explode(F.map_from_arrays(F.lit(PRICE_QUANTILES), "quantiles"))
    return monthly_quantiles.select(
        "*", quantile_entries.alias("fraction", "approx_price")
    ).select("period", "fraction", "n_prices", "approx_price")


def estimate_distinct_keys(exports: Exports) -> DataFrame:
    """Estimate monthly and cumulative distinct product counts for each export.

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of keys,
    never on duplicates, row order or partitioning.
    """

    def hash_keys(kind: str, df: DataFrame) -> DataFrame:
        product_col = F.col(_PRODUCT_COLUMN[kind])
        key = F.when(product_col.isNotNull(), F.xxhash64("shop_id", product_col))
        return df.select("period", key.alias("key"))

    group_keys = ["export_kind", "period"]
    sketch_union = F.theta_union_agg("sketch", _SKETCH_BITS)
    monthly_sketches = (
        exports.map(hash_keys)
        .stacked()
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*group_keys, "merge_group")
        .agg(
            F.count("key").alias("n"),
            F.theta_sketch_agg("key", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(F.sum("n").alias("n_keyed_rows"), sketch_union.alias("sketch"))
    )
    cumulative_sketch = sketch_union.over(
        Window.partitionBy("export_kind").orderBy("period")
    )
    return monthly_sketches.select(
        *group_keys,
        "n_keyed_rows",
        F.theta_sketch_estimate("sketch").alias("approx_keys"),
        F.theta_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide price quantiles by month. A long tail makes z-scores less meaningful.

    Returns one row per month and entry of ``PRICE_QUANTILES``. The price count is exact.
    """
    return estimate_price_quantiles(load_merged(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative catalog size without an expensive exact distinct count.

    A product is identified by its shop and its id in that export. The count of rows with a
    non-null key is exact.
    """
    return estimate_distinct_keys(read_exports(spark, data_dir))
