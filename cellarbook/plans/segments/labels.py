"""The premium rule: a price more than two sample standard deviations above the snapshot mean.

Statistics are unweighted and cover all of a snapshot's merged products, including unsold ones. The
rule is one-sided, so very cheap products are ordinary. The segment is null if the snapshot has
fewer than two distinct prices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import round_half_away
from cellarbook.operators.joins import with_group_aggregates
from cellarbook.operators.zscore import (
    sample_stddev,
    has_variance,
    is_above,
    moments,
    with_zscore,
    zscore,
)
from cellarbook.plans.reconcile.revenue import load_revenue
from cellarbook.schemas import SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS
from cellarbook.workspace import materialize

PREMIUM = "premium"
ORDINARY = "ordinary"
SEGMENTS = [PREMIUM, ORDINARY]

PREMIUM_THRESHOLD = 2.0


def assign_segment(score: Column, threshold: float = PREMIUM_THRESHOLD) -> Column:
    """Return the segment for an unrounded z-score, or null if the score is null."""
    is_premium = is_above(score, threshold)
    return F.when(is_premium, PREMIUM).when(~is_premium, ORDINARY)


def round_score(score: Column) -> Column:
    """Round a z-score to six decimal places for output."""
    return round_half_away(score, 6)


def segment_or_none() -> Column:
    """Return the ``segment`` column with nulls replaced by ``none`` for reporting."""
    return F.coalesce("segment", F.lit("none")).alias("segment")


def with_price_score(products_df: DataFrame) -> DataFrame:
    """Add the unrounded ``z_score`` of each price within its snapshot. Scans the input twice."""
    return with_zscore(products_df, "price", SNAPSHOT_KEYS, spread_by="product_id")


def with_segments(
    products_df: DataFrame, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Add the rounded ``z_score`` and the ``segment``. Scans the input twice."""
    score = F.col("z_score")
    label_columns = {
        "z_score": round_score(score),
        "segment": assign_segment(score, threshold),
    }
    return with_price_score(products_df).withColumns(label_columns)


def summarize_segments(
    products_df: DataFrame, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Compute mean price, standard deviation, premium cutoff and segment sizes per snapshot."""
    stats = F.col("stats")
    with_stats_df = with_group_aggregates(
        products_df, SNAPSHOT_KEYS, [moments("price").alias("stats")], "product_id"
    )
    is_premium = is_above(zscore(F.col("price"), stats), threshold)
    premium_cutoff = F.when(
        has_variance(stats), stats.mean + threshold * sample_stddev(stats)
    )
    return with_stats_df.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("n_products"),
        F.any_value(stats.mean).alias("mean_price"),
        F.any_value(sample_stddev(stats)).alias("std_price"),
        F.any_value(premium_cutoff).alias("premium_above"),
        F.count_if(is_premium).alias("n_premium"),
        F.count_if(~is_premium).alias("n_ordinary"),
    )


def load_materialized_prices(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load revenue line keys, price and ``columns``, materialized as scoring takes two passes."""
    return materialize(
        load_revenue(spark, data_dir).select(*SNAPSHOT_PRODUCT_KEYS, "price", *columns)
    )


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged products with revenue, z-score and segment. No quality gate is applied."""
    return with_segments(materialize(load_revenue(spark, data_dir)))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price statistics and segment sizes, one row per snapshot.

    ``premium_above`` is the price that a product must exceed, or null if prices have no variance.
    """
    return summarize_segments(load_materialized_prices(spark, data_dir))
