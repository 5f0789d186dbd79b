"""Variants of the premium rule: pooled price statistics, other thresholds and multiple tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import sum_money
from cellarbook.functions.months import month_number
from cellarbook.operators.joins import with_group_aggregates
from cellarbook.operators.peeling import with_outlier_tiers
from cellarbook.operators.zscore import (
    is_above,
    moments,
    pool_moments,
    with_zscore,
    zscore,
)
from cellarbook.plans.segments.labels import (
    PREMIUM_THRESHOLD,
    load_materialized_prices,
    assign_segment,
    round_score,
    with_price_score,
    with_segments,
)
from cellarbook.schemas import SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS
from cellarbook.sources.tables import read_input

SENSITIVITY_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0)


def label_across_shops(products_df: DataFrame) -> DataFrame:
    """Segment each product both within its shop and across all shops in the same month."""
    # Safe to broadcast: one row per month, regardless of the number of shops or products.
    market_stats_df = F.broadcast(
        products_df.groupBy("period").agg(moments("price").alias("market"))
    )
    overall_score = zscore(F.col("price"), F.col("market"))
    return (
        with_segments(products_df)
        .join(market_stats_df, "period")
        .select(
            *SNAPSHOT_PRODUCT_KEYS,
            "price",
            "segment",
            round_score(overall_score).alias("overall_z"),
            assign_segment(overall_score).alias("overall_segment"),
        )
    )


def label_with_rolling_window(products_df: DataFrame, months: int = 3) -> DataFrame:
    """Segment each product within its snapshot and over its shop's trailing ``months`` months.

    Rolling statistics are pooled from monthly moments to avoid duplicating product rows.
    """
    rolling_window = (
        Window.partitionBy("shop_id")
        .orderBy(month_number())
        .rangeBetween(1 - months, 0)
    )

    def with_pooled_moments(snapshots_df: DataFrame) -> DataFrame:
        moments_df = snapshots_df.withColumn(
            "pool", F.collect_list("own").over(rolling_window)
        )
        return moments_df.withColumn("pool", pool_moments(F.col("pool")))

    monthly_moments = moments("price").alias("own")
    with_stats_df = with_group_aggregates(
        products_df,
        SNAPSHOT_KEYS,
        [monthly_moments],
        "product_id",
        refine=with_pooled_moments,
    )
    smoothed_score = zscore(F.col("price"), F.col("pool"))
    return with_stats_df.select(
        *SNAPSHOT_PRODUCT_KEYS,
        "price",
        assign_segment(zscore(F.col("price"), F.col("own"))).alias("segment"),
        round_score(smoothed_score).alias("smoothed_z"),
        assign_segment(smoothed_score).alias("smoothed_segment"),
    )


def evaluate_thresholds(
    revenue_df: DataFrame, thresholds: Sequence[float] = SENSITIVITY_THRESHOLDS
) -> DataFrame:
    """Compute the premium segment's size, revenue and lowest price per snapshot and threshold."""
    threshold_metrics = []
    for threshold in thresholds:
        is_premium = is_above(F.col("z_score"), threshold)
        threshold_metrics.append(
            F.struct(
                F.lit(float(threshold)).alias("threshold"),
                F.count_if(is_premium).alias("n_premium"),
                sum_money(F.when(is_premium, F.col("revenue"))).alias(
                    "premium_revenue"
                ),
                F.min(F.when(is_premium, F.col("price"))).alias("lowest_price"),
            )
        )
    scored_df = with_price_score(revenue_df).where(F.col("z_score").isNotNull())
    snapshot_metrics_df = scored_df.groupBy(*SNAPSHOT_KEYS).agg(
        F.array(*threshold_metrics).alias("lists")
    )
    return snapshot_metrics_df.select(*SNAPSHOT_KEYS, F.inline("lists"))


def find_high_value_outliers(
    events_df: DataFrame, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Return finite-valued events whose z-score within their event type exceeds ``threshold``."""
    finite_df = events_df.where(F.abs("value") < float("inf"))
    scored_df = with_zscore(finite_df, "value", ["event_type"], spread_by="event_id")
    outliers_df = scored_df.where(is_above(F.col("z_score"), threshold))
    return outliers_df.withColumn("z_score", round_score(F.col("z_score")))


def segment_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products are premium across all shops and which only within their own shop.

    One row per merged product. ``segment`` is computed within the shop; ``overall_z`` and
    ``overall_segment`` are computed across all products in the month.
    """
    return label_across_shops(load_materialized_prices(spark, data_dir))


def smoothed_threshold_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment products with a cutoff smoothed over a rolling three months of the shop's prices.

    One row per merged product, with both the standard ``segment`` and the smoothed one. Missing
    months contribute no prices.
    """
    return label_with_rolling_window(load_materialized_prices(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report premium segment metrics for thresholds from 1 to 3 standard deviations.

    One row per threshold for every snapshot that can be scored.
    """
    return evaluate_thresholds(load_materialized_prices(spark, data_dir, "revenue"))


def assign_premium_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign expensive wines to tiers, since one extreme price can mask all other outliers.

    One row per merged product. Tier 1 is the premium segment, and tier 0 holds the products that
    remain after the last iteration.
    """
    prices_df = load_materialized_prices(spark, data_dir)
    return with_outlier_tiers(prices_df, "price", SNAPSHOT_KEYS, PREMIUM_THRESHOLD)


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the premium rule to the events table to flag unusually high values."""
    return find_high_value_outliers(read_input(spark, data_dir, "events"))
