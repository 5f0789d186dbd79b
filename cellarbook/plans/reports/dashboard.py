"""Report tables for the revenue dashboard and campaign planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import to_money_decimal, line_revenue, sum_or_zero
from cellarbook.functions.months import month_number
from cellarbook.operators.dedup import top_n_per_key
from cellarbook.operators.running import running_sums
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.reconcile.merging import load_merged
from cellarbook.plans.reconcile.revenue import load_revenue
from cellarbook.plans.segments.labels import (
    load_materialized_prices,
    segment_or_none,
    with_segments,
)
from cellarbook.schemas import SHOP_PRODUCT_KEYS, SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS
from cellarbook.workspace import materialize


def compute_revenue_trend(revenue_df: DataFrame) -> DataFrame:
    """Compute total revenue, month-over-month change and year-to-date revenue per snapshot."""
    monthly_df = revenue_df.groupBy(*SNAPSHOT_KEYS).agg(
        sum_or_zero(to_money_decimal("revenue")).alias("total")
    )
    prev_month_window = (
        Window.partitionBy("shop_id").orderBy(month_number()).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("shop_id", F.year("period")).orderBy("period")
    prev_revenue = F.sum("total").over(prev_month_window)
    change = (F.col("total") - prev_revenue).cast("double")
    return monthly_df.select(
        *SNAPSHOT_KEYS,
        F.col("total").cast("double").alias("total_revenue"),
        prev_revenue.cast("double").alias("prev_revenue"),
        change.alias("revenue_change"),
        F.try_divide(change, prev_revenue.cast("double")).alias("change_ratio"),
        F.sum("total").over(ytd_window).cast("double").alias("year_to_date"),
    )


def decompose_revenue_changes(revenue_df: DataFrame) -> DataFrame:
    """Break down each snapshot's month-over-month revenue change by cause.

    For a product with revenue in both months, ``volume_effect`` is the change in units valued at
    the previous price, and ``price_effect`` is the remainder. A product listed in both months but
    missing sales in one counts toward ``unknown_sales_effect``. Together with the effects of new
    and delisted products, these sum to ``revenue_change`` to the cent.
    """
    product_window = Window.partitionBy(*SHOP_PRODUCT_KEYS).orderBy("period")
    listed_prev_month = (
        F.lag("period").over(product_window).eqNullSafe(F.add_months("period", -1))
    )
    listed_next_month = (
        F.lead("period").over(product_window).eqNullSafe(F.add_months("period", 1))
    )
    revenue = to_money_decimal("revenue")
    prev_revenue = to_money_decimal(F.lag("revenue").over(product_window))
    both_known = revenue.isNotNull() & prev_revenue.isNotNull()
    revenue_at_prev_price = to_money_decimal(
        line_revenue(F.lag("price").over(product_window), F.col("total_sales"))
    )
    effects = {
        "price_effect": F.when(
            listed_prev_month & both_known, revenue - revenue_at_prev_price
        ),
        "volume_effect": F.when(
            listed_prev_month & both_known, revenue_at_prev_price - prev_revenue
        ),
        "unknown_sales_effect": F.when(
            listed_prev_month & ~both_known, F.coalesce(revenue, -prev_revenue)
        ),
        "new_products_effect": F.when(~listed_prev_month, revenue),
    }
    metrics_df = measure(
        revenue_df,
        SNAPSHOT_KEYS,
        **effects,
        lost_next_month=F.when(~listed_next_month, revenue),
    )
    prev_month_window = (
        Window.partitionBy("shop_id").orderBy(month_number()).rangeBetween(-1, -1)
    )
    lost_effect = -F.sum("lost_next_month").over(prev_month_window)
    monthly_df = (
        sum_metrics(SNAPSHOT_KEYS, metrics_df)
        .withColumn("lost_products_effect", lost_effect)
        .dropna()
    )
    effect_columns = [*effects, "lost_products_effect"]
    return monthly_df.select(
        *SNAPSHOT_KEYS,
        sum(map(F.col, effect_columns)).cast("double").alias("revenue_change"),
        *(F.col(name).cast("double") for name in effect_columns),
    )


def roll_up_revenue(segmented_df: DataFrame) -> DataFrame:
    """Roll up row counts, units and revenue by month, segment and shop, labeled by ``grain``.

    Rows are pre-aggregated at the finest grain so the rollup does not expand every product row.
    """
    dimensions = ["period", "segment", "shop_id"]
    labeled_df = segmented_df.withColumn("segment", segment_or_none())
    preaggregated_df = sum_metrics(
        dimensions,
        measure(
            labeled_df,
            dimensions,
            n_rows=1,
            n_units=F.col("total_sales"),
            revenue=to_money_decimal("revenue"),
        ),
    )
    grain = (
        F.when(F.grouping("period") == 1, "total")
        .when(F.grouping("segment") == 1, "period")
        .when(F.grouping("shop_id") == 1, "period_segment")
        .otherwise("period_segment_shop")
    )
    totals_df = preaggregated_df.rollup(*dimensions).agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_units").alias("n_units"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
    return totals_df.select("grain", *dimensions, "n_rows", "n_units", "total_revenue")


def select_top_products(segmented_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue per snapshot and segment."""
    group_keys = [*SNAPSHOT_KEYS, "segment"]
    eligible_df = segmented_df.dropna(subset=["segment", "revenue"])
    top_df = top_n_per_key(
        eligible_df, group_keys, [F.desc("revenue"), "product_id"], n, "revenue_rank"
    )
    return top_df.select(
        *group_keys, "revenue_rank", "product_id", "sku", "product_name", "revenue"
    )


def rank_by_total_revenue(revenue_df: DataFrame) -> DataFrame:
    """Rank each shop's products by positive all-time revenue, descending, with running shares."""
    total = F.col("total")
    product_totals_df = revenue_df.groupBy(*SHOP_PRODUCT_KEYS).agg(
        F.sum(to_money_decimal("revenue")).alias("total")
    )
    ranked_df = running_sums(
        product_totals_df.where(total > 0),
        ["shop_id"],
        [total.desc(), "product_id"],
        revenue_rank=F.lit(1),
        running=total,
    )
    running_total = F.col("running").cast("double")
    return ranked_df.select(
        *SHOP_PRODUCT_KEYS,
        total.cast("double").alias("product_total"),
        "revenue_rank",
        running_total.alias("running_total"),
        (running_total / F.col("running_final").cast("double")).alias("running_share"),
    )


def compute_stock_value(segmented_df: DataFrame) -> DataFrame:
    """Compute sold-out counts and total and unsold stock value per snapshot and segment."""
    price = F.col("price")
    quantity = F.col("stock_quantity")
    stock_value = F.when((price > 0) & (quantity > 0), price * quantity)
    return segmented_df.groupBy(*SNAPSHOT_KEYS, segment_or_none()).agg(
        F.count("*").alias("n_products"),
        F.count_if(quantity <= 0).alias("n_sold_out"),
        sum_or_zero(stock_value).alias("stock_value"),
        sum_or_zero(F.when(F.col("total_sales") == 0, stock_value)).alias(
            "unsold_value"
        ),
    )


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's month-over-month revenue change and year-to-date revenue.

    The comparison is null if the previous calendar month is missing.
    """
    return compute_revenue_trend(load_revenue(spark, data_dir))


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shop's revenue changes to price, volume and assortment effects."""
    return decompose_revenue_changes(load_revenue(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue drill-down table: grand total, then month, segment and shop.

    ``grain`` identifies each row's grouping columns; the other dimensions are null.
    """
    return roll_up_revenue(
        with_segments(
            load_materialized_prices(spark, data_dir, "total_sales", "revenue")
        )
    )


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per snapshot and segment, for campaign planning.

    Ties are broken by the lowest product ID. Products with null sales are excluded.
    """
    revenue_df = load_materialized_prices(
        spark, data_dir, "sku", "product_name", "revenue"
    )
    return select_top_products(with_segments(revenue_df))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each shop's revenue is in its top products.

    One row per product with a positive total. ``running_share`` rises to 1 with ``revenue_rank``.
    """
    return rank_by_total_revenue(load_revenue(spark, data_dir))


def stock_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock value per segment, in total and for products with zero sales.

    Stock is valued at the selling price. Sold-out products are identified by quantity, not by the
    status flag.
    """
    columns = [*SNAPSHOT_PRODUCT_KEYS, "price", "stock_quantity", "total_sales"]
    return compute_stock_value(
        with_segments(materialize(load_merged(spark, data_dir).select(*columns)))
    )
