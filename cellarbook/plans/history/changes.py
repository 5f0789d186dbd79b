"""Month-over-month changes in prices, catalogs and segments.

Windows over product rows are partitioned by shop and product. Each product has at most one clean
row per month, so partition size is bounded by the number of months, not by the size of the shop.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cellarbook.functions.months import month_number
from cellarbook.operators.joins import with_group_aggregates
from cellarbook.plans.reconcile.cleaning import clean_export
from cellarbook.plans.segments.labels import load_materialized_prices, with_segments
from cellarbook.schemas import SHOP_PRODUCT_KEYS, SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS
from cellarbook.sources.tables import read_input
from cellarbook.workspace import materialize


def _period_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("period")


def with_is_current(df: DataFrame, month_col: str) -> DataFrame:
    """Add ``is_current``, which is true where ``month_col`` equals its maximum for the shop."""
    with_latest = with_group_aggregates(
        df, ["shop_id"], [F.max(month_col).alias("latest")], "product_id"
    )
    return with_latest.withColumn(
        "is_current", F.col(month_col) == F.col("latest")
    ).drop("latest")


def find_price_intervals(clean_erp: DataFrame) -> DataFrame:
    """Collapse consecutive months with the same price into ``[valid_from, valid_to)`` intervals."""
    price_keys = [*SHOP_PRODUCT_KEYS, "price"]
    # Gaps and islands: month number minus row number is constant across consecutive months.
    island_id = month_number() - F.row_number().over(_period_window(*price_keys))
    intervals = (
        clean_erp.withColumn("run", island_id)
        .groupBy(*price_keys, "run")
        .agg(
            F.min("period").alias("valid_from"),
            F.add_months(F.max("period"), 1).alias("valid_to"),
            F.count("*").cast("int").alias("n_months"),
        )
        .select(*SHOP_PRODUCT_KEYS, "valid_from", "valid_to", "price", "n_months")
    )
    return with_is_current(materialize(intervals), "valid_to")


def find_catalog_changes(products: DataFrame) -> DataFrame:
    """Find products added, removed or changed in SKU or price since the shop's previous merged snapshot."""

    def with_adjacent_periods(snapshots: DataFrame) -> DataFrame:
        shop_window = _period_window("shop_id")
        return snapshots.withColumns(
            {
                "shop_before": F.lag("period").over(shop_window),
                "shop_after": F.lead("period").over(shop_window),
            }
        )

    def build_change(period_col, prev_period_col, kind, old, new):
        return F.struct(
            F.col(period_col).alias("period"),
            F.col(prev_period_col).alias("prev_period"),
            F.lit(kind).alias("change_kind"),
            F.lit(old).alias("old"),
            F.lit(new).alias("new"),
        )

    product_window = _period_window(*SHOP_PRODUCT_KEYS)
    state = F.struct("sku", "price")
    prev_state = F.col("before")
    in_prev_snapshot = F.lag("period").over(product_window) == F.col("shop_before")
    history = with_group_aggregates(
        products, SNAPSHOT_KEYS, [], "product_id", with_adjacent_periods
    ).withColumns(
        {
            "before": F.when(in_prev_snapshot, F.lag(state).over(product_window)),
            "stays": F.lead("period")
            .over(product_window)
            .eqNullSafe(F.col("shop_after")),
        }
    )
    is_added = F.col("shop_before").isNotNull() & prev_state.isNull()
    changes = F.array(
        F.when(is_added, build_change("period", "shop_before", "added", None, state)),
        F.when(
            prev_state != state,
            build_change("period", "shop_before", "changed", prev_state, state),
        ),
        F.when(
            ~F.col("stays"),
            build_change("shop_after", "period", "removed", state, None),
        ),
    )
    return (
        history.select(*SHOP_PRODUCT_KEYS, F.inline(changes))
        .where(F.col("change_kind").isNotNull())
        .select(
            *SNAPSHOT_PRODUCT_KEYS,
            "prev_period",
            "change_kind",
            F.col("old.sku").alias("old_sku"),
            F.col("new.sku").alias("new_sku"),
            F.col("old.price").alias("old_price"),
            F.col("new.price").alias("new_price"),
        )
    )


def find_segment_transitions(segmented: DataFrame) -> DataFrame:
    """Find products whose segment changed since the previous calendar month, with the ``cause``."""
    old = F.col("old")
    prev_state = F.lag(F.struct("period", "segment", "price")).over(
        _period_window(*SHOP_PRODUCT_KEYS)
    )
    segment_changed = (F.add_months(old.period, 1) == F.col("period")) & (
        old.segment != F.col("segment")
    )
    cause = F.when(old.price == F.col("price"), "threshold_moved").otherwise("repriced")
    return (
        segmented.withColumn("old", prev_state)
        .where(segment_changed)
        .select(
            *SNAPSHOT_PRODUCT_KEYS,
            old.segment.alias("old_segment"),
            F.col("segment").alias("new_segment"),
            old.price.alias("old_price"),
            F.col("price").alias("new_price"),
            cause.alias("cause"),
        )
    )


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price history with validity intervals (SCD Type 2) from the monthly ERP snapshots.

    An interval ends when the price changes or the product is missing for a month. ``is_current``
    marks intervals that include the shop's latest month.
    """
    return find_price_intervals(
        clean_export("erp", read_input(spark, data_dir, "erp_export"))
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from the full monthly snapshots.

    Each row is a product that was ``added``, ``removed`` or ``changed`` since ``prev_period``, the
    shop's previous month with merged rows. Only SKU and price changes are tracked.
    """
    return find_catalog_changes(load_materialized_prices(spark, data_dir, "sku"))


def segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that entered or left the premium segment after a price or threshold change.

    Only consecutive calendar months are compared. The ``cause`` is ``repriced`` or
    ``threshold_moved``.
    """
    return find_segment_transitions(
        with_segments(load_materialized_prices(spark, data_dir))
    )
