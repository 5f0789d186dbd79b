"""What-if analyses of revenue under alternative rules: no cleaning, strict links, no late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import (
    to_money_decimal,
    line_revenue,
    round_half_even,
    to_cents,
)
from cellarbook.functions.months import is_late
from cellarbook.operators.joins import (
    lookup_join,
    salted_many_to_many_join,
    never_broadcast,
)
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.reconcile.cleaning import clean_exports, deduplicate_bridge_links
from cellarbook.plans.reconcile.merging import select_sku_mappings, merge_exports
from cellarbook.plans.reconcile.revenue import (
    load_revenue,
    measure_lines,
    reconcile,
    compute_revenue_lines,
)
from cellarbook.schemas import SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS, SNAPSHOT_SKU_KEYS
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.workspace import materialize

# Below this many cents, a whole-cent price times an integer quantity is exact to the cent in doubles.
_MAX_EXACT_CENTS = 1e15


def measure_raw_join(exports: Exports) -> list[DataFrame]:
    """Compute the row count and revenue of the raw exports' three-way join without building it.

    Duplicates fan out, so the join can be cubic in the size of the exports. For a whole-cent price,
    revenue is the price times all matching units, which are pre-aggregated per SKU and then per
    product in linear time. Only the remaining prices need rounding per distinct quantity.
    """
    links = select_sku_mappings(exports.bridge)
    per_sku = exports.web.groupBy(*SNAPSHOT_SKU_KEYS).agg(
        F.count("*").alias("n_matches"),
        F.sum(F.col("total_sales").cast("decimal(19, 0)")).alias("units"),
        F.max(F.abs(F.col("total_sales").cast("double"))).alias("most_units"),
    )
    per_product = (
        lookup_join(links, never_broadcast(per_sku), SNAPSHOT_SKU_KEYS)
        .groupBy(*SNAPSHOT_PRODUCT_KEYS)
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.sum("units").alias("units"),
            F.max("most_units").alias("most_units"),
        )
    )
    prices = exports.erp.select(
        *SNAPSHOT_PRODUCT_KEYS, F.nanvl("price", F.lit(None)).alias("price")
    )
    matched = materialize(
        lookup_join(prices, never_broadcast(per_product), SNAPSHOT_PRODUCT_KEYS)
    )
    cents = to_cents(F.col("price"))
    is_exact = (cents / 100 == F.col("price")) & (
        F.abs(cents) * F.col("most_units") < _MAX_EXACT_CENTS
    )
    revenue = F.when(is_exact, to_money_decimal("price") * F.col("units"))
    return [
        measure(
            matched, SNAPSHOT_KEYS, raw_rows=F.col("n_matches"), raw_revenue=revenue
        ),
        _measure_rounded_matches(matched.where(~is_exact), links, exports.web),
    ]


def _measure_rounded_matches(
    prices: DataFrame, links: DataFrame, web: DataFrame
) -> DataFrame:
    """Compute revenue for ERP rows that need per-line rounding, weighted by duplicate counts."""
    prices = prices.groupBy(*SNAPSHOT_PRODUCT_KEYS, "price").agg(
        F.count("*").alias("n_prices")
    )
    sales = web.groupBy(*SNAPSHOT_SKU_KEYS, "total_sales").agg(
        F.count("*").alias("n_sales")
    )
    link_counts = (
        lookup_join(links, prices, SNAPSHOT_PRODUCT_KEYS, "left_semi")
        .groupBy(*SNAPSHOT_PRODUCT_KEYS, "sku")
        .agg(F.count("*").alias("n_links"))
    )
    matched_sales = (
        lookup_join(link_counts, never_broadcast(sales), SNAPSHOT_SKU_KEYS)
        .groupBy(*SNAPSHOT_PRODUCT_KEYS, "total_sales")
        .agg(F.sum(F.col("n_links") * F.col("n_sales")).alias("n_sales"))
    )
    revenue_per_line = to_money_decimal(
        line_revenue(F.col("price"), F.col("total_sales"))
    )
    revenue = revenue_per_line * (F.col("n_prices") * F.col("n_sales"))
    pairs = salted_many_to_many_join(
        materialize(prices), matched_sales, SNAPSHOT_PRODUCT_KEYS, salt_by="price"
    )
    return measure(pairs, SNAPSHOT_KEYS, raw_revenue=revenue)


def compare_with_raw_join(exports: Exports) -> DataFrame:
    """Compare row counts and revenue with and without cleaning, per snapshot with a raw match."""
    clean_metrics = measure_lines(reconcile(exports), "clean")
    metrics = sum_metrics(SNAPSHOT_KEYS, *measure_raw_join(exports), clean_metrics)
    raw_revenue = F.col("raw_revenue")
    clean_revenue = F.col("clean_revenue")
    return metrics.where(F.col("raw_rows") > 0).select(
        *SNAPSHOT_KEYS,
        "raw_rows",
        "clean_rows",
        raw_revenue.cast("double"),
        clean_revenue.cast("double"),
        (raw_revenue - clean_revenue).cast("double").alias("inflation"),
    )


def compare_with_strict_bridge(exports: Exports) -> DataFrame:
    """Compare row counts and revenue per snapshot under the default and one-to-one mappings."""
    lenient = clean_exports(exports)
    strict = lenient._replace(bridge=deduplicate_bridge_links(exports.bridge))
    metrics = sum_metrics(
        SNAPSHOT_KEYS,
        measure_lines(compute_revenue_lines(merge_exports(lenient)), "lenient"),
        measure_lines(compute_revenue_lines(merge_exports(strict)), "strict"),
        exports.snapshots(),
    )
    return metrics.select(
        *SNAPSHOT_KEYS,
        "lenient_rows",
        "strict_rows",
        F.col("lenient_revenue").cast("double"),
        F.col("strict_revenue").cast("double"),
    )


def compare_with_deadline(exports: Exports) -> DataFrame:
    """Compare row counts and revenue as of the deadline and now, per snapshot with late rows.

    Other snapshots are filtered out first, so only the affected ones are reconciled twice.
    """
    late_metrics = [
        measure(df, SNAPSHOT_KEYS, n_late_rows=1) for df in exports.where(is_late())
    ]
    late_counts = materialize(sum_metrics(SNAPSHOT_KEYS, *late_metrics))
    affected = exports.within(late_counts)
    metrics = sum_metrics(
        SNAPSHOT_KEYS,
        late_counts,
        measure_lines(reconcile(affected.where(~is_late())), "deadline"),
        measure_lines(reconcile(affected), "final"),
    )
    deadline_revenue = F.col("deadline_revenue")
    final_revenue = F.col("final_revenue")
    return metrics.select(
        *SNAPSHOT_KEYS,
        "n_late_rows",
        "deadline_rows",
        deadline_revenue.cast("double"),
        "final_rows",
        final_revenue.cast("double"),
        (
            (F.col("deadline_rows") != F.col("final_rows"))
            | (deadline_revenue != final_revenue)
        ).alias("restated"),
    )


def find_rounding_differences(lines: DataFrame) -> DataFrame:
    """Return revenue lines on an exact half cent where half-even rounding differs by a cent."""
    half_even = round_half_even(F.col("price") * F.col("total_sales"), 2)
    return lines.where(F.col("revenue") != half_even).select(
        *SNAPSHOT_PRODUCT_KEYS,
        "price",
        "total_sales",
        F.col("revenue").alias("half_away"),
        half_even.alias("half_even"),
    )


def duplicate_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the impact of cleaning by comparing revenue with that of a naive join.

    Attachments and duplicate rows fan out in a raw join. ``inflation`` is the excess in euros.
    """
    return compare_with_raw_join(read_exports(spark, data_dir))


def strict_bridge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how switching to strict one-to-one links would affect each month's results."""
    return compare_with_strict_bridge(read_exports(spark, data_dir))


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which metrics from the run on the 15th must be restated due to late-arriving rows.

    Returns one row per snapshot with late rows; ``restated`` is false if its metrics are unchanged.
    """
    return compare_with_deadline(read_exports(spark, data_dir))


def revenue_rounding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revenue lines where the rounding modes of the job and its checks differ by a cent."""
    return find_rounding_differences(load_revenue(spark, data_dir))
