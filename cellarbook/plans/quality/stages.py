"""Metrics and checks for each pipeline stage, shared by the monthly close and the check reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import (
    ONE_CENT,
    round_half_even,
    try_to_money_decimal,
    to_cents,
)
from cellarbook.operators.checks import (
    within_tolerance,
    is_zero,
    measure_keys,
    matches_control_total,
    not_empty,
)
from cellarbook.operators.tally import measure, sum_metrics
from cellarbook.plans.reconcile.cleaning import clean_checks, measure_clean
from cellarbook.plans.segments.labels import ORDINARY, PREMIUM, with_segments
from cellarbook.schemas import EXPECTED_VALUES_SCHEMA, EXPORT_KINDS, SNAPSHOT_KEYS
from cellarbook.sources.exports import Exports
from cellarbook.sources.tables import empty_dataframe

MERGED_REQUIRED_COLUMNS = ["product_id", "sku", "price", "total_sales"]

# All three exports must be non-empty.
INPUT_CHECKS = [not_empty(f"{kind}_raw") for kind in EXPORT_KINDS]

# Every web product must join exactly once, with no required value missing. Row counts alone are
# not enough, because a dropped product and a duplicated one cancel out.
JOIN_CHECKS = [
    within_tolerance("merged_rows", "merged_rows", "web_rows"),
    is_zero("merged_repeated_keys"),
    *(is_zero(f"merged_missing_{name}") for name in MERGED_REQUIRED_COLUMNS),
    matches_control_total("merged_rows", "expected_rows"),
]

# Each line must equal price times units, be non-negative and fit the decimal type. Zero is valid.
REVENUE_CHECKS = [
    is_zero("n_mismatches"),
    is_zero("n_negative"),
    is_zero("n_out_of_range"),
    matches_control_total("total_revenue", "expected_revenue", ONE_CENT),
]

# No product may be misclassified, and the two lists together must cover every product.
LIST_CHECKS = [
    is_zero("wrong_premium"),
    is_zero("wrong_ordinary"),
    within_tolerance("listed_rows", "n_premium + n_ordinary", "n_rows"),
]

# Prices must vary enough to compute z-scores, and the segment lists must be correct.
SEGMENT_CHECKS = [
    not_empty("scored_prices"),
    *LIST_CHECKS,
    matches_control_total("n_premium", "expected_premium"),
]

# The checks of the monthly close, in stage order.
CHECKS_BY_STAGE = {
    "inputs": INPUT_CHECKS,
    **{f"clean_{kind}": clean_checks(kind) for kind in EXPORT_KINDS},
    "join": JOIN_CHECKS,
    "revenue": REVENUE_CHECKS,
    "segments": SEGMENT_CHECKS,
}

# Decimal places used to match prices in lists stored as text, possibly by another tool.
LISTED_PRICE_DECIMALS = 4


def join_expected_values(
    metric_dfs: list[DataFrame], expected: DataFrame | None
) -> DataFrame:
    """Sum the metrics per snapshot and left join the control totals, which are null if unknown."""
    if expected is None:
        expected = empty_dataframe(metric_dfs[0].sparkSession, EXPECTED_VALUES_SCHEMA)
    return sum_metrics(SNAPSHOT_KEYS, *metric_dfs).join(expected, SNAPSHOT_KEYS, "left")


def measure_inputs(exports: Exports) -> DataFrame:
    """Count the raw rows of each export as ``erp_raw``, ``bridge_raw`` and ``web_raw``."""
    metric_dfs = (
        measure(df, SNAPSHOT_KEYS, **{f"{kind}_raw": 1}) for kind, df in exports.items()
    )
    return sum_metrics(SNAPSHOT_KEYS, *metric_dfs)


def measure_clean_exports(clean: Exports) -> list[DataFrame]:
    """Compute row count, duplicate key and missing value metrics for each clean export."""
    return [measure_clean(kind, df) for kind, df in clean.items()]


def measure_join(merged: DataFrame) -> DataFrame:
    """Compute row count, duplicate SKU and missing value metrics for the merged table."""
    return measure_keys(
        merged, SNAPSHOT_KEYS, ["sku"], MERGED_REQUIRED_COLUMNS, "merged", hot_keys=True
    )


def recomputed_revenue() -> Column:
    """Recompute a line's revenue independently of the job, using half-even rounding."""
    return round_half_even(F.col("price") * F.col("total_sales"), 2)


def revenue_diff_cents() -> Column:
    """Return revenue minus recomputed revenue in cents. Rounding may cause a one-cent difference."""
    return to_cents(F.col("revenue")) - to_cents(recomputed_revenue())


def measure_revenue(lines: DataFrame) -> DataFrame:
    """Compute metrics for mismatched, negative and out-of-range lines, and the exact in-range total."""
    return measure(
        lines,
        SNAPSHOT_KEYS,
        n_mismatches=F.abs(revenue_diff_cents()) > 1,
        n_negative=F.col("revenue") < 0,
        n_out_of_range=F.col("revenue").isNotNull()
        & try_to_money_decimal("revenue").isNull(),
        total_revenue=try_to_money_decimal("revenue"),
    )


def measure_lists(
    products: DataFrame, segment_lists: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Compare the ``segment`` column of ``segment_lists`` with segments recomputed from ``products``.

    Stored scores are not trusted. Rows are matched on price, exactly or rounded to ``decimals``: a
    product is misclassified if its price is on the other segment's list. Both sides are aggregated
    by price instead of joined, which avoids fan-out when many products share a price.
    """
    price = (
        F.col("price")
        if decimals is None
        else round_half_even(F.col("price"), decimals)
    )
    price_keys = [*SNAPSHOT_KEYS, "price"]
    is_premium = F.col("segment") == PREMIUM
    is_ordinary = F.col("segment") == ORDINARY
    recomputed = with_segments(products).withColumn("price", price)
    stored = segment_lists.withColumn("price", price)
    counts = sum_metrics(
        price_keys,
        measure(
            recomputed,
            price_keys,
            n_rows=1,
            due_premium=is_premium,
            due_ordinary=is_ordinary,
        ),
        measure(
            stored, price_keys, n_stored=1, n_premium=is_premium, n_ordinary=is_ordinary
        ),
    )
    return counts.select(
        *SNAPSHOT_KEYS,
        "n_rows",
        "n_stored",
        "n_premium",
        "n_ordinary",
        (F.col("due_premium") + F.col("due_ordinary")).alias("scored_prices"),
        F.when(F.col("n_premium") > 0, F.col("due_ordinary")).alias("wrong_premium"),
        F.when(F.col("n_ordinary") > 0, F.col("due_premium")).alias("wrong_ordinary"),
    )
