"""One report per group of checks, including the metrics behind each pass/fail result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import ONE_CENT, to_money_decimal
from cellarbook.operators.checks import within_tolerance, all_passed, check_results
from cellarbook.operators.tally import measure, union_by_name, sum_metrics
from cellarbook.plans.quality import stages
from cellarbook.plans.reconcile.cleaning import (
    REQUIRED_COLUMNS,
    clean_checks,
    clean_exports,
    measure_clean,
)
from cellarbook.plans.reconcile.merging import merge_exports
from cellarbook.plans.reconcile.revenue import reconcile
from cellarbook.plans.segments.labels import PREMIUM, segment_products, with_segments
from cellarbook.plans.segments.lists import read_lists, write_lists
from cellarbook.schemas import (
    CONTROL_TOTAL_COLUMNS,
    EXPORT_KEY,
    SNAPSHOT_KEYS,
    SNAPSHOT_PRODUCT_KEYS,
)
from cellarbook.sources.exports import Exports, read_expected_values, read_exports
from cellarbook.workspace import materialize, resolve_output_folder


def report_clean_checks(clean: Exports, snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and clean-export check, whether it passed or failed."""
    result_structs = []
    for kind, key in EXPORT_KEY.items():
        check_labels = [
            ("unique", key),
            *(("not_null", name) for name in REQUIRED_COLUMNS[kind]),
        ]
        for (check_name, subject), check in zip(
            check_labels, clean_checks(kind), strict=True
        ):
            label_sql = f"'{kind}' AS export_kind, '{check_name}' AS check_name, '{subject}' AS subject"
            result_sql = f"{kind}_rows AS n_rows, {check.observed} AS n_bad, {check.passed} AS passed"
            result_structs.append(F.expr(f"struct({label_sql}, {result_sql})"))
    totals = sum_metrics(SNAPSHOT_KEYS, *stages.measure_clean_exports(clean), snapshots)
    return totals.select(*SNAPSHOT_KEYS, F.inline(F.array(*result_structs)))


def report_join_checks(
    clean_web: DataFrame,
    merged: DataFrame,
    snapshots: DataFrame,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Report whether the join dropped or duplicated web products in each snapshot."""
    metric_dfs = [
        measure_clean("web", clean_web),
        stages.measure_join(merged),
        snapshots,
    ]
    missing_count = sum(
        F.col(f"merged_missing_{name}") for name in stages.MERGED_REQUIRED_COLUMNS
    )
    return stages.join_expected_values(metric_dfs, expected).select(
        *SNAPSHOT_KEYS,
        "web_rows",
        "merged_rows",
        F.col("merged_repeated_keys").alias("surplus_skus"),
        missing_count.alias("missing_values"),
        "expected_rows",
        all_passed(stages.JOIN_CHECKS).alias("passed"),
    )


def report_revenue_checks(
    lines: DataFrame, snapshots: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each snapshot's mismatched and negative lines, and its revenue against the control total."""
    totals = stages.join_expected_values(
        [stages.measure_revenue(lines), snapshots], expected
    )
    return totals.select(
        *SNAPSHOT_KEYS,
        "n_mismatches",
        "n_negative",
        F.col("total_revenue").cast("double"),
        "expected_revenue",
        all_passed(stages.REVENUE_CHECKS).alias("passed"),
    )


def find_revenue_mismatches(lines: DataFrame) -> DataFrame:
    """Return the stored revenue lines that differ from price times units by more than one cent."""
    diff_cents = stages.revenue_diff_cents()
    return lines.where(F.abs(diff_cents) > 1).select(
        *SNAPSHOT_PRODUCT_KEYS,
        "sku",
        F.col("revenue").alias("stored_revenue"),
        stages.recomputed_revenue().alias("recomputed_revenue"),
        diff_cents.cast("long").alias("gap_cents"),
    )


def report_segment_checks(
    products: DataFrame, segment_lists: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report whether each snapshot's stored segment lists are correct and complete for its prices."""
    metrics = stages.measure_lists(
        products, segment_lists, stages.LISTED_PRICE_DECIMALS
    )
    return stages.join_expected_values([metrics], expected).select(
        *SNAPSHOT_KEYS,
        "n_rows",
        "n_premium",
        "n_ordinary",
        "wrong_premium",
        "wrong_ordinary",
        "expected_premium",
        all_passed(stages.SEGMENT_CHECKS).alias("passed"),
    )


def report_previous_segment_checks(
    products: DataFrame, previous_segments: DataFrame
) -> DataFrame:
    """Whether segments left by an earlier run still fit, for the snapshots that have both.

    A leftover row without a segment is on neither list, but shows that there was such a run.
    """
    metrics = stages.measure_lists(
        products, previous_segments, stages.LISTED_PRICE_DECIMALS
    )
    totals = sum_metrics(SNAPSHOT_KEYS, metrics)
    return totals.where((F.col("n_rows") > 0) & (F.col("n_stored") > 0)).select(
        *SNAPSHOT_KEYS,
        "n_rows",
        (F.col("n_premium") + F.col("n_ordinary")).alias("n_listed"),
        "wrong_premium",
        "wrong_ordinary",
        all_passed(stages.LIST_CHECKS).alias("passed"),
    )


def report_price_spread(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's price range and the reason it cannot be segmented, if any."""
    prices = union_by_name([products.select(*SNAPSHOT_KEYS, "price"), snapshots])
    price_ranges = prices.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("price").alias("n_products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    failure_reason = (
        F.when(F.col("n_products") == 0, "no_products")
        .when(F.col("n_products") == 1, "one_product")
        .when(F.col("min_price") == F.col("max_price"), "constant_price")
    )
    return price_ranges.withColumns(
        {"problem": failure_reason, "passed": failure_reason.isNull()}
    )


def report_expected_values(segmented: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per control total with its observed value, or 0 if the snapshot is missing."""
    is_premium = F.col("segment") == PREMIUM
    observed = measure(
        segmented,
        SNAPSHOT_KEYS,
        rows=1,
        revenue=to_money_decimal("revenue"),
        premium=is_premium,
    )
    totals = sum_metrics(
        SNAPSHOT_KEYS, observed, measure(expected, SNAPSHOT_KEYS)
    ).join(expected, SNAPSHOT_KEYS)
    checks = [
        within_tolerance(metric, metric, f"expected_{metric}", tolerance)
        for metric, tolerance in {"rows": 0, "revenue": ONE_CENT, "premium": 0}.items()
    ]
    return (
        totals.select(*SNAPSHOT_KEYS, F.inline(check_results(checks)))
        .where(F.col("expected").isNotNull())
        .select(
            *SNAPSHOT_KEYS,
            F.col("check_name").alias("metric"),
            "expected",
            "observed",
            "passed",
        )
    )


def check_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three clean exports for duplicate keys and missing values before the join.

    Every snapshot gets all eleven checks, even if an export is missing. ``n_bad`` counts the
    failing rows out of ``n_rows``.
    """
    exports = read_exports(spark, data_dir)
    return report_clean_checks(clean_exports(exports), exports.snapshots())


def check_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each web product appears exactly once in the join output.

    Returns one row per snapshot. ``surplus_skus`` counts extra rows for SKUs shared by products.
    """
    exports = read_exports(spark, data_dir)
    clean = clean_exports(exports)
    expected = read_expected_values(spark, data_dir)
    return report_join_checks(
        clean.web, merge_exports(clean), exports.snapshots(), expected
    )


def check_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month's revenue lines by recomputing them, and their sum against any control total.

    Returns one row per snapshot. A single negative line fails the check; a one-cent difference does not.
    """
    exports = read_exports(spark, data_dir)
    expected = read_expected_values(spark, data_dir)
    return report_revenue_checks(reconcile(exports), exports.snapshots(), expected)


def check_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the campaign lists and validate the files against recomputed z-scores.

    Returns one row per merged snapshot. ``wrong_premium`` counts ordinary products whose price is
    on the premium list, and ``wrong_ordinary`` counts the reverse.
    """
    folder = resolve_output_folder(spark, output_dir)
    segmented = materialize(segment_products(spark, data_dir))
    write_lists(segmented, folder)
    products = segmented.select(*SNAPSHOT_PRODUCT_KEYS, "price")
    expected = read_expected_values(spark, data_dir)
    return report_segment_checks(products, read_lists(spark, folder), expected)


def check_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose price standard deviation is zero or undefined.

    Returns one row per snapshot, where ``problem`` is ``no_products``, ``one_product``,
    ``constant_price`` or null.
    """
    exports = read_exports(spark, data_dir)
    return report_price_spread(reconcile(exports), exports.snapshots())


def check_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, revenue and premium counts with the control totals entered by staff.

    Returns one row per control total. Only snapshots that have a control total are reconciled.
    """
    expected = read_expected_values(spark, data_dir)
    control_totals = expected.dropna(how="all", subset=CONTROL_TOTAL_COLUMNS)
    lines = reconcile(read_exports(spark, data_dir).within(control_totals))
    prices = materialize(lines.select(*SNAPSHOT_PRODUCT_KEYS, "price", "revenue"))
    return report_expected_values(with_segments(prices), control_totals)
