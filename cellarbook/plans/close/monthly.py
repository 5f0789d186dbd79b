"""Run the monthly close end to end, for all months or a single month.

Every snapshot goes through every stage and is validated once at the end, which minimizes passes
over the data. See ``staged`` for the resumable variant that checkpoints each stage.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellarbook.operators.joins import lookup_join, never_broadcast
from cellarbook.operators.tally import sum_metrics
from cellarbook.plans.close.outputs import Outputs
from cellarbook.plans.close.verdicts import (
    CloseResult,
    evaluate_checks,
    filter_passing_snapshots,
)
from cellarbook.plans.quality import stages
from cellarbook.plans.reconcile.cleaning import clean_and_measure
from cellarbook.plans.reconcile.merging import web_products
from cellarbook.plans.reconcile.revenue import compute_revenue_lines
from cellarbook.plans.segments.labels import with_segments
from cellarbook.schemas import SNAPSHOT_KEYS, SNAPSHOT_PRODUCT_KEYS, SNAPSHOT_SKU_KEYS
from cellarbook.sources.exports import Exports, read_expected_values, read_exports
from cellarbook.sources.tables import in_months, collect_months
from cellarbook.workspace import (
    ScratchTables,
    materialize,
    resolve_output_folder,
    run_concurrently,
)


def _materialize_clean_exports(
    exports: Exports, scratch: ScratchTables
) -> list[DataFrame]:
    """Materialize the joined clean ERP and bridge rows, and the clean web rows, with their metrics.

    ERP and bridge rows are deduplicated on the same key, so joining them needs no extra shuffle.
    """
    erp = clean_and_measure("erp", exports.erp, "price")
    bridge = clean_and_measure("bridge", exports.bridge, "id_web")
    web = clean_and_measure("web", exports.web, "post_title", "total_sales")
    tables = [erp.join(bridge, SNAPSHOT_PRODUCT_KEYS, "full"), web]
    return run_concurrently(
        web.sparkSession, *(partial(scratch.store, table) for table in tables)
    )


def _measure_exports(
    exports: Exports, products: DataFrame, web: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, list[date]]:
    """Return per-snapshot metrics for the raw and clean exports, and the months they cover."""
    metric_dfs = [
        stages.measure_inputs(exports),
        products.select(*SNAPSHOT_KEYS, "erp_figures.*", "bridge_figures.*"),
        web.select(*SNAPSHOT_KEYS, "web_figures.*"),
    ]
    metrics = scratch.store(sum_metrics(SNAPSHOT_KEYS, *metric_dfs))
    return metrics, collect_months(metrics)


def _reconcile_and_segment(
    products: DataFrame, web: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the segmented revenue lines and the join, revenue and segment list metrics."""
    erp_products = products.where("erp_figures IS NOT NULL").withColumnRenamed(
        "id_web", "sku"
    )
    merged = lookup_join(
        erp_products, never_broadcast(web_products(web)), SNAPSHOT_SKU_KEYS
    )
    lines = scratch.store(compute_revenue_lines(merged))
    metric_fns = (stages.measure_join, stages.measure_revenue)
    segmented, metrics = run_concurrently(
        lines.sparkSession,
        lambda: scratch.store(with_segments(lines)),
        lambda: scratch.store(
            sum_metrics(SNAPSHOT_KEYS, *(metric_fn(lines) for metric_fn in metric_fns))
        ),
    )
    return segmented, [metrics, stages.measure_lists(lines, segmented)]


def run_close(
    exports: Exports,
    expected: DataFrame | None,
    outputs: Outputs,
    months: Sequence[date] | None = None,
) -> CloseResult:
    """Clean, merge, compute revenue and segment, then publish the snapshots that pass every check.

    A failing snapshot does not block the others; only its failed checks are published. The run
    overwrites outputs only for the months present in the exports. If ``months`` is given, only
    those months are read.
    """
    spark = outputs.spark
    if months is not None:
        exports = exports.where(in_months(months))
    with ScratchTables() as scratch:
        products, web = _materialize_clean_exports(exports, scratch)
        (segmented, reconcile_metrics), (export_metrics, export_months) = (
            run_concurrently(
                spark,
                partial(_reconcile_and_segment, products, web, scratch),
                partial(_measure_exports, exports, products, web, scratch),
            )
        )
        metric_dfs = [export_metrics, *reconcile_metrics]
        check_results = materialize(
            evaluate_checks(metric_dfs, expected, stages.CHECKS_BY_STAGE)
        )
        result = CloseResult(
            materialize(filter_passing_snapshots(segmented, check_results)),
            check_results,
        )
    outputs.write(result.products, result.failed_checks(), export_months)
    return result


def get_pending_months(available: Sequence[date], outputs: Outputs) -> list[date]:
    """Return the latest ``available`` month and any earlier months that are not fully published."""
    closed_months = outputs.closed_months()
    return [
        month
        for month in sorted(available)
        if month not in closed_months or month == max(available)
    ]


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Close all months, or the one given, and return the published products.

    The campaign lists, the revenue report and the failed checks are written to ``output_dir``.
    """
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    expected = read_expected_values(spark, data_dir)
    months = None if month is None else [month]
    return run_close(read_exports(spark, data_dir), expected, outputs, months).products


def close_newest_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled incremental close for the latest month, and summarize all outputs.

    Earlier months that were skipped or partially written are backfilled first. The others are not
    reprocessed and their files are unchanged.
    """
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    exports = read_exports(spark, data_dir)
    expected = read_expected_values(spark, data_dir)
    pending_months = get_pending_months(collect_months(exports.stacked()), outputs)
    backlog = pending_months[:-1]
    latest = pending_months[-1:]
    if backlog:
        run_close(exports, expected, outputs, backlog)
    run_close(exports, expected, outputs, latest)
    return (
        outputs.summary().drop("n_report_rows").withColumn("is_new", in_months(latest))
    )
