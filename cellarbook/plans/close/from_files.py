"""Run the monthly close from source files: three deliveries per shop and month."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cellarbook.operators.joins import lookup_join
from cellarbook.operators.tally import measure, union_by_name, sum_metrics
from cellarbook.plans.close.outputs import Outputs
from cellarbook.plans.close.staged import StagedRun
from cellarbook.schemas import (
    DELIVERED_CELLS_TYPE,
    DOUBLE,
    LONG,
    PROJECTED_COLUMNS,
    SNAPSHOT_KEYS,
    SNAPSHOT_COLUMNS,
    TEXT,
    build_schema,
)
from cellarbook.sources.csv_deliveries import csv_records
from cellarbook.sources.deliveries import (
    NOT_SENT,
    delivery_problems,
    get_latest_deliveries,
    get_valid_exports,
)
from cellarbook.sources.tables import in_months, collect_months, read_input, read_months
from cellarbook.sources.workbooks import workbook_records
from cellarbook.workspace import resolve_output_folder

log = logging.getLogger(__name__)

STATUS_SCHEMA = build_schema(
    SNAPSHOT_COLUMNS,
    run_no=IntegerType(),
    status=TEXT,
    n_products=LONG,
    n_premium=LONG,
    total_revenue=DOUBLE,
)


def _build_statuses(verdicts_df: DataFrame, problems_df: DataFrame) -> DataFrame:
    checks_passed = F.col("failed_stage").isNull()
    reconciled_df = verdicts_df.select(
        *SNAPSHOT_KEYS,
        F.when(checks_passed, "ok").otherwise("failed").alias("status"),
        F.when(checks_passed, F.col("merged_rows")).alias("n_products"),
        F.when(checks_passed, F.col("n_premium")).alias("n_premium"),
        F.when(checks_passed, F.col("total_revenue"))
        .cast("double")
        .alias("total_revenue"),
    )
    status = F.when(F.bool_or(F.col("fault") == NOT_SENT), "missing").otherwise(
        "unreadable"
    )
    return union_by_name(
        [reconciled_df, problems_df.groupBy(*SNAPSHOT_KEYS).agg(status.alias("status"))]
    )


def close_deliveries(
    files_df: DataFrame,
    expected_df: DataFrame | None,
    outputs: Outputs,
    months: Sequence[date] | None = None,
    run_no: int = 1,
) -> DataFrame:
    """Close each snapshot using the latest workbook or CSV delivery of each export.

    If ``months`` is given, only files for those months are parsed. Layers and outputs for months
    without files are unchanged. The raw and clean layers keep all source cells in ``delivered``.

    Writes and returns one row per snapshot with its ``status``: ``missing`` if an export was never
    sent, ``unreadable`` if a file does not match its schema, ``failed`` if a check fails, otherwise
    ``ok`` with summary metrics. Details are written to ``delivery_problems`` and ``failed_checks``.
    """
    if months is not None:
        files_df = files_df.where(in_months(months))
    run = StagedRun(outputs, collect_months(files_df))
    to_records = workbook_records if "file_bytes" in files_df.columns else csv_records
    latest_df = to_records(
        get_latest_deliveries(files_df), PROJECTED_COLUMNS, all_cells=True
    )
    raw_df = run.store("stages/raw", latest_df)
    problems_df = run.store("delivery_problems", delivery_problems(raw_df))
    if not problems_df.isEmpty():
        log.warning(
            "Files are unreadable or missing; see %s", outputs.path("delivery_problems")
        )
    headers_df = raw_df.where(F.col("row_no") == 0).select(*SNAPSHOT_KEYS)
    valid_snapshots_df = lookup_join(
        headers_df, problems_df, SNAPSHOT_KEYS, "left_anti"
    )
    result = run.reconcile(
        get_valid_exports(raw_df, problems_df, "delivered"),
        expected_df,
        valid_snapshots_df,
    )
    statuses_df = _build_statuses(result.verdicts, problems_df).withColumn(
        "run_no", F.lit(run_no)
    )
    stored_df = run.store("statuses", statuses_df.select(*STATUS_SCHEMA.names))
    run.deliver(result)
    return stored_df


def read_statuses(outputs: Outputs, months: Sequence[date]) -> DataFrame:
    """Read statuses for ``months``, adding non-null raw and clean web cell counts to ``ok`` rows."""
    spark = outputs.spark
    cells_schema = build_schema(SNAPSHOT_COLUMNS, delivered=DELIVERED_CELLS_TYPE)
    raw_schema = build_schema(cells_schema, export_kind=TEXT, row_no=LONG)
    raw_df = read_months(spark, outputs.path("stages/raw"), raw_schema, months)
    clean_df = read_months(
        spark, outputs.path("stages/clean_web"), cells_schema, months
    )
    non_null_count = F.array_size(F.array_compact("delivered.text"))
    counts_df = sum_metrics(
        SNAPSHOT_KEYS,
        measure(
            raw_df.where("export_kind = 'web' AND row_no > 0"),
            SNAPSHOT_KEYS,
            raw_web_values=non_null_count,
        ),
        measure(clean_df, SNAPSHOT_KEYS, clean_web_values=non_null_count),
    )
    statuses_df = read_months(spark, outputs.path("statuses"), STATUS_SCHEMA, months)
    ok_counts_df = counts_df.withColumn("status", F.lit("ok"))
    joined_df = statuses_df.join(ok_counts_df, [*SNAPSHOT_KEYS, "status"], "left")
    return joined_df.select(*STATUS_SCHEMA.names, "raw_web_values", "clean_web_values")


def monthly_close_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read workbooks and write segment lists and a two-sheet report per passing snapshot."""
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir), workbooks=True)
    files_df = read_input(spark, data_dir, "workbook_files")
    return close_deliveries(files_df, None, outputs).drop("run_no")


def monthly_close_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw CSV files and write segment lists and a report workbook per passing snapshot.

    Returns each snapshot's status with the number of non-null fields in its clean web layer.
    """
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir), workbooks=True)
    statuses_df = close_deliveries(
        read_input(spark, data_dir, "csv_files"), None, outputs
    )
    return read_statuses(outputs, collect_months(statuses_df)).drop(
        "run_no", "raw_web_values"
    )


def close_one_month_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Close ``month`` from its workbooks and return all snapshot statuses in the output folder.

    If ``month`` is omitted, backfill in three runs: all but the last two months, then the last,
    then the second to last. ``run_no`` shows that no run overwrote another run's months.
    """
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir), workbooks=True)
    files_df = read_input(spark, data_dir, "workbook_files")
    months = collect_months(files_df)
    batches = [[month]] if month else [months[:-2], months[-1:], months[-2:-1]]
    for run_no, batch_months in enumerate(batches, start=1):
        close_deliveries(files_df, None, outputs, batch_months, run_no)
    return read_statuses(outputs, outputs.closed_months())
