"""Test the monthly close end to end: CLI commands, successive runs and data quality checks."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellarbook import cli
from cellarbook.plans.close.monthly import close_newest_month
from cellarbook.plans.close.staged import close_run_log
from cellarbook.plans.quality import check_reports
from cellarbook.plans.segments.labels import segment_products
from cellarbook.schemas import SNAPSHOT_KEYS
from cellarbook.sources.exports import read_exports
from tests import files
from tests.compare import assert_rows
from tests.odd_data import (
    MONTHS,
    PRICES_WITH_ONE_PREMIUM,
    Tables,
    export_grids,
    write_tables,
)


def data_files(root_dir: Path, pattern: str = "**") -> set[Path]:
    """Return part file paths. Spark names files uniquely, so an unchanged set means no rewrite."""
    return set(root_dir.glob(f"{pattern}/part-*"))


@pytest.fixture(scope="module")
def two_months(tmp_path_factory) -> str:
    tables = Tables()
    tables.add_snapshot(
        1,
        MONTHS[0],
        PRICES_WITH_ONE_PREMIUM,
        expected_revenue=150.0,
        expected_premium=1,
    )
    tables.add_snapshot(1, MONTHS[1], PRICES_WITH_ONE_PREMIUM)
    return write_tables(tmp_path_factory.mktemp("two_months"), tables)


def test_close_files_does_not_rewrite_other_months(spark, tmp_path):
    for month in ("2024-05-01", "2024-06-01"):
        landing_dir = tmp_path / f"drop/shop_id=7/period={month}"
        landing_dir.mkdir(parents=True)
        for kind, grid in export_grids(PRICES_WITH_ONE_PREMIUM).items():
            (landing_dir / f"{kind}.csv").write_bytes(
                files.build_csv(grid).encode("utf-8-sig")
            )
    (tmp_path / "expected.csv").write_text(
        "shop,month,rows,revenue,premium\n7,2024-06-01,6,300,\n"
    )
    path_args = ["--input", f"{tmp_path}/drop", "--output", f"{tmp_path}/out"]
    command = [
        "close-files",
        *path_args,
        "--format",
        "csv",
        "--expected",
        f"{tmp_path}/expected.csv",
    ]
    with pytest.raises(SystemExit, match="no input for 2024-04"):
        cli.main([*command, "--month", "2024-04"])
    assert cli.main([*command, "--month", "2024-05"]) == 0
    may_files = data_files(tmp_path / "out")
    assert cli.main([*command, "--newest"]) == 0
    assert data_files(tmp_path / "out", "**/period=2024-05-01") == may_files
    reports = list(tmp_path.glob("out/report/workbooks/*/shop-7.xlsx"))
    totals = [files.read_sheet_grid(report.read_bytes(), tab=1) for report in reports]
    assert totals == [[["total_revenue"], ["300.0"]]] * 2


def test_run_without_input_succeeds_with_empty_log(spark, tmp_path):
    assert_rows(close_run_log(spark, write_tables(tmp_path, Tables()), strict=True), [])


def test_cli_runs_report_by_name(spark, two_months, tmp_path):
    path_args = ["--input", two_months, "--output", str(tmp_path)]
    assert cli.main(["report", "total_revenue", *path_args]) == 0
    stored_df = spark.read.parquet(f"{tmp_path}/results/total_revenue")
    assert_rows(stored_df, [(1, month, 6, 6, 150.0) for month in MONTHS[:2]])


def test_stale_segments_are_validated_against_current_prices(spark, two_months):
    products_df = segment_products(spark, two_months)
    relabelled_df = products_df.replace({"premium": "ordinary"}).where(
        F.col("period") == MONTHS[1]
    )
    report_df = check_reports.report_previous_segment_checks(products_df, relabelled_df)
    assert_rows(report_df, [(1, MONTHS[1], 6, 6, 0, 1, False)])


def test_checks_detect_incorrect_segments_and_revenue(spark, two_months):
    products_df = segment_products(spark, two_months).where(
        F.col("period") == MONTHS[0]
    )
    swapped_df = products_df.replace({"premium": "ordinary", "ordinary": "premium"})
    report_df = check_reports.report_segment_checks(products_df, swapped_df)
    assert_rows(
        report_df.select("wrong_premium", "wrong_ordinary", "passed"), [(5, 1, False)]
    )

    inflated_df = products_df.withColumn(
        "revenue", F.expr("revenue + product_id / 100")
    )
    report_df = check_reports.report_revenue_checks(
        inflated_df, products_df.select(*SNAPSHOT_KEYS)
    )
    assert_rows(report_df.select("n_mismatches", "passed"), [(5, False)])
    mismatches_df = check_reports.find_revenue_mismatches(inflated_df).select(
        "product_id", "gap_cents"
    )
    assert_rows(mismatches_df, [(product_id, product_id) for product_id in range(2, 7)])


def test_clean_checks_fail_on_raw_exports(spark, data_dir):
    raw_exports = read_exports(spark, data_dir).where(F.col("shop_id") == -7)
    failed_df = check_reports.report_clean_checks(
        raw_exports, raw_exports.snapshots()
    ).where("NOT passed")
    assert (
        failed_df.select("export_kind", "check_name", "subject").distinct().count()
        == 11
    )
