"""Test file ingestion jobs against a plain Python reference parser."""

import re
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pytest

from cellarbook.definitions import build_standalone_sql
from cellarbook.plans.close import from_files
from cellarbook.plans.intake import typed_rows
from cellarbook.plans.intake.conversion import convert_workbooks_to_csv
from cellarbook.plans.intake.corrections import rerun_corrected_snapshots
from cellarbook.plans.intake.inspection import infer_csv_schemas, validate_csv_files
from cellarbook.schemas import (
    BUSINESS_COLUMNS,
    DELIVERY_KEYS,
    PROJECTED_COLUMNS,
    SNAPSHOT_KEYS,
    select_fields,
)
from cellarbook.streaming.workbook_intake import stream_workbook_intake
from tests import files
from tests.compare import assert_rows, run_sql
from tests.odd_data import Tables, write_tables


def values(row: dict, *columns: str) -> tuple:
    return tuple(row[column] for column in columns)


def group_by_snapshot(deliveries: list[dict]) -> dict[tuple, dict[str, list[dict]]]:
    grouped = defaultdict(lambda: defaultdict(list))
    for delivery in deliveries:
        grouped[values(delivery, *SNAPSHOT_KEYS)][delivery["export_kind"]].append(
            delivery
        )
    return grouped


def read_snapshot(
    deliveries_by_kind: dict[str, list[dict]], index: int
) -> dict[str, list[dict]] | None:
    """Parse each export's delivery at ``index``; return None if any is missing or rejected."""
    if len(deliveries_by_kind) == len(PROJECTED_COLUMNS):
        with suppress(files.ParseError):
            schemas = PROJECTED_COLUMNS.items()
            return {
                kind: files.parse_delivery_rows(deliveries_by_kind[kind][index], schema)
                for kind, schema in schemas
            }
    return None


def write_export_tables(
    output_dir: Path, exports: dict[tuple, dict[str, list[dict]]]
) -> str:
    tables = Tables()
    for snapshot, rows_by_kind in exports.items():
        for kind, rows in rows_by_kind.items():
            for row in rows:
                tables.add(kind, *snapshot, **row)
    return write_tables(output_dir, tables)


@pytest.mark.parametrize(
    "read, table, kind, first_number, by_position",
    [
        (typed_rows.read_erp_workbooks, "workbook_files", "erp", 2, False),
        (typed_rows.read_web_workbooks, "workbook_files", "web", 2, False),
        (typed_rows.read_erp_csv_typed, "csv_files", "erp", 1, True),
        (typed_rows.read_web_csv, "csv_files", "web", 1, False),
    ],
)
def test_typed_rows_match_reference_parser(
    spark, data_dir, tmp_path, read, table, kind, first_number, by_position
):
    actual_df = read(spark, data_dir, str(tmp_path))
    schema = select_fields(BUSINESS_COLUMNS[kind], *actual_df.columns[4:])
    expected, expected_rejections = [], []
    for delivery in files.read_deliveries(data_dir, table):
        if delivery["export_kind"] != kind:
            continue
        try:
            rows = files.parse_delivery_rows(delivery, schema, by_position)
        except files.ParseError as error:
            expected_rejections.append((delivery["file_id"], error.args[0]))
            continue
        for row_number, row in enumerate(rows, start=first_number):
            lineage = delivery["file_id"], row_number, *values(delivery, *SNAPSHOT_KEYS)
            expected.append((*lineage, *row.values()))
    assert expected and expected_rejections
    assert_rows(actual_df, expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files")
    assert_rows(rejected_df.select("file_id", "fault"), expected_rejections)


def test_validation_reports_error_and_first_invalid_record(spark, data_dir):
    expected = []
    for delivery in files.read_deliveries(data_dir, "csv_files"):
        try:
            rows = files.parse_delivery_rows(
                delivery, PROJECTED_COLUMNS[delivery["export_kind"]]
            )
            status, record_number = "ok" if rows else "no_records", None
        except files.ParseError as error:
            status, record_number = error.args
        n_records = len(files.read_delivery_grid(delivery)) - 1
        expected.append(
            (*values(delivery, *DELIVERY_KEYS), status, n_records, record_number)
        )
    assert len({row[4] for row in expected}) == 5
    assert_rows(validate_csv_files(spark, data_dir), expected)


def test_infers_schema_per_file(spark, data_dir):
    patterns = {
        "bigint": r"-?(0|[1-9]\d{0,17})",
        "double": r"-?(0|[1-9]\d{0,17})(\.\d+)?([eE][+-]?\d+)?",
        "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    }
    expected = []
    for delivery in files.read_deliveries(data_dir, "csv_files"):
        header, *records = files.read_delivery_grid(delivery)
        for i, name in enumerate(header):
            cells = [
                record[i]
                for record in records
                if len(record) == len(header) and record[i]
            ]
            matching_types = [
                k
                for k in patterns
                if all(re.fullmatch(patterns[k], cell) for cell in cells)
            ]
            inferred_type = matching_types[0] if cells and matching_types else "string"
            column = delivery["file_id"], i + 1, delivery["export_kind"], name
            expected.append((*column, len(cells), inferred_type))
    assert_rows(infer_csv_schemas(spark, data_dir), expected)


def test_conversion_preserves_cells_and_overwrites_stale_output(
    spark, data_dir, tmp_path
):
    csv_dir = tmp_path / "with space" / "raw_csv"
    stale_file = csv_dir / "period=1999-01-01" / "shop-1-erp-1.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("left by an earlier run")
    actual_df = convert_workbooks_to_csv(spark, data_dir, str(csv_dir.parent))

    expected, unreadable = [], []
    for delivery in files.read_deliveries(data_dir, "workbook_files"):
        csv_paths = list(csv_dir.glob(f"*/*-{delivery['file_id']}.csv"))
        try:
            grid = files.read_delivery_grid(delivery)
        except files.ParseError:
            assert not csv_paths
            unreadable.append((delivery["file_id"],))
            expected.append(
                (*values(delivery, *DELIVERY_KEYS), False, None, None, None)
            )
            continue
        assert (files.read_csv_grid(csv_paths[0].read_bytes().decode()) or [[]]) == grid
        n_values = sum(cell is not None for row in grid[1:] for cell in row)
        expected.append(
            (
                *values(delivery, *DELIVERY_KEYS),
                True,
                len(grid[0]),
                len(grid) - 1,
                n_values,
            )
        )
    assert_rows(actual_df, expected)
    assert not stale_file.exists()
    problems_df = spark.read.parquet(f"{csv_dir.parent}/delivery_problems")
    assert_rows(problems_df.where("fault = 'unreadable'").select("file_id"), unreadable)
    missing_df = problems_df.where("fault = 'not_sent' AND shop_id = -6").select(
        "export_kind"
    )
    assert_rows(missing_df, [("bridge",), ("web",)])


def reference_close_results(
    data_dir: str, table: str, staging_dir: Path
) -> dict[tuple, tuple]:
    """Return each snapshot's status, product and premium counts, revenue, and raw and clean web cell counts."""
    results, exports = {}, {}
    deliveries = group_by_snapshot(files.read_deliveries(data_dir, table))
    for snapshot, deliveries_by_kind in deliveries.items():
        results[snapshot] = (
            "missing" if len(deliveries_by_kind) < 3 else "unreadable",
            *[None] * 5,
        )
        if rows := read_snapshot(deliveries_by_kind, -1):
            exports[snapshot], results[snapshot] = rows, ("failed", *[None] * 5)
    columns = "shop_id, period, n_report_rows, n_premium, total_revenue"
    query = f"SELECT {columns} FROM delivered_summary"
    for row in run_sql(
        build_standalone_sql(query), write_export_tables(staging_dir, exports)
    ).to_pylist():
        snapshot = values(row, *SNAPSHOT_KEYS)
        n_raw_cells = 0
        n_cells_by_sku = {}
        grid = files.read_delivery_grid(deliveries[snapshot]["web"][-1])
        for web_row, cells in zip(exports[snapshot]["web"], grid[1:]):
            n_raw_cells += (n_non_null := sum(cell is not None for cell in cells))
            if web_row["sku"] is not None and web_row["post_type"] == "product":
                n_cells_by_sku.setdefault(web_row["sku"], n_non_null)
        results[snapshot] = (
            "ok",
            *list(row.values())[2:],
            n_raw_cells,
            sum(n_cells_by_sku.values()),
        )
    assert {result[0] for result in results.values()} == {
        "missing",
        "unreadable",
        "failed",
        "ok",
    }
    return results


def assert_reports_of_passing_snapshots(
    output_dir: Path, expected: dict[tuple, tuple]
) -> None:
    expected_totals = {
        snapshot: result[3]
        for snapshot, result in expected.items()
        if result[0] == "ok"
    }
    assert len(list(output_dir.glob("report/workbooks/*/*.xlsx"))) == len(
        expected_totals
    )
    for (shop_id, period), total in expected_totals.items():
        report = output_dir / f"report/workbooks/period={period}/shop-{shop_id}.xlsx"
        assert float(files.read_sheet_grid(report.read_bytes(), tab=1)[1][0]) == total


def test_close_from_workbooks_publishes_only_valid_snapshots(spark, data_dir, tmp_path):
    expected = reference_close_results(data_dir, "workbook_files", tmp_path / "in")
    actual_df = from_files.monthly_close_from_workbooks(spark, data_dir, str(tmp_path))
    assert_rows(
        actual_df, [(*snapshot, *result[:4]) for snapshot, result in expected.items()]
    )
    assert_reports_of_passing_snapshots(tmp_path, expected)


def test_close_from_csv_preserves_all_web_fields(spark, data_dir, tmp_path):
    expected = reference_close_results(data_dir, "csv_files", tmp_path / "in")
    actual_df = from_files.monthly_close_from_csv(spark, data_dir, str(tmp_path))
    assert_rows(
        actual_df,
        [(*snapshot, *result[:4], result[5]) for snapshot, result in expected.items()],
    )
    assert_reports_of_passing_snapshots(tmp_path, expected)


def test_incremental_close_matches_full_close(spark, data_dir, tmp_path):
    expected = reference_close_results(data_dir, "workbook_files", tmp_path / "in")
    *_, skipped, latest = sorted({period for _, period in expected})
    run_by_period = defaultdict(lambda: 1, {latest: 2, skipped: 3})
    actual_df = from_files.close_one_month_from_workbooks(
        spark, data_dir, str(tmp_path)
    )
    assert_rows(
        actual_df,
        [(*key, run_by_period[key[1]], *result) for key, result in expected.items()],
    )
    assert_reports_of_passing_snapshots(tmp_path, expected)


def test_intake_stream_keeps_latest_delivery_per_export(spark, data_dir):
    expected = []
    for snapshot, deliveries_by_kind in group_by_snapshot(
        files.read_deliveries(data_dir, "workbook_files")
    ).items():
        for kind, deliveries in deliveries_by_kind.items():
            n_rows = None
            with suppress(files.ParseError):
                n_rows = len(files.read_delivery_grid(deliveries[-1])) - 1
            latest = values(deliveries[-1], "file_id", "landed_at")
            expected.append(
                (*snapshot, kind, *latest, len(deliveries), n_rows is not None, n_rows)
            )
    assert_rows(stream_workbook_intake(spark, data_dir), expected)
