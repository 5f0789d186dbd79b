"""Test audit, history and dashboard tables against hand-computed results for two test shops."""

from datetime import date

import pytest

from cellarbook.plans.audit import dropped_rows, erp_values, links, what_if
from cellarbook.plans.history import changes, identity
from cellarbook.plans.reconcile import cleaning
from cellarbook.plans.reports import dashboard
from tests.compare import assert_rows
from tests.odd_data import MONTHS, Tables, write_tables

NOV, DEC, JAN, _ = MONTHS
FEB = date(2024, 2, 1)
ON_SALE = {"onsale_web": 1, "stock_quantity": 3, "stock_status": "instock"}


def names_of_reports(value) -> str:
    return getattr(value, "__name__", "")


@pytest.fixture(scope="module")
def untidy_shop(tmp_path_factory) -> str:
    """Write a valid November, a December with each data quality issue, and an ERP-only January."""
    tables = Tables()
    tables.add_product(1, NOV, 1, 10.0, sku="a")
    tables.add_product(1, NOV, 3, 7.0, sku="c")
    tables.add("web", 1, NOV, sku="a", post_type="attachment", total_sales=1)
    tables.add("web", 1, NOV, sku="c", post_type="attachment", total_sales=1)

    tables.add_product(1, DEC, 1, 10.0, units=5, sku="a")
    tables.add("erp", 1, DEC, product_id=1, price=11.0, **ON_SALE)
    tables.add(
        "web", 1, DEC, sku="a", post_type="attachment", total_sales=2, guid="image"
    )
    tables.add(
        "erp", 1, DEC, product_id=2, price=0.125, **{**ON_SALE, "stock_quantity": 0}
    )
    tables.add("bridge", 1, DEC, late_by=1, product_id=2, id_web="a")
    tables.add("erp", 1, DEC, product_id=3, price=7.0, **ON_SALE)
    tables.add("web", 1, DEC, sku="c", post_type="product", post_title="Lost")
    tables.add("erp", 1, DEC, product_id=4, price=0.0, **ON_SALE)
    tables.add("bridge", 1, DEC, product_id=4, id_web="gone")
    tables.add("erp", 1, DEC, product_id=5, **ON_SALE)
    tables.add("bridge", 1, DEC)

    tables.add("erp", 1, JAN, product_id=1, price=1000.0, **ON_SALE)
    return write_tables(tmp_path_factory.mktemp("untidy_shop"), tables)


AUDIT_CASES = [
    (
        dropped_rows.quarantine_dropped_rows,
        "export_kind reason",
        [("erp", "duplicate"), ("erp", "incomplete"), ("bridge", "blank")]
        + [("web", "not_product")] * 3,
    ),
    (
        dropped_rows.conflicting_duplicates,
        "period key_text n_rows n_versions",
        [(DEC, "1", 2, 2)],
    ),
    (
        dropped_rows.attachment_twin_audit,
        "sku finding",
        [("a", "sales_differ"), ("c", "no_twin")],
    ),
    (
        links.unmatched_web_products,
        "period product_name reason",
        [(DEC, "Lost", "no_mapping")],
    ),
    (
        links.erp_products_not_online,
        "period product_id reason",
        [(DEC, 3, "no_bridge_row"), (DEC, 4, "not_on_web"), (JAN, 1, "no_bridge_row")],
    ),
    (
        links.fanout_skus,
        "sku n_products counted_revenue surplus_revenue",
        [("a", 2, 50.63, 0.63)],
    ),
    (
        links.repair_links_from_history,
        "period product_id sku from_period",
        [(DEC, 3, "c", NOV)],
    ),
    (
        erp_values.erp_flag_contradictions,
        "period product_id finding",
        [
            (DEC, 2, "instock_without_stock"),
            (DEC, 3, "onsale_but_not_mapped"),
            (DEC, 4, "onsale_but_not_online"),
            (JAN, 1, "onsale_but_export_absent"),
        ],
    ),
    (
        erp_values.price_entry_errors,
        "period product_id usual_price finding",
        [(DEC, 4, None, "not_positive"), (JAN, 1, 10.0, "too_high")],
    ),
    (
        what_if.duplicate_revenue_inflation,
        "period raw_rows clean_rows raw_revenue inflation",
        [(NOV, 4, 2, 34.0, 17.0), (DEC, 6, 2, 147.88, 97.25)],
    ),
    (
        what_if.strict_bridge_revenue,
        "period lenient_revenue strict_revenue",
        [(NOV, 17.0, 17.0), (DEC, 50.63, 50.0), (JAN, 0.0, 0.0)],
    ),
    (
        what_if.late_rows_restatement,
        "period n_late_rows deadline_revenue final_revenue restated",
        [(DEC, 1, 50.0, 50.63, True)],
    ),
    (
        what_if.revenue_rounding_gaps,
        "product_id half_away half_even",
        [(2, 0.63, 0.62)],
    ),
    (
        identity.product_identity_groups,
        "product_id group_id",
        [(1, 1), (2, 1), (3, 3), (4, 4)],
    ),
]


@pytest.mark.parametrize(
    ("report", "columns", "wanted"), AUDIT_CASES, ids=names_of_reports
)
def test_audit_report_returns_expected_rows(
    spark, untidy_shop, report, columns, wanted
):
    assert_rows(report(spark, untidy_shop).select(*columns.split()), wanted)


def test_quarantine_preserves_original_values(spark, untidy_shop, tmp_path):
    dropped_rows.quarantine_dropped_rows(spark, untidy_shop, str(tmp_path))
    erp = spark.read.parquet(f"{tmp_path}/quarantine/erp").select(
        "product_id", "price", "reason"
    )
    assert_rows(erp, [(1, 11.0, "duplicate"), (5, None, "incomplete")])
    web = spark.read.parquet(f"{tmp_path}/quarantine/web").select("total_sales", "guid")
    assert_rows(web, [(1, None), (1, None), (2, "image")])


def test_cleaning_reports_product_with_null_sales(spark, untidy_shop, tmp_path):
    for clean_fn in (cleaning.clean_erp, cleaning.clean_bridge, cleaning.clean_web):
        clean_fn(spark, untidy_shop, str(tmp_path))
    failures_df = spark.read.parquet(*map(str, tmp_path.glob("clean_*_failures")))
    assert_rows(failures_df, [(1, DEC, "web_missing_total_sales", 1, 0, False)])


@pytest.fixture(scope="module")
def changing_shop(tmp_path_factory) -> str:
    """Write four unsold products priced at 10 and four that are added, removed or updated."""
    tables = Tables()
    price_and_units = {
        NOV: {5: (10.0, 2), 6: (100.0, 1), 7: (10.0, 3)},
        DEC: {5: (10.0, None), 6: (110.0, 2)},
        JAN: {5: (10.0, 2), 6: (110.0, 2), 8: (110.0, 1)},
    }
    for month, month_products in price_and_units.items():
        for product_id, values in (
            dict.fromkeys(range(1, 5), (10.0, 0)) | month_products
        ).items():
            tables.add_product(1, month, product_id, *values)
    return write_tables(tmp_path_factory.mktemp("changing_shop"), tables)


TREND_CASES = [
    (
        changes.price_history_intervals,
        "product_id valid_from valid_to is_current",
        [(product_id, NOV, FEB, True) for product_id in range(1, 6)]
        + [
            (6, NOV, DEC, False),
            (6, DEC, FEB, True),
            (7, NOV, DEC, False),
            (8, JAN, FEB, True),
        ],
    ),
    (
        changes.catalog_changes,
        "period product_id change_kind old_price new_price",
        [
            (DEC, 6, "changed", 100, 110),
            (DEC, 7, "removed", 10, None),
            (JAN, 8, "added", None, 110),
        ],
    ),
    (changes.segment_moves, "period product_id cause", [(JAN, 6, "threshold_moved")]),
    (
        dashboard.revenue_month_over_month,
        "period total_revenue revenue_change year_to_date",
        [(NOV, 150, None, 150), (DEC, 220, 70, 370), (JAN, 350, 130, 350)],
    ),
    (
        dashboard.revenue_change_breakdown,
        "*",
        [(1, DEC, 70, 20, 100, -20, 0, -30), (1, JAN, 130, 0, 0, 20, 110, 0)],
    ),
    (
        dashboard.revenue_concentration,
        "product_id revenue_rank running_total",
        [(6, 1, 540), (8, 2, 650), (5, 3, 690), (7, 4, 720)],
    ),
    (
        dashboard.stock_value_by_segment,
        "period segment stock_value unsold_value",
        [
            (NOV, "premium", 300, 0),
            (NOV, "ordinary", 180, 120),
            (DEC, "premium", 330, 0),
            (DEC, "ordinary", 150, 120),
            (JAN, "ordinary", 810, 120),
        ],
    ),
]


@pytest.mark.parametrize(
    ("report", "columns", "wanted"), TREND_CASES, ids=names_of_reports
)
def test_trend_report_returns_expected_rows(
    spark, changing_shop, report, columns, wanted
):
    assert_rows(report(spark, changing_shop).select(*columns.split()), wanted)


def test_rollup_includes_every_grain(spark, changing_shop):
    df = dashboard.revenue_rollup(spark, changing_shop).where(
        f"nvl(period = '{NOV}', true)"
    )
    expected = [("total", None, 720), ("period", None, 150)]
    for grain in ("period_segment", "period_segment_shop"):
        expected += [(grain, "premium", 100), (grain, "ordinary", 50)]
    assert_rows(df.select("grain", "segment", "total_revenue"), expected)


def test_top_products_are_ranked_by_revenue_and_then_id(spark, changing_shop):
    df = dashboard.top_products_per_segment(spark, changing_shop).where(
        f"period = '{NOV}'"
    )
    ordinary = [
        ("ordinary", *ranked) for ranked in enumerate([7, 5, 1, 2, 3, 4], start=1)
    ]
    expected = [("premium", 1, 6), *ordinary]
    assert_rows(df.select("segment", "revenue_rank", "product_id"), expected)
