"""Test incremental table updates with duplicate, late and out-of-order batches."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellarbook import cli
from cellarbook.plans.history.catalog import Catalog
from cellarbook.plans.reconcile.merging import merge_sources
from cellarbook.sources.exports import read_exports
from cellarbook.sources.tables import read_input
from cellarbook.streaming import feeds, monitoring, workbook_intake
from cellarbook.streaming.snapshots import PREMIUM_VIEW
from cellarbook.streaming.web_products import upsert_web_rows, read_web_products
from tests.compare import assert_rows
from tests.files import build_workbook
from tests.odd_data import MONTHS, PRICES_WITH_ONE_PREMIUM, Tables, write_tables


def make_duplicate_web_rows(spark, input_dir, n_copies: int):
    tables = Tables()
    for units in range(n_copies):
        tables.add("web", 1, MONTHS[0], sku="a", post_type="product", total_sales=units)
    return read_input(spark, write_tables(input_dir, tables), "web_export")


def failing_partitioned_writer(root_dir: str):
    """Return a Parquet writer that fails on partitioned writes in ``root_dir``, as they sort rows."""
    write_parquet = DataFrameWriter.parquet

    def write(writer, path, *args, **kwargs):
        write_parquet(writer, path, *args, **kwargs)
        assert not list(Path(root_dir).rglob("*=*"))

    return write


def test_web_row_upsert_is_idempotent(spark, tmp_path):
    web_df = make_duplicate_web_rows(spark, tmp_path / "in", 3)
    upsert_web_rows(web_df.where("total_sales > 0"), 0, str(tmp_path))
    for _ in range(2):
        upsert_web_rows(web_df.where("total_sales = 0"), 1, str(tmp_path))
    upsert_web_rows(web_df.limit(0), 2, str(tmp_path))
    assert_rows(
        read_web_products(spark, str(tmp_path)).select("total_sales", "n_copies"),
        [(0, 3)],
    )


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path, monkeypatch):
    web_df = make_duplicate_web_rows(spark, tmp_path / "in", 3)
    upsert_web_rows(web_df.where("total_sales < 2"), 0, str(tmp_path))
    write_parquet = DataFrameWriter.parquet

    def delete_partition_and_fail(writer, path, *args, **kwargs):
        if path.endswith("web_products"):
            shutil.rmtree(tmp_path / f"web_products/period={MONTHS[0]}")
            raise InterruptedError
        write_parquet(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", delete_partition_and_fail)
        upsert_web_rows(web_df.where("total_sales = 2"), 1, str(tmp_path))
    upsert_web_rows(web_df.where("total_sales = 2"), 1, str(tmp_path))
    assert_rows(
        read_web_products(spark, str(tmp_path)).select("total_sales", "n_copies"),
        [(0, 3)],
    )


def test_restarted_stream_processes_each_file_exactly_once(spark, tmp_path):
    web_df = make_duplicate_web_rows(spark, tmp_path / "in", 2)
    command = [
        "stream",
        "web-products",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    for units in (1, 0):
        web_df.where(F.col("total_sales") == units).write.parquet(
            f"{tmp_path}/web_export", "append"
        )
        assert cli.main(command) == 0
    assert cli.main(command) == 0
    stored_df = read_web_products(spark, f"{tmp_path}/out")
    assert_rows(stored_df.select("total_sales", "n_copies"), [(0, 2)])


def test_replay_preserves_rows_and_limits_file_size_without_sorting(
    spark, tmp_path, monkeypatch
):
    tables = Tables()
    for i, days_late in enumerate([8, 0, 0, 8, 0]):
        tables.add("web", 1, MONTHS[0], days_late * 86_400, post_content=f"Note {i}")
    web_df = read_input(spark, write_tables(tmp_path / "in", tables), "web_export")
    counts_per_run = []

    def start_query(feed):
        query = monitoring.maintain_landing_quality(feed, str(tmp_path))
        query.awaitTermination()
        stored_df = monitoring.landing_quality_table(spark, str(tmp_path)).read()
        counts_per_run.append(
            [
                (row.n_rows, row.n_late)
                for row in stored_df.sort("landing_day").collect()
            ]
        )
        return query

    monkeypatch.setattr(feeds, "scratch_folder", lambda _: f"{tmp_path}/feed")
    monkeypatch.setattr(feeds, "_REPLAYED_ROWS_PER_FILE", 2, raising=False)
    monkeypatch.setattr(
        DataFrameWriter, "parquet", failing_partitioned_writer(f"{tmp_path}/feed")
    )
    feeds.replay(start_query, web_df)
    assert counts_per_run == [[(3, 0)], [(3, 0)], [(3, 0), (2, 2)]]
    landed_df = spark.read.parquet(f"{tmp_path}/feed/landed/*")
    assert_rows(landed_df, web_df.collect())
    assert_rows(
        landed_df.groupBy("_metadata.file_path").count().select("count"),
        [(2,), (1,), (2,)],
    )


def test_premium_product_is_retracted_when_threshold_changes(spark, tmp_path):
    tables = Tables()
    tables.add_snapshot(1, MONTHS[0], [*PRICES_WITH_ONE_PREMIUM, 100.0])
    exports_df = read_exports(spark, write_tables(tmp_path / "in", tables)).stacked()
    is_last_listing = F.col("sku").eqNullSafe("s7")
    premium_table = PREMIUM_VIEW.table(spark, str(tmp_path))

    PREMIUM_VIEW.apply_batch(exports_df.where(~is_last_listing), str(tmp_path))
    assert_rows(premium_table.read().select("product_id", "z_score"), [(6, 2.041241)])
    for _ in range(2):
        PREMIUM_VIEW.apply_batch(exports_df.where(is_last_listing), str(tmp_path))
    assert_rows(premium_table.read(), [])


def test_raw_layer_reflects_latest_workbook(spark, tmp_path):
    tables = Tables()
    # The third delivery is synthetic data that is deliberately not a valid workbook.
    contents = [
        build_workbook([["h"], ["old"], ["old"]]),
        build_workbook([["h"], [None, 5]]),
        b"x",
    ]
    for day, content in enumerate(contents):
        tables.add_file(1, MONTHS[0], "erp", content, day)
    deliveries_df = read_input(
        spark, write_tables(tmp_path / "in", tables), "workbook_files"
    )
    old_df, new_df, corrupt_df = (
        deliveries_df.where(F.day("landed_at") == 15 + day) for day in range(3)
    )
    raw_table = workbook_intake.raw_layer_table(spark, str(tmp_path))

    for batch_df in (old_df, new_df, old_df):
        workbook_intake.ingest_workbooks(batch_df, str(tmp_path))
    assert [row.cells for row in raw_table.read().orderBy("row_no").collect()] == [
        ["h"],
        [None, "5"],
    ]
    workbook_intake.ingest_workbooks(corrupt_df, str(tmp_path))
    assert raw_table.read().isEmpty()
    status_df = workbook_intake.read_intake_status(spark, str(tmp_path))
    assert_rows(
        status_df.select("n_deliveries", "readable", "n_rows"), [(3, False, None)]
    )


def test_catalog_upsert_does_not_overwrite_newer_month(spark, tmp_path):
    tables = Tables()
    tables.add_product(1, MONTHS[0], 1, 5.0, title="Old name")
    tables.add_product(1, MONTHS[0], 2, 6.0)
    tables.add_product(1, MONTHS[1], 1, 7.0, title=None)
    merged_df = merge_sources(spark, write_tables(tmp_path / "in", tables))
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    for month in (MONTHS[1], MONTHS[0], MONTHS[0]):
        catalog.upsert(merged_df.where(F.col("period") == month))
    actual_df = catalog.read().select(
        "product_name", "price", "first_period", "is_current"
    )
    assert_rows(
        actual_df, [(None, 7.0, MONTHS[0], True), ("Wine", 6.0, MONTHS[0], False)]
    )


def test_catalog_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    tables = Tables()
    for shop_id in range(20):
        tables.add_product(shop_id, MONTHS[0], 1, 5.0)
    merged_df = merge_sources(spark, write_tables(tmp_path / "in", tables))
    Catalog(spark, f"{tmp_path}/catalog", buckets=4).upsert(merged_df)
    original_files = set(tmp_path.glob("catalog/*/part-*"))

    reopened = Catalog(spark, f"{tmp_path}/catalog")
    reopened.upsert(merged_df.where("shop_id = 3").withColumn("price", F.lit(6.0)))
    changed_files = original_files ^ set(tmp_path.glob("catalog/*/part-*"))
    assert len({file.parent for file in original_files}) == 4
    assert len({file.parent for file in changed_files}) == 1
    assert_rows(reopened.read().groupBy("price").count(), [(5.0, 19), (6.0, 1)])
