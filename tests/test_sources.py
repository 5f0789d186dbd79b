"""Read and write tests for CSV files, input tables and partitioned tables."""

import traceback

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from cellarbook.schemas import DATE, LONG, TEXT, build_schema
from cellarbook.sources import partitioned, tables
from tests.compare import assert_rows
from tests.odd_data import MONTHS, EDGE_CASE_TEXTS

NOTES_SCHEMA = build_schema(period=DATE, id=LONG, note=TEXT)


def test_csv_round_trip_preserves_text_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    rows = [
        (MONTHS[0], i, text)
        for i, text in enumerate([None, "\r", "a\x00b", *EDGE_CASE_TEXTS])
    ]
    tables.write_monthly_csv(spark.createDataFrame(rows, NOTES_SCHEMA), str(tmp_path))
    assert_rows(tables.read_monthly_csv(spark, str(tmp_path), NOTES_SCHEMA), rows)


def test_reads_external_csv_with_explicit_and_inferred_schema(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_bytes(b'code,units,title\r\n007,12.0,"a ""b""\nc"\r\n8,,d\r\n')
    explicit_df = tables.read_csv(
        spark, str(path), build_schema(sku=TEXT, n=LONG, title=TEXT)
    )
    assert_rows(explicit_df, [("007", 12, 'a "b"\nc'), ("8", None, "d")])
    inferred_df = tables.read_csv(spark, str(path))
    assert inferred_df.dtypes == [
        ("code", "int"),
        ("units", "double"),
        ("title", "string"),
    ]
    with pytest.raises(SparkRuntimeException, match="title cannot hold"):
        tables.read_csv(
            spark, str(path), build_schema(sku=TEXT, n=LONG, title=LONG)
        ).collect()


def test_missing_input_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables.read_input(spark, str(tmp_path), "erp_export")


def test_replace_preserves_other_snapshots(spark, tmp_path, monkeypatch):
    schema = build_schema(period=DATE, shop_id=LONG, note=TEXT)
    updated, deleted = MONTHS[:2]
    others = [(updated, shop_id, "kept") for shop_id in range(2, 30)]
    with monkeypatch.context() as cluster_patch:
        cores = spark.sparkContext.defaultParallelism
        cluster_patch.setattr(partitioned, "CORES_PER_BUCKET", cores / 4)
        table = partitioned.snapshot_table(spark, str(tmp_path), "notes", schema)
    table.append(
        spark.createDataFrame(
            [(updated, 1, "old"), (deleted, 1, "old"), *others], schema
        )
    )
    files_before = set(tmp_path.glob(f"notes/period={updated}/*/part-*"))

    table = partitioned.snapshot_table(spark, str(tmp_path), "notes", schema)
    keys_df = spark.createDataFrame(
        [(updated, 1), (deleted, 1)], "period date, shop_id long"
    )
    for _ in range(2):
        table.replace(keys_df, spark.createDataFrame([(updated, 1, "new")], schema))
        assert_rows(table.read(), [(updated, 1, "new"), *others])
    assert sorted(file.exists() for file in files_before) == [False, True, True, True]
    table.replace(table.read().drop("note"), tables.empty_dataframe(spark, schema))
    assert_rows(table.read(), [])
