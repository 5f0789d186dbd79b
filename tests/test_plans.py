"""Test the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cellarbook import workspace
from cellarbook.operators.joins import salted_many_to_many_join, with_group_aggregates
from cellarbook.plans.audit import links, what_if
from cellarbook.plans.intake import inspection
from cellarbook.plans.quality import check_reports, estimates, profiles
from cellarbook.plans.reconcile.revenue import reconcile, total_revenue
from cellarbook.plans.reports import dashboard
from cellarbook.plans.segments import labels
from cellarbook.schemas import select_fields
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.sources.tables import read_input
from tests.compare import assert_rows
from tests.odd_data import MONTHS, NAN

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "result",
    [
        total_revenue,
        labels.segment_products,
        check_reports.check_join,
        profiles.source_profile,
        estimates.approx_distinct_keys,
        links.repair_links_from_history,
        what_if.strict_bridge_revenue,
        dashboard.revenue_concentration,
        inspection.validate_csv_files,
    ],
)
def test_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, sample_dir, settings, result
):
    settings(LARGE_DATA_CONF)
    forbidden = "Broadcast|CartesianProduct|SinglePartition|EvalPython|InPandas|InArrow"
    assert not re.search(forbidden, get_executed_plan(result(spark, sample_dir)))


def test_scans_are_pruned_and_duplicates_are_dropped_before_shuffle(
    spark, sample_dir, settings
):
    settings(LARGE_DATA_CONF)
    june_exports = read_exports(spark, sample_dir).where(
        F.col("period") == date(2024, 6, 1)
    )
    plan = get_executed_plan(reconcile(june_exports))
    assert plan.count("EqualTo(period,2024-06-01)") == 3
    assert "EqualTo(post_type,product)" in plan
    assert "post_content" not in plan
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3


def test_profile_scans_each_export_once(spark, sample_dir):
    assert (
        get_executed_plan(profiles.source_profile(spark, sample_dir)).count("FileScan")
        == 3
    )


def test_profile_repartitions_by_input_size_before_unpivoting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "SLOW_BYTES_PER_TASK", 100)
    prices = [
        (1, 5.0),
        (1, 5.0),
        (2, 5.0),
        (1, NAN),
        (1, None),
        (2, None),
        (1, 0.0),
        (1, -0.0),
    ]
    periods = [*MONTHS, date(2024, 11, 1), date(2024, 2, 29), date(2024, 3, 31), None]
    cases = [(period, *price) for period in periods for price in prices]
    rows = [(i * 10**6, *case) for i, case in enumerate(cases)]
    df = spark.createDataFrame(
        rows, "src_row long, period date, shop_id long, price double"
    )
    df.coalesce(1).write.parquet(f"{tmp_path}/rows")
    parquet_df = spark.read.parquet(f"{tmp_path}/rows")

    profile_df = profiles.profile_columns(parquet_df, select_fields(df.schema, "price"))
    unpivot_input_plan = get_executed_plan(profile_df).partition("Generate stack")[2]
    n_tasks = max(
        workspace.get_input_size_bytes(parquet_df) // 100,
        spark.sparkContext.defaultParallelism,
    )
    assert re.findall(r"Exchange .* (\d+)\)", unpivot_input_plan) == [str(n_tasks)]
    assert_rows(profile_df, [(period, "price", 8, 3, 3, 3) for period in periods])


def test_hot_sku_triggers_adaptive_skew_join(spark, settings):
    settings(LARGE_DATA_CONF)
    keys = [
        "id AS src_row",
        "id % 2 AS shop_id",
        "make_date(2024, 1 + id % 2, 1) AS period",
    ]
    df = spark.range(100_000, numPartitions=8).selectExpr(
        *keys,
        "id AS product_id",
        "1 AS onsale_web",
        "double(id) AS price",
        "1 AS stock_quantity",
        "'instock' AS stock_status",
        "string(if(id % 10 = 0, id, id % 2)) AS id_web",
        "string(id) AS sku",
        "'product' AS post_type",
        "'Wine' AS post_title",
        "1 AS total_sales",
    )
    totals_df = reconcile(Exports(df, df, df)).agg(F.count("*"), F.sum("price"))
    assert totals_df.collect()[0][0] == 100_000
    assert "skew=true" in get_executed_plan(totals_df)


def test_skewed_group_is_salted_across_partitions(spark, settings):
    settings({**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(200_000).selectExpr("id", "int(id < 0) AS g")
    result_df = with_group_aggregates(
        df, ["g"], [F.count("*").alias("n")], spread_by="id"
    )
    task_counts_df = (
        result_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 200_000 / 4


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(400).selectExpr("int(id < 0) AS k", "id AS a")
    right = spark.range(100).selectExpr("int(id < 0) AS k", "id AS b")
    joined_df = salted_many_to_many_join(left, right, ["k"], salt_by="a")
    counts = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in counts) == 40_000 and max(n for _, n in counts) < 40_000 / 3
    )
