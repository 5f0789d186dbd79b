"""Exact profiles of the raw exports, and row counts for each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarbook.functions.missing import all_missing, any_missing, missing_to_null
from cellarbook.operators.tally import measure, union_by_name, sum_metrics
from cellarbook.plans.quality.stages import measure_inputs
from cellarbook.plans.reconcile.cleaning import is_usable
from cellarbook.plans.segments.labels import (
    ORDINARY,
    PREMIUM,
    load_materialized_prices,
    with_segments,
)
from cellarbook.schemas import (
    BUSINESS_COLUMNS,
    EXPORT_KEY,
    SNAPSHOT_KEYS,
    select_fields,
)
from cellarbook.sources.exports import Exports, read_exports
from cellarbook.workspace import repartition_for_parallelism

CANDIDATE_KEYS = {
    "erp": [["product_id"]],
    "bridge": [["product_id"], ["id_web"]],
    "web": [["sku"], ["sku", "post_type"]],
}

_WHOLE_ROW = -1

# Shops are profiled in blocks of 2**14 consecutive rows, so a large shop is split across tasks.
_BLOCK_BITS = 14


def count_stages(exports: Exports, segmented: DataFrame) -> DataFrame:
    """Count the raw, clean, merged, premium and ordinary rows per snapshot."""
    metric_dfs = [measure_inputs(exports)]
    for kind, df in exports.items():
        valid_keys = (
            df.where(is_usable(kind))
            .select(*SNAPSHOT_KEYS, EXPORT_KEY[kind])
            .distinct()
        )
        metric_dfs.append(measure(valid_keys, SNAPSHOT_KEYS, **{f"{kind}_clean": 1}))
    totals = sum_metrics(
        SNAPSHOT_KEYS,
        *metric_dfs,
        measure(exports.web, SNAPSHOT_KEYS, web_with_sku=F.col("sku").isNotNull()),
        measure(
            segmented,
            SNAPSHOT_KEYS,
            merged_rows=1,
            n_premium=F.col("segment") == PREMIUM,
            n_ordinary=F.col("segment") == ORDINARY,
        ),
    )
    return totals.select(
        *SNAPSHOT_KEYS,
        *("erp_raw", "erp_clean"),
        *("bridge_raw", "bridge_clean"),
        *("web_raw", "web_with_sku", "web_clean"),
        *("merged_rows", "n_premium", "n_ordinary"),
    )


def profile_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Profile the uniqueness of ``key_columns`` per snapshot. Nulls are treated as equal."""
    row_count = F.col("count")
    has_null = any_missing(select_fields(df.schema, *key_columns))
    return (
        df.groupBy(*SNAPSHOT_KEYS, *key_columns)
        .count()
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(has_null, row_count).otherwise(0)).alias("n_null_keys"),
            F.sum(row_count - 1).alias("n_surplus"),
            F.max(row_count).alias("max_copies"),
            (F.max(row_count) == 1).alias("is_unique"),
        )
    )


def _unpivot_columns(df: DataFrame, schema: StructType, *id_columns: str) -> DataFrame:
    """Unpivot to one row per cell, with the source row's ``id_columns`` and the cell's ``column_no``.

    Each data type gets its own ``value_*`` column, so no value is cast or truncated. All are null
    for a missing cell. Each row also emits a ``_WHOLE_ROW`` cell, missing if the row is blank.
    """
    types = list(dict.fromkeys(field.dataType for field in schema))
    nulls = [F.lit(None).cast(data_type) for data_type in types]
    stack_args = [F.lit(_WHOLE_ROW), F.when(~all_missing(schema), True), *nulls]
    for column_no, field in enumerate(schema):
        type_idx = types.index(field.dataType)
        stack_args += [
            F.lit(column_no),
            F.lit(None),
            *nulls[:type_idx],
            missing_to_null(field),
            *nulls[type_idx + 1 :],
        ]
    value_columns = [f"value_{i}" for i in range(len(types) + 1)]
    return df.select(
        *id_columns,
        F.stack(F.lit(len(schema) + 1), *stack_args).alias("column_no", *value_columns),
    )


def _count_values(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the frequency (``copies``) and ``is_missing`` flag per snapshot, column and value.

    Map-side aggregation holds all of a task's distinct values, so the input is first repartitioned
    to bound task size. Values are grouped by shop and year, with one count per month, so that a
    long string is not buffered and shuffled again for every month.
    """
    blocks = df.withColumn("block", F.shiftright("src_row", _BLOCK_BITS))
    partitioned = repartition_for_parallelism(
        blocks.select(*SNAPSHOT_KEYS, "block", *schema.names), "shop_id", "block"
    )
    month_idx = F.coalesce(F.month("period") - 1, F.lit(0))
    with_date_parts = partitioned.withColumns(
        {"january": F.add_months("period", -month_idx), "month": month_idx}
    )
    cells = _unpivot_columns(with_date_parts, schema, "shop_id", "january", "month")
    value_columns = [name for name in cells.columns if name.startswith("value_")]
    yearly_counts = cells.groupBy(
        "shop_id", "january", "column_no", *value_columns
    ).agg(
        F.array(*(F.count_if(F.col("month") == i) for i in range(12))).alias("counts")
    )
    monthly_counts = yearly_counts.select(
        "*", F.posexplode("counts").alias("month", "copies")
    )
    return monthly_counts.where(F.col("copies") > 0).select(
        F.add_months("january", F.col("month")).alias("period"),
        "column_no",
        all_missing(select_fields(cells.schema, *value_columns)).alias("is_missing"),
        "copies",
    )


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Count rows, blank rows, missing values and within-shop duplicates per month and column.

    The export is scanned once. All of a shop's missing values count as one distinct value.
    """
    group_keys = ["period", "column_no"]
    row_count = F.col("copies")
    value_metrics = measure(
        _count_values(df, schema),
        group_keys,
        n_rows=row_count,
        n_missing=F.when(F.col("is_missing"), row_count),
        n_surplus=row_count - 1,
    )
    is_whole_row = F.col("column_no") == _WHOLE_ROW
    n_blank_rows = F.max(F.when(is_whole_row, F.col("n_missing"))).over(
        Window.partitionBy("period")
    )
    totals = sum_metrics(group_keys, value_metrics).withColumn(
        "n_blank_rows", n_blank_rows
    )
    return totals.where(~is_whole_row).select(
        "period",
        F.get(F.lit(schema.names), "column_no").alias("column_name"),
        "n_rows",
        "n_blank_rows",
        "n_missing",
        "n_surplus",
    )


def compute_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row-count funnel per snapshot, showing which stage drops rows."""
    return count_stages(
        read_exports(spark, data_dir),
        with_segments(load_materialized_prices(spark, data_dir)),
    )


def check_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the raw exports, before cleaning removes them.

    Returns one row per snapshot and entry of ``CANDIDATE_KEYS``. ``n_surplus`` is the number of
    rows that would have to be dropped to make the key unique.
    """
    profiles = []
    for kind, df in read_exports(spark, data_dir).items():
        for key_columns in CANDIDATE_KEYS[kind]:
            profile = profile_key(df, key_columns)
            key_name = F.lit(f"{kind}.{'+'.join(key_columns)}").alias("key_name")
            profiles.append(
                profile.select(
                    *SNAPSHOT_KEYS, key_name, *profile.drop(*SNAPSHOT_KEYS).columns
                )
            )
    return union_by_name(profiles)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the raw exports by month.

    ``n_surplus`` counts the rows that duplicate a value within the same shop and month.
    """
    return (
        read_exports(spark, data_dir)
        .map(lambda kind, df: profile_columns(df, BUSINESS_COLUMNS[kind]))
        .stacked()
    )
