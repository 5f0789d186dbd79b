"""Ranks, running totals and nearest non-null values for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellarbook.workspace import materialize


def running_sums_by_chunk(
    rows: DataFrame,
    by: Sequence[str],
    chunk_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add running sums to rows whose groups are already split into consecutive, bounded chunks.

    Each chunk is summed independently and then offset by the total of the preceding chunks, so a
    task processes either one chunk's rows or one row per chunk. Each sum also gets a
    ``<name>_final`` column holding the group total.
    """
    chunk_window = Window.partitionBy(*by, *chunk_cols).orderBy(*order_by)
    chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_totals = rows.groupBy(*by, *chunk_cols).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    chunk_offsets = chunk_totals.select(
        *by,
        *chunk_cols,
        *(F.sum(name).over(preceding_window).alias(name) for name in values),
        *(F.sum(name).over(group_window).alias(f"{name}_final") for name in values),
    )
    sums = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(chunk_window)
        for name, value in values.items()
    }
    return rows.join(chunk_offsets, [*by, *chunk_cols], "left").withColumns(sums)


def _assign_range_chunks(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition ID as ``_chunk``, materialized to keep the sampled bounds stable."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_chunk", F.spark_partition_id())
    )


def running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add running sums of non-null ``values`` over a total ordering. Summing 1 gives the rank."""
    chunks = _assign_range_chunks(rows, [*by, *order_by])
    return running_sums_by_chunk(chunks, by, ["_chunk"], order_by, **values).drop(
        "_chunk"
    )


def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value strictly before the current row of an ordered window."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_nearest_non_null(
    rows: DataFrame, by: Sequence[str], order_col: str, value: Column
) -> DataFrame:
    """Add the previous (``below``) and next (``above``) non-null ``value``, at any distance.

    ``order_col`` must be unique within a group. Each chunk is searched independently, and rows
    with no match fall back to the nearest value in the preceding or following chunks.
    """
    chunks = _assign_range_chunks(rows.withColumn("_value", value), [*by, order_col])
    non_null_pos = F.when(F.col("_value").isNotNull(), F.col(order_col))
    boundary_values = chunks.groupBy(*by, "_chunk").agg(
        F.min_by("_value", non_null_pos).alias("first"),
        F.max_by("_value", non_null_pos).alias("last"),
    )
    group_window = Window.partitionBy(*by)
    chunk_window = Window.partitionBy(*by, "_chunk")
    fallbacks = boundary_values.select(
        *by,
        "_chunk",
        previous_non_null("last", group_window.orderBy("_chunk")).alias("below"),
        previous_non_null("first", group_window.orderBy(F.desc("_chunk"))).alias(
            "above"
        ),
    )
    nearest_values = {
        "below": F.coalesce(
            previous_non_null("_value", chunk_window.orderBy(order_col)), "below"
        ),
        "above": F.coalesce(
            previous_non_null("_value", chunk_window.orderBy(F.desc(order_col))),
            "above",
        ),
    }
    joined = chunks.join(fallbacks, [*by, "_chunk"], "left")
    return joined.withColumns(nearest_values).drop("_chunk", "_value")
