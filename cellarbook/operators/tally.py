"""Per-group metrics from multiple tables in a single aggregation.

Joining per-table aggregates would drop groups missing from any table and cost one shuffle per
table. Unioning the row-level metrics and aggregating once avoids both problems.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Aligning the columns first produces a single flat union, whereas chained ``unionByName`` calls
    produce a nested plan that is slow to analyze.
    """
    dfs_with_cols = [(df, df.columns) for df in dfs]
    all_cols = dict.fromkeys(name for _, cols in dfs_with_cols for name in cols)
    aligned = (
        df.selectExpr(
            *(f"`{name}`" if name in cols else f"NULL AS `{name}`" for name in all_cols)
        )
        for df, cols in dfs_with_cols
    )
    return reduce(lambda acc, df: acc.union(df), aligned)


def measure(
    rows: DataFrame, by: Sequence[str], /, **metrics: Column | int
) -> DataFrame:
    """Select the group keys and row-level metrics: numbers to sum or conditions to count.

    With no ``metrics``, the rows only ensure that their groups appear in ``sum_metrics`` output.
    """
    return rows.select(
        *by, *(F.lit(value).alias(name) for name, value in metrics.items())
    )


def sum_metrics(by: Sequence[str], *metric_dfs: DataFrame) -> DataFrame:
    """Sum every metric for each group found in any input, defaulting missing metrics to 0."""
    unioned = union_by_name(metric_dfs)
    exprs = {
        name: f"int(`{name}`)" if dtype == "boolean" else f"`{name}`"
        for name, dtype in unioned.dtypes
        if name not in by
    }
    totals = (
        F.expr(f"coalesce(sum({expr}), 0) AS `{name}`") for name, expr in exprs.items()
    )
    return unioned.groupBy(*by).agg(*totals)
