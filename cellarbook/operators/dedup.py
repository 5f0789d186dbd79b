"""Deterministic deduplication by key, independent of input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.operators.joins import never_broadcast


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each map task before the shuffle (a partial
    ``WindowGroupLimit``), so even a hot key shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all columns. Tasks deduplicate before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def enforce_one_to_one(
    mapping: DataFrame,
    left_key: str,
    right_key: str,
    row_id: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a mapping table so that both keys are unique.

    A row is kept if it has the lowest ``row_id`` for its left key, and its left key is the
    smallest one mapped to its right key. Both conditions are evaluated over all rows with non-null
    keys, so dropping a row under one condition does not promote another.
    """
    non_null = mapping.dropna(subset=[left_key, right_key])
    min_left_keys = non_null.groupBy(*by, right_key).agg(
        F.min(left_key).alias(left_key)
    )
    deduped = keep_first(non_null, [*by, left_key], [row_id])
    result = deduped.join(
        never_broadcast(min_left_keys), [*by, left_key, right_key], "left_semi"
    )
    return result.select(*mapping.columns)
