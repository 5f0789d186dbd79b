"""Iterative removal of high outliers (sigma clipping), rescoring the remaining values each time.

Each iteration removes the largest values, so the remainder is always a prefix of the sorted
values. Running sums give the cutoff for every prefix at once. The iterations then form a chain of
cutoffs, which is traversed in descending order, one block of distinct values at a time. The input
is scanned only to count the values and to label the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join
from cellarbook.operators.running import running_sums
from cellarbook.operators.zscore import effective_threshold
from cellarbook.workspace import iterate_until, materialize

VALUES_PER_BLOCK = 65_536

_INFINITY = float("inf")


def _compute_prefix_cutoffs(
    counts: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each value's descending rank (``depth``) and the cutoff (``cut``) of its prefix.

    Values are expressed as an ``offset`` from the group minimum, ``origin``. Every prefix contains
    the minimum, so the sums of squares do not lose precision when the mean is large.
    """
    origins = counts.groupBy(*by).agg(F.min("x").alias("origin"))
    offset, weight = F.col("offset"), F.col("count")
    shifted = lookup_join(counts, origins, by).withColumn(
        "offset", F.col("x") - F.col("origin")
    )
    prefix_sums = running_sums(
        shifted,
        by,
        ["x"],
        nth=F.lit(1),
        n=weight,
        s1=weight * offset,
        s2=weight * offset * offset,
    )
    mean = F.col("s1") / F.col("n")
    stddev = F.sqrt(F.try_divide(F.col("s2") - F.col("s1") * mean, F.col("n") - 1))
    cutoff = F.when(stddev > 0, mean + effective_threshold(threshold) * stddev)
    depth = F.col("nth_final") - F.col("nth")
    return prefix_sums.select(
        *by, "origin", "offset", cutoff.alias("cut"), depth.alias("depth")
    )


def _split_into_blocks(
    prefixes: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Split values into descending blocks, each covering cutoffs in (``floor``, ``ceiling``]."""
    steps = F.sort_array(F.collect_list(F.struct("depth", "offset", "cut")))
    grouped = prefixes.groupBy(
        *by, "origin", F.floor(F.col("depth") / block_size).alias("block")
    )
    blocks = materialize(
        grouped.agg(F.min("offset").alias("floor"), steps.alias("steps"))
    )
    ceiling = F.lag("floor", default=_INFINITY).over(
        Window.partitionBy(*by).orderBy("block")
    )
    return blocks.join(
        blocks.select(*by, "block", ceiling.alias("ceiling")), [*by, "block"]
    )


def _append_next_cutoff(cuts: Column, step: Column) -> Column:
    """Append the cutoff of the first value below the last cutoff, or -inf on convergence."""
    next_cutoff = F.when(step.offset >= step.cut, step.cut).otherwise(-_INFINITY)
    is_remaining_max = step.offset < F.element_at(cuts, -1)
    return F.when(is_remaining_max, F.array_append(cuts, next_cutoff)).otherwise(cuts)


def with_outlier_tiers(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    threshold: float,
    block_size: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Add ``tier``: the 1-based iteration in which a row's z-score exceeded ``threshold``, or 0."""
    counts = materialize(df.groupBy(*by, F.col(value_col).alias("x")).count())
    blocks = _split_into_blocks(
        _compute_prefix_cutoffs(counts, by, threshold), by, block_size
    )
    last_cutoff = F.element_at("_cuts", -1)

    def advance(state: DataFrame) -> DataFrame:
        contains_cutoff = (F.col("floor") < last_cutoff) & (
            last_cutoff <= F.col("ceiling")
        )
        active = lookup_join(blocks, state, by).where(contains_cutoff)
        updated = active.withColumn(
            "_cuts", F.aggregate("steps", "_cuts", _append_next_cutoff)
        )
        return state.where(last_cutoff <= 0).union(updated.select(state.columns))

    initial = blocks.where(F.col("block") == 0).select(
        *by, F.col("origin").alias("_origin"), F.lit([_INFINITY]).alias("_cuts")
    )
    cutoffs = iterate_until(
        initial, advance, done=lambda state: state.where(last_cutoff > 0).isEmpty()
    )
    meets_cutoff = F.transform(
        "_cuts", lambda c: (c > 0) & (F.col(value_col) - F.col("_origin") >= c)
    )
    tier = F.greatest(F.array_position(meets_cutoff, True) - 1, F.lit(0)).cast("int")
    return (
        lookup_join(df, cutoffs, by, "left")
        .withColumn("tier", tier)
        .drop("_origin", "_cuts")
    )
