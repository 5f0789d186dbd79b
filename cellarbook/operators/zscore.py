"""Z-scores within groups: (value - mean) / sample standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.joins import with_group_aggregates

# Compare scores at nine decimal places. Floating-point summation order can put a true score of
# exactly 2 slightly above or below 2, which must not change the result of the comparison.
_ROUNDING_TOLERANCE = 5e-10


def effective_threshold(threshold: Column | float) -> Column | float:
    """Return the lowest score that counts as strictly above ``threshold``."""
    return threshold + _ROUNDING_TOLERANCE


def is_above(score: Column, threshold: Column | float) -> Column:
    """Return whether ``score`` exceeds ``threshold`` at nine decimal places; null if it is null."""
    return score >= effective_threshold(threshold)


def moments(value: Column | str) -> Column:
    """Aggregate to a struct of ``n``, ``mean``, sample ``variance``, ``lowest`` and ``highest``."""
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )


def pool_moments(group_stats: Column) -> Column:
    """Merge an array of per-group moments into the moments of the combined data."""

    def sum_over_groups(term):
        return F.aggregate(
            group_stats, F.lit(0.0), lambda acc, stats: acc + term(stats)
        )

    n = sum_over_groups(lambda stats: stats.n)
    mean = sum_over_groups(lambda stats: stats.n * stats.mean) / n
    ss_within = sum_over_groups(
        lambda stats: (stats.n - 1) * F.coalesce(stats.variance, F.lit(0.0))
    )
    ss_between = sum_over_groups(lambda stats: stats.n * (stats.mean - mean) ** 2)
    return F.struct(
        n.cast("long").alias("n"),
        mean.alias("mean"),
        F.try_divide(ss_within + ss_between, n - 1).alias("variance"),
        F.array_min(group_stats.lowest).alias("lowest"),
        F.array_max(group_stats.highest).alias("highest"),
    )


def has_variance(stats: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Compares the min and max because the computed variance of a constant such as 0.1 may not be 0.
    """
    return stats.lowest < stats.highest


def sample_stddev(stats: Column) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for identical values."""
    return F.when(has_variance(stats), F.sqrt(stats.variance)).when(stats.n > 1, 0.0)


def zscore(value: Column, stats: Column) -> Column:
    """Return the z-score of ``value`` from a group's moments; null if the group has no variance."""
    return F.try_divide(value - stats.mean, sample_stddev(stats))


def with_zscore(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    spread_by: str,
    output_col: str = "z_score",
) -> DataFrame:
    """Add the unrounded z-score of ``value_col`` within each group. Null and NaN yield null.

    ``spread_by`` is an integer ID column used to salt large groups across tasks.
    """
    value = F.nanvl(F.col(value_col), F.lit(None))
    with_stats = with_group_aggregates(
        df, by, [moments(value).alias("_moments")], spread_by
    )
    return with_stats.withColumn(output_col, zscore(value, F.col("_moments"))).drop(
        "_moments"
    )
