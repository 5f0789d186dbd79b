"""Jenks natural breaks: split values into three bands minimizing squared distance to the centroids.

Spark aggregates each group into a fine-grained histogram. In one dimension the optimal breaks of a
histogram can be computed exactly, so no random initialization or iterative scans are needed.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.joins import lookup_join
from cellarbook.workspace import materialize

_MIN_BINS = 1000


def with_three_bands(
    df: DataFrame, value_col: str, by: Sequence[str], resolution: float
) -> DataFrame:
    """Add ``band`` (1-based, ascending) and ``centre``, the mean value of that band.

    Breaks fall on bin edges. The bin width is the smaller of ``resolution`` and 1/1000 of the
    group's range, so the histogram size depends on the value range rather than the row count.
    Groups with fewer than three distinct values get one band per value.
    """
    counts = materialize(df.groupBy(*by, F.col(value_col).alias("x")).count())
    bands = materialize(_fit_bands(_histogram(counts, by, resolution), by))
    band = F.array_size(F.filter("_bands", lambda band: F.col(value_col) >= band[0]))
    centroid = F.element_at("_bands", band)[1]
    return lookup_join(df, bands, by).select(
        *df.columns, band.alias("band"), centroid.alias("centre")
    )


def _histogram(counts: DataFrame, by: Sequence[str], resolution: float) -> DataFrame:
    """Compute the minimum value, row count and sum of values for each bin."""
    x = F.col("x")
    min_value = F.col("lowest")
    max_value = F.col("highest")
    ranges = counts.groupBy(*by).agg(
        F.min(x).alias("lowest"), F.max(x).alias("highest")
    )
    bin_width = F.least((max_value - min_value) / _MIN_BINS, F.lit(resolution))
    # The min and max get dedicated bins, so three distinct values always produce three bins.
    is_extreme = (x == min_value) | (x == max_value)
    extreme_bin = F.when(is_extreme, x).alias("own_bin")
    interior_bin = F.when(~is_extreme, F.floor((x - min_value) / bin_width)).alias(
        "shared_bin"
    )
    return (
        lookup_join(counts, ranges, by, "left")
        .groupBy(*by, extreme_bin, interior_bin)
        .agg(
            F.min(x).alias("start"),
            F.sum("count").alias("n"),
            F.sum(x * F.col("count")).alias("total"),
        )
    )


def _fit_bands(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the (lower bound, centroid) pair of each band in each group."""

    @F.pandas_udf("array<array<double>>")
    def fit(starts: pd.Series, counts: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_bands(*group) for group in zip(starts, counts, totals)]
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("start", "n", "total")))
    groups = histogram.groupBy(*by).agg(sorted_bins.alias("bins"))
    return groups.select(*by, fit("bins.start", "bins.n", "bins.total").alias("_bands"))


def _compute_bands(
    starts: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> list[list[float]]:
    start_indices = (
        list(range(len(starts)))
        if len(starts) <= 3
        else [0, *_find_optimal_breaks(counts, totals)]
    )
    centroids = np.add.reduceat(totals, start_indices) / np.add.reduceat(
        counts, start_indices
    )
    return np.column_stack([starts[start_indices], centroids]).tolist()


def _find_optimal_breaks(counts: np.ndarray, totals: np.ndarray) -> tuple[int, int]:
    """Return the bin indices at which the middle and top bands start.

    Minimizing within-band variance is equivalent to maximizing between-band variance. The optimal
    lower break is non-decreasing in the upper break, which allows a divide-and-conquer search.
    """
    centred = totals - counts * (totals.sum() / counts.sum())
    cum_counts, cum_sums = (
        np.concatenate([[0], np.cumsum(arr)]) for arr in (counts, centred)
    )

    def band_score(start, end):
        return (cum_sums[end] - cum_sums[start]) ** 2 / (
            cum_counts[end] - cum_counts[start]
        )

    num_bins = len(counts)
    candidates = []
    stack = [(2, num_bins - 1, 1, num_bins - 2)]
    while stack:
        upper_min, upper_max, lower_min, lower_max = stack.pop()
        if upper_min > upper_max:
            continue
        upper = (upper_min + upper_max) // 2
        lower_candidates = np.arange(lower_min, min(lower_max, upper - 1) + 1)
        scores = band_score(0, lower_candidates) + band_score(lower_candidates, upper)
        lower = int(lower_candidates[scores.argmax()])
        candidates.append((scores.max() + band_score(upper, num_bins), lower, upper))
        stack.append((upper_min, upper - 1, lower_min, lower))
        stack.append((upper + 1, upper_max, lower, lower_max))
    _, lower, upper = max(candidates)
    return lower, upper
