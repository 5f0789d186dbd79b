"""Declarative data quality checks.

Validation has two stages. Tables are first reduced to additive metrics per group (see
``sum_metrics``), so any number of metrics can share one aggregation. A ``Check`` then compares
those metrics. Checks never raise: each one is evaluated for every group, and the caller decides
how to handle failures.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.missing import any_missing, count_missing


@dataclass(frozen=True)
class Check:
    """A named comparison, defined as SQL expressions over a row of metrics."""

    name: str
    observed: str
    expected: str
    holds: str

    @property
    def passed(self) -> str:
        """The SQL pass/fail predicate. A null result fails, so missing data cannot pass."""
        return f"(({self.holds}) IS TRUE)"

    @property
    def fields(self) -> str:
        """The select list ``check_name, observed, expected``, with one schema for all checks."""
        metrics = (
            f"double({self.observed}) AS observed, double({self.expected}) AS expected"
        )
        return f"'{self.name}' AS check_name, {metrics}"


def is_zero(metric: str) -> Check:
    """Build a check that a violation count is 0."""
    return Check(metric, metric, "0", f"{metric} = 0")


def not_empty(metric: str) -> Check:
    """Build a check that a row count is at least 1."""
    return Check(metric, metric, "1", f"{metric} >= 1")


def within_tolerance(
    name: str, observed: str, expected: str, tolerance: float = 0
) -> Check:
    """Build a check that two metrics are non-null and differ by at most ``tolerance``.

    The difference uses decimal arithmetic because 100.01 - 100.00 exceeds 0.01 with doubles.
    """
    diff = " - ".join(
        f"try_cast({metric} AS DECIMAL(37, 6))" for metric in (observed, expected)
    )
    condition = (
        f"abs({diff}) <= {tolerance:f}" if tolerance else f"({observed}) = ({expected})"
    )
    return Check(name, observed, expected, condition)


def matches_control_total(
    metric: str, control_total: str, tolerance: float = 0
) -> Check:
    """Build a check that a metric matches a control total. A null total skips it; 0 does not."""
    check = within_tolerance(control_total, metric, control_total, tolerance)
    return replace(check, holds=f"{control_total} IS NULL OR {check.holds}")


def all_passed(checks: Iterable[Check]) -> Column:
    """Return whether a row of metrics passes every check."""
    return F.expr(" AND ".join(check.passed for check in checks))


def check_results(checks: Iterable[Check]) -> Column:
    """Return an array of each check's metrics and result. Use ``F.inline`` to explode it."""
    structs = (f"struct({check.fields}, {check.passed} AS passed)" for check in checks)
    return F.expr(f"array({', '.join(structs)})")


def _alias_metrics(
    metrics: Sequence[Column], required: Sequence[str], prefix: str
) -> list[Column]:
    names = ["rows", "repeated_keys", *(f"missing_{name}" for name in required)]
    pairs = zip(names, metrics, strict=True)
    return [metric.cast("long").alias(f"{prefix}_{name}") for name, metric in pairs]


def key_metrics(
    df: DataFrame, keys: Sequence[str], required: Sequence[str], prefix: str
) -> list[Column]:
    """Return row-level expressions that sum to a table's metrics.

    The metrics are ``<prefix>_rows``; ``<prefix>_repeated_keys``, the rows after the first per
    key, treating nulls as equal; and ``<prefix>_missing_<column>`` for each required column.

    Duplicates are detected with a window over the keys. Input already sorted by key, such as the
    output of ``keep_first``, is streamed with only one key in memory at a time.
    """
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    missing = (any_missing([df.schema[name]]) for name in required)
    return _alias_metrics(
        [F.lit(1), F.count("*").over(window) > 1, *missing], required, prefix
    )


def measure_keys(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    required: Sequence[str],
    prefix: str,
    hot_keys: bool = False,
) -> DataFrame:
    """Compute row count, duplicate key and missing value metrics in one pass.

    Set ``hot_keys`` if the keys may be skewed. Each task then pre-aggregates by key before the
    shuffle, at the cost of holding a hash table of its keys.
    """
    if not hot_keys:
        return df.select(*by, *key_metrics(df, [*by, *keys], required, prefix))
    missing = (count_missing(df.schema[name]) for name in required)
    metrics = _alias_metrics(
        [F.count("*"), F.count("*") - 1, *missing], required, prefix
    )
    return df.groupBy(*by, *keys).agg(*metrics).drop(*keys)
