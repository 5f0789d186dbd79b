"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cellarbook.schemas import INPUT_SCHEMAS

# Unrounded statistics depend on summation order, and rounded scores may differ by one in the last
# decimal place. All other columns, including monetary amounts, must match exactly.
_COLUMN_TOLERANCES = {
    **dict.fromkeys(["z_score", "overall_z", "smoothed_z"], 1.1e-6),
    **dict.fromkeys(
        ["mean_price", "std_price", "premium_above", "slope", "intercept"], 1e-9
    ),
    **dict.fromkeys(
        ["stock_value", "unsold_value", "running_share", "change_ratio"], 1e-9
    ),
    "usual_price": 1e-9,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact_columns = [
        name for name in table.column_names if name not in _COLUMN_TOLERANCES
    ]

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in exact_columns]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(name: str, actual, expected) -> bool:
    if name in _COLUMN_TOLERANCES and None not in (actual, expected):
        return math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=_COLUMN_TOLERANCES[name]
        )
    both_nan = all(
        isinstance(value, float) and math.isnan(value) for value in (actual, expected)
    )
    return both_nan or actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = left == right or all(
            _values_match(name, left[name], right[name]) for name in left
        )
        assert rows_match, f"{left} != {right}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches ``sql`` run in DuckDB over the same tables."""
    assert_tables_equal(result.toArrow(), run_sql(sql, data_dir))


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a Spark result contains exactly the expected rows, in any order."""
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected))
