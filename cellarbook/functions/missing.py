"""Missing values. Spreadsheet tools write NaN for an empty number, so NaN counts as missing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def _can_be_nan(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def _is_missing_sql(field: StructField) -> str:
    is_null = f"`{field.name}` IS NULL"
    return f"({is_null} OR isnan(`{field.name}`))" if _can_be_nan(field) else is_null


def count_missing(field: StructField) -> Column:
    """Count the rows where the column is null or NaN. Empty strings do not count as missing."""
    return F.expr(f"count(CASE WHEN {_is_missing_sql(field)} THEN 1 END)")


def any_missing(fields: Iterable[StructField]) -> Column:
    """Return whether any of the columns is null or NaN."""
    return F.expr(" OR ".join(map(_is_missing_sql, fields)))


def all_missing(fields: Iterable[StructField]) -> Column:
    """Return whether all of the columns are null or NaN."""
    return F.expr(" AND ".join(map(_is_missing_sql, fields)))


def missing_to_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    return F.nanvl(field.name, F.lit(None)) if _can_be_nan(field) else F.col(field.name)
