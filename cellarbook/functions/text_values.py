"""Strict parsers for string columns. Each returns null for invalid input.

Spark's own casts are too lenient for validation (they accept `` 12``, ``1d`` and ``NaN``) and
too strict in one case: tools write the integer 12 as ``12.0`` in a column that has blanks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A{_MANTISSA}(?:[eE][+-]?[0-9]+)?\z"
_PLAIN_WHOLE = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_ZERO = r"\A[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?[0-9]+)?\z"

# A 64-bit integer has at most 19 significant digits, which a decimal(38, 19) holds exactly.
_TOO_MANY_DIGITS = r"[+\-0.]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"
_SCIENTIFIC = rf"\A(?!{_TOO_MANY_DIGITS}){_MANTISSA}[eE][+-]?0*[0-9]{{1,3}}\z"

# Excel serial dates count days from this epoch; the range spans the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30 00:00:00"
_EXCEL_SERIAL_RANGE = (-693_593, 2_958_465.99999)
_SECONDS_PER_DAY = 86_400


def parse_double(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_long(text: Column) -> Column:
    """Parse an integral value that fits in 64 bits, such as ``12``, ``12.0`` or ``1.2e1``."""
    decimal_value = text.try_cast("decimal(38, 19)")
    is_scientific_int = (
        text.rlike(_SCIENTIFIC) & (decimal_value != 0) & (decimal_value % 1 == 0)
    )
    return (
        F.when(
            text.rlike(_PLAIN_WHOLE), F.substring_index(text, ".", 1).try_cast("long")
        )
        .when(text.rlike(_ZERO), 0)
        .when(is_scientific_int, decimal_value.try_cast("long"))
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    if isinstance(data_type, LongType):
        return parse_long(text)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    return text.try_cast(data_type)


def normalize_integer_text(text: Column) -> Column:
    """Format integral values as integers (``50123.0`` to ``50123``); leave other text unchanged."""
    digits = F.when(
        parse_double(text) % 1 == 0, text.try_cast("decimal(38, 0)").cast("string")
    )
    return F.coalesce(digits, text)


def from_day_number(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp without time zone, rounded to the second."""
    seconds = F.when(
        days.between(*_EXCEL_SERIAL_RANGE), F.round(days * _SECONDS_PER_DAY)
    )
    return F.lit(_EXCEL_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
