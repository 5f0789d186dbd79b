"""Parse CSV text (RFC 4180, LF or CRLF) stored in a string column.

``from_csv`` parses a single record with a known schema. A delivered file has many records and its
own header, so it is split with regular expressions, which also keeps the work in the JVM. All
repetition quantifiers are possessive, so fields of any length match without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_text(raw_field: Column) -> Column:
    """Unquote a field, returning null if it is empty. Whitespace is not trimmed."""
    unquoted = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    return (
        F.when(raw_field.isin("", '""'), F.lit(None))
        .when(raw_field.like('"%"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(raw_field)
    )


def parse_header_names(text: Column) -> Column:
    """Parse the column names from the first record of a file."""
    fields = split_raw_fields(F.regexp_substr(text, F.lit(_RECORD)))
    return F.transform(fields, lambda field: F.coalesce(field_text(field), F.lit("")))
