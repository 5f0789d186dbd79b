"""Parse delivered CSV files, each with its own header, entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions import csv_text
from cellarbook.functions.text_values import parse_as
from cellarbook.sources.deliveries import (
    RAGGED,
    ExportSchemas,
    column_positions,
    declared_cells,
    parse_records,
    with_delivered_cells,
)
from cellarbook.workspace import repartition_for_parallelism

ROWS_PER_CHUNK = 10_000


def file_header() -> Column:
    """Return the header names in ``file_text``, or an empty array for an empty file."""
    return F.coalesce(csv_text.parse_header_names(F.col("file_text")), F.array())


def split_rows(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per record, with ``row_no`` and still-quoted ``cells``.

    Only record boundary detection runs in a single task per file. Records are then repartitioned
    in chunks so large files are parsed in parallel. An empty file yields one row, treated as a
    header with no cells.
    """
    records = F.col("records")
    first_row = F.col("first_row")
    last_row = F.greatest(F.array_size(records) - 1, F.lit(0))
    chunks_df = (
        files_df.withColumn("records", csv_text.records(F.col("file_text")))
        .withColumn(
            "first_row",
            F.explode(F.sequence(F.lit(0), last_row, F.lit(ROWS_PER_CHUNK))),
        )
        .withColumn("records", F.slice(records, first_row + 1, ROWS_PER_CHUNK))
        .drop("file_text")
    )
    return (
        repartition_for_parallelism(chunks_df)
        .select("*", F.posexplode_outer(records).alias("place", "record"))
        .withColumn("row_no", (first_row + F.coalesce("place", F.lit(0))).cast("long"))
        .withColumn("cells", csv_text.split_raw_fields(F.col("record")))
        .drop("records", "first_row", "place", "record")
    )


def _declared_header(layouts: ExportSchemas) -> Column:
    export_kind = F.col("export_kind")
    return F.coalesce(
        *(
            F.when(export_kind == kind, F.lit(schema.names))
            for kind, schema in layouts.items()
        )
    )


def csv_records(
    files: DataFrame,
    layouts: ExportSchemas,
    by_position: bool = False,
    all_cells: bool = False,
) -> DataFrame:
    """Parse the deliveries whose export kind is in ``layouts`` into typed records.

    Columns are matched by exact header name, using the first of any duplicates. With
    ``by_position``, the header is ignored and every record must have exactly the declared columns,
    in order. With ``all_cells``, the text of every field is also kept in ``delivered``.
    """
    selected_df = files.where(F.col("export_kind").isin(*layouts))
    header = _declared_header(layouts) if by_position else file_header()
    with_positions_df = selected_df.withColumn("header", header).withColumns(
        {"positions": column_positions(layouts), "n_fields": F.array_size("header")}
    )
    actual_count = F.array_size("cells")
    expected_count = F.col("n_fields")
    is_ragged = (F.col("row_no") > 0) & (actual_count != expected_count)
    rows_df = split_rows(with_positions_df).withColumns(
        {
            "declared": F.transform(declared_cells(), csv_text.field_text),
            "fault": F.when(is_ragged, RAGGED),
            "detail": F.when(
                is_ragged,
                F.format_string(
                    "%d fields instead of %d", actual_count, expected_count
                ),
            ),
        }
    )
    if all_cells:
        rows_df = with_delivered_cells(
            rows_df, F.transform("cells", csv_text.field_text)
        )
    return parse_records(rows_df, layouts, parse_as)
