"""Cell-by-cell conversion of delivered workbooks to raw CSV files."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.tally import union_by_name
from cellarbook.schemas import (
    DELIVERY_KEYS,
    DELIVERY_COLUMNS,
    TEXT,
    build_schema,
    select_fields,
)
from cellarbook.sources import xlsx
from cellarbook.sources.csv_deliveries import split_rows
from cellarbook.sources.deliveries import (
    UNREADABLE,
    deduplicate_deliveries,
    find_missing_exports,
)
from cellarbook.sources.tables import read_input, write_findings, write_monthly_csv
from cellarbook.sources.task_files import file_content, task_folder
from cellarbook.workspace import materialize, resolve_output_folder

_NEEDS_QUOTES = re.compile(r'[",\r\n]')


def _csv_name() -> Column:
    parts = [F.col("period").cast("string"), "shop_id", "export_kind", "file_id"]
    return F.format_string("period=%s/shop-%d-%s-%d.csv", *parts).alias("csv_name")


def _csv_field(cell: xlsx.Cell | None) -> str:
    text = cell[0] if cell else ""
    return '"' + text.replace('"', '""') + '"' if _NEEDS_QUOTES.search(text) else text


def _first_sheet_as_csv(content: bytes) -> bytes:
    """Serialize the first sheet's raw values as CSV. Dates stay serial numbers and booleans 1 or 0."""
    workbook = xlsx.Workbook(content)
    records = []
    for cells in workbook.rows(workbook.sheets[0]):
        fields = [
            _csv_field(cells.get(index)) for index in range(max(cells, default=0) + 1)
        ]
        records.append((",".join(fields), len(fields)))
    if not any(record for record, _ in records):
        return b""
    n_columns = max(n_fields for _, n_fields in records)
    # Quote a single empty field, because CSV readers skip empty lines.
    lines = (
        (record + "," * (n_columns - n_fields)) or '""' for record, n_fields in records
    )
    return "".join(f"{line}\n" for line in lines).encode()


def convert_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with one CSV file per readable workbook and an index of the deliveries.

    Returns each delivery with its ``csv_name``, and the error in ``damage`` if conversion failed.
    """
    deliveries = deduplicate_deliveries(files).select(
        *DELIVERY_KEYS, _csv_name(), "file_bytes"
    )
    write_monthly_csv(deliveries.drop("file_bytes"), folder)
    target = task_folder(files.sparkSession, folder)

    def convert_workbook(name: str, content: bytes) -> str | None:
        try:
            csv_bytes = _first_sheet_as_csv(content)
        except xlsx.DAMAGE as error:
            return repr(error)
        target.put(name, csv_bytes)
        return None

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            workbooks = zip(batch["csv_name"], batch["file_bytes"])
            errors = [
                convert_workbook(name.as_py(), content.as_py())
                for name, content in workbooks
            ]
            metadata = batch.drop_columns("file_bytes")
            yield metadata.append_column("damage", pa.array(errors, pa.string()))

    output_schema = build_schema(
        select_fields(DELIVERY_COLUMNS, *DELIVERY_KEYS), csv_name=TEXT, damage=TEXT
    )
    return materialize(deliveries.mapInArrow(convert_batches, output_schema))


def profile_converted_files(converted: DataFrame, folder: str) -> DataFrame:
    """Read each written CSV file back and count its columns, rows and non-empty cells."""
    is_converted = F.col("damage").isNull()
    source = task_folder(converted.sparkSession, folder)
    text = file_content(source, F.when(is_converted, F.col("csv_name"))).cast("string")
    files = converted.select(
        *DELIVERY_KEYS, is_converted.alias("converted"), text.alias("file_text")
    )
    n_non_empty = F.array_size(F.array_remove(F.array_remove("cells", ""), '""'))
    counts = {
        "n_columns": F.max(F.array_size("cells")).cast("long"),
        "n_rows": F.max("row_no"),
        "n_values": F.sum(F.when(F.col("row_no") > 0, n_non_empty)),
    }
    aggregates = [
        F.when(F.col("converted"), F.coalesce(count, F.lit(0))).alias(name)
        for name, count in counts.items()
    ]
    return split_rows(files).groupBy(*DELIVERY_KEYS, "converted").agg(*aggregates)


def convert_workbooks_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every delivered workbook to CSV and return its column, row and value counts.

    Unreadable workbooks and missing exports are listed in ``delivery_problems``.
    """
    folder = resolve_output_folder(spark, output_dir)
    files = read_input(spark, data_dir, "workbook_files")
    converted = convert_workbooks(files, f"{folder}/raw_csv")
    unreadable = converted.dropna(subset="damage").select(
        *DELIVERY_KEYS,
        F.lit(UNREADABLE).alias("fault"),
        F.col("damage").alias("detail"),
    )
    problems = union_by_name([unreadable, find_missing_exports(converted)])
    write_findings(
        problems, f"{folder}/delivery_problems", "unreadable or missing workbooks"
    )
    return profile_converted_files(converted, f"{folder}/raw_csv")
