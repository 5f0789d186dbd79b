"""Read and write whole tables as Parquet or CSV."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarbook.functions.text_values import parse_as
from cellarbook.schemas import INPUT_SCHEMAS, TEXT, build_schema
from cellarbook.sources import filesystem

log = logging.getLogger(__name__)

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so cap the rows per file.
_CSV_ROWS_PER_FILE = 1_000_000

# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is set to something else, so use a sentinel made of Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema. Raises if it is missing."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*nulls).limit(0)


def month_folder(path: str, month: date) -> str:
    """Return the path of a table's partition for ``month``."""
    return f"{path}/period={month.isoformat()}"


def in_months(months: Sequence[date]) -> Column:
    """Return a predicate matching rows whose ``period`` is in ``months``."""
    return F.col("period").isin(list(months))


def collect_months(rows: DataFrame) -> list[date]:
    """Collect the distinct periods in ``rows``, oldest first."""
    return sorted(row.period for row in rows.select("period").distinct().collect())


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _overwrite_months(
    rows: DataFrame, path: str, months: Sequence[date], kind: str, **options: object
) -> None:
    """Overwrite only the partitions for ``months``, emptying any that receive no rows."""
    spark = rows.sparkSession

    def list_part_files(month: date) -> list[str]:
        return filesystem.list_names(spark, month_folder(path, month), "part-")

    filesystem.make_folder(spark, path)
    folders = {
        f"{path}/{name}" for name in filesystem.list_names(spark, path, "period=")
    }
    old_files = {
        month: list_part_files(month)
        for month in months
        if month_folder(path, month) in folders
    }
    writer = rows.where(in_months(months)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, kind, "overwrite", "period", **options)
    # Every write generates new file names, so a partition with unchanged files received no rows.
    for month, files in old_files.items():
        if files and files == list_part_files(month):
            empty_df = empty_dataframe(spark, rows.drop("period").schema)
            _overwrite_writer(empty_df).save(month_folder(path, month), kind, **options)


def read_months(
    spark: SparkSession, path: str, schema: StructType, months: Sequence[date]
) -> DataFrame:
    """Read the given months from a table written by ``write_months``."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .where(in_months(months))
        .select(*schema.names)
    )


def write_months(rows: DataFrame, path: str, months: Sequence[date]) -> None:
    """Write ``rows`` as Parquet partitioned by month, overwriting only ``months``."""
    _overwrite_months(rows, path, months, "parquet")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    _overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_findings(rows: DataFrame, path: str, description: str) -> DataFrame:
    """Write a table of issues with ``write_table`` and log a warning if it has any rows."""
    findings_df = write_table(rows, path)
    if not findings_df.isEmpty():
        log.warning("There are %s; see %s", description, path)
    return findings_df


def write_monthly_csv(
    rows: DataFrame, path: str, months: Sequence[date] | None = None
) -> None:
    """Write ``rows`` as CSV partitioned by month, preserving row order and string values.

    If ``months`` is None, overwrite the whole table. Otherwise overwrite only those partitions,
    emptying any that receive no rows and leaving other months' files untouched.
    """
    options = {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": _CSV_ROWS_PER_FILE}
    if months is None:
        _overwrite_writer(rows).save(path, "csv", partitionBy="period", **options)
    else:
        _overwrite_months(rows, path, months, "csv", **options)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_DIALECT, multiLine=True, mode="FAILFAST")


def read_monthly_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_monthly_csv``. ``schema`` must include ``period``."""
    reader = _csv_reader(spark).options(lineSep="\n", nullValue=_NULL_SENTINEL)
    return (
        reader.schema(schema).csv(path, pathGlobFilter="part-*").select(*schema.names)
    )


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. An invalid value fails the query."""
    columns = []
    for field in schema:
        text = F.col(field.name)
        cast_error = F.raise_error(
            F.concat(F.lit(f"Column {field.name} cannot hold "), text)
        )
        value = F.when(
            text.isNotNull(), F.coalesce(parse_as(text, field.dataType), cast_error)
        )
        columns.append(value.alias(field.name))
    return rows.select(*columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read external CSV files that have a header and share the same layout.

    With ``schema``, columns are matched by position and ``12.0`` is a valid integer. Without it,
    Spark infers the types, which takes an extra pass and turns a code like ``007`` into a number.
    """
    if schema is None:
        return _csv_reader(spark).csv(path, inferSchema=True)
    string_schema = build_schema(**dict.fromkeys(schema.names, TEXT))
    return cast_to_schema(_csv_reader(spark).schema(string_schema).csv(path), schema)
