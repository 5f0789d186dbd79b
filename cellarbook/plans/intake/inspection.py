"""Schema validation and type inference for each delivered CSV file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.csv_text import field_text
from cellarbook.plans.intake.typed_rows import load_csv_files
from cellarbook.schemas import DELIVERY_KEYS, PROJECTED_COLUMNS
from cellarbook.sources.csv_deliveries import csv_records, file_header, split_rows
from cellarbook.sources.deliveries import BAD_VALUE, MISSING_COLUMN, RAGGED

# Leading zeros indicate an identifier such as a SKU, and a numeric cast would drop them.
_INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"

# The regex for each inferred type. Every integer also matches the double pattern.
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, record count and first record with the reported error."""

    def first_row_with(error_type: str) -> Column:
        return F.min(F.when(F.col("fault") == error_type, F.col("row_no")))

    bad_header_row, ragged_row, bad_value_row = map(
        first_row_with, (MISSING_COLUMN, RAGGED, BAD_VALUE)
    )
    n_records = F.max("row_no")
    status = (
        F.when(bad_header_row.isNotNull(), MISSING_COLUMN)
        .when(ragged_row.isNotNull(), RAGGED)
        .when(bad_value_row.isNotNull(), BAD_VALUE)
        .when(n_records == 0, "no_records")
        .otherwise("ok")
    )
    return (
        csv_records(files, PROJECTED_COLUMNS)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            status.alias("status"),
            n_records.alias("n_records"),
            F.when(
                bad_header_row.isNull(), F.coalesce(ragged_row, bad_value_row)
            ).alias("first_bad_record"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, ignoring ragged records.

    Spark's built-in inference produces one schema for all files, which hides the schema drift
    that this function is meant to detect.
    """
    rows = split_rows(files.withColumn("header", file_header()))
    well_formed_cells = F.when(
        F.array_size("cells") == F.array_size("header"), F.col("cells")
    )
    value = F.col("value")
    value_type = F.coalesce(
        *(
            F.when(value.rlike(rf"\A{pattern}\z"), name)
            for name, pattern in _TYPE_PATTERNS.items()
        )
    )
    cells = (
        rows.select("*", F.posexplode(well_formed_cells).alias("place", "cell"))
        .withColumn("value", F.when(F.col("row_no") > 0, field_text(F.col("cell"))))
        .withColumn("shape", value_type)
    )
    n_values = F.count(value)

    def all_values_match(*type_names: str) -> Column:
        return (n_values > 0) & (
            F.count_if(F.col("shape").isin(*type_names)) == n_values
        )

    inferred_type = (
        F.when(all_values_match("bigint"), "bigint")
        .when(all_values_match("bigint", "double"), "double")
        .when(all_values_match("timestamp"), "timestamp")
        .otherwise("string")
    )
    return cells.groupBy(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "export_kind",
        F.get("header", "place").alias("column_name"),
    ).agg(n_values.alias("n_values"), inferred_type.alias("inferred_type"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file and report its status and where that error first occurs.

    The ``status`` is ``missing_column``, ``ragged``, ``bad_value``, ``no_records`` or ``ok``.
    """
    return validate_files(load_csv_files(spark, data_dir))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to detect schema drift that would break a join.

    The type is ``bigint``, ``double``, ``timestamp`` or ``string``. A single ``007`` forces ``string``.
    """
    return infer_column_types(load_csv_files(spark, data_dir))
