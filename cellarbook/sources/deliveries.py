"""Format-independent ingestion logic for exports that arrive as files.

A *delivery* is one file, stored as one row with its snapshot, export kind and content. It is parsed
into *records*: one row for the header (``row_no`` 0) and one per data row, with typed columns and
any validation error in ``fault``. A single fault rejects the entire file.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cellarbook.operators.dedup import keep_first
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.tally import union_by_name
from cellarbook.schemas import (
    DELIVERED_CELLS_TYPE,
    DELIVERY_KEYS,
    EXPORT_KINDS,
    SNAPSHOT_KEYS,
    SNAPSHOT_EXPORT_KEYS,
)
from cellarbook.sources.exports import Exports
from cellarbook.workspace import repartition_for_parallelism

UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
RAGGED = "ragged"
BAD_VALUE = "bad_value"

# Ordered by severity: the first that applies is reported as the file's rejection reason.
FAULT_TYPES = [UNREADABLE, MISSING_COLUMN, RAGGED, BAD_VALUE]

NOT_SENT = "not_sent"

# The declared schema of each export kind to be read.
ExportSchemas = Mapping[str, StructType]

# Parses a cell as the requested type, returning null if it cannot be converted.
ValueParser = Callable[[Column, DataType], Column]


def read_landing_folder(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read deliveries from files laid out as ``shop_id=7/period=2024-06-01/erp.<extension>``.

    As in the delivery tables, content goes in ``file_bytes`` for workbooks (``xlsx``) and in
    ``file_text`` otherwise. The file modification time is used as ``landed_at``.
    """
    glob_pattern = f"{{{','.join(EXPORT_KINDS)}}}.{extension}"
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    file_name = F.substring_index("path", "/", -1)
    text = F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "")
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("shop_id").cast("long"),
        F.col("period").cast("date"),
        F.substring_index(file_name, ".", 1).alias("export_kind"),
        file_name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        (
            F.col("content").alias("file_bytes")
            if extension == "xlsx"
            else text.alias("file_text")
        ),
    )


def _deduplicate_files(
    files_df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Keep one file per key, reusing the shuffle that distributes files for parallel parsing."""
    return keep_first(repartition_for_parallelism(files_df, *keys), keys, order_by)


def deduplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per delivery. Rows that share a ``file_id`` are duplicates."""
    return _deduplicate_files(files_df, DELIVERY_KEYS, ["landed_at"])


def get_earliest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the earliest delivery per snapshot and export kind."""
    return _deduplicate_files(files_df, SNAPSHOT_EXPORT_KEYS, ["landed_at", "file_id"])


def get_latest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the latest delivery per snapshot and export kind, which supersedes earlier ones."""
    return _deduplicate_files(
        files_df, SNAPSHOT_EXPORT_KEYS, [F.desc("landed_at"), F.desc("file_id")]
    )


def find_missing_exports(files_df: DataFrame) -> DataFrame:
    """Return the missing export kinds for each snapshot that has at least one delivery."""
    received_df = files_df.groupBy(*SNAPSHOT_KEYS).agg(
        F.collect_set("export_kind").alias("kinds")
    )
    missing_kind = F.explode(F.array_except(F.lit(EXPORT_KINDS), "kinds"))
    return received_df.select(
        *SNAPSHOT_KEYS,
        missing_kind.alias("export_kind"),
        F.lit(NOT_SENT).alias("fault"),
    )


def column_types(schemas: ExportSchemas) -> dict[str, DataType]:
    """Map column names to types across all schemas. Columns with the same name are merged."""
    return {
        field.name: field.dataType for schema in schemas.values() for field in schema
    }


def column_positions(schemas: ExportSchemas) -> Column:
    """Return each declared column's 1-based position in ``header``, or 0 if it is missing.

    The position is null for columns that are not in the schema of the row's export kind.
    """
    position_exprs = []
    for name in column_types(schemas):
        kinds = ", ".join(
            f"'{kind}'" for kind, schema in schemas.items() if name in schema.names
        )
        position_exprs.append(
            f"if(export_kind IN ({kinds}), int(array_position(header, '{name}')), NULL)"
        )
    return F.expr(f"array({', '.join(position_exprs)})")


def declared_cells() -> Column:
    """Return the ``cells`` at ``positions``, one per declared column, or null for a header row."""
    return F.when(
        F.col("row_no") > 0,
        F.transform("positions", lambda pos: F.get("cells", pos - 1)),
    )


def with_delivered_cells(df: DataFrame, cell_texts: Column) -> DataFrame:
    """Add ``delivered``, which pairs each of ``cell_texts`` with its name in ``header``."""
    pairs = F.arrays_zip(F.col("header").alias("column"), cell_texts.alias("text"))
    return df.withColumn("delivered", pairs.cast(DELIVERED_CELLS_TYPE))


def _with_typed_columns(
    df: DataFrame, types: dict[str, DataType], parse_value: ValueParser
) -> DataFrame:
    """Add the declared columns, using a single ``transform`` per data type.

    One conversion per column would make Spark generate a method too large for the JVM to compile.
    """

    def parse_columns(names: list[str], data_type: DataType) -> Column:
        cells = F.array(
            *(F.expr(f"declared[{list(types).index(name)}]") for name in names)
        )
        return F.transform(
            cells, lambda cell: F.when(cell.isNotNull(), parse_value(cell, data_type))
        )

    typed_arrays, select_exprs = {}, []
    for data_type in dict.fromkeys(types.values()):
        names = [name for name in types if types[name] == data_type]
        array_name = f"{data_type.typeName()}_values"
        typed_arrays[array_name] = parse_columns(names, data_type)
        select_exprs += [
            f"{array_name}[{index}] AS {name}" for index, name in enumerate(names)
        ]
    return df.withColumns(typed_arrays).selectExpr("*", *select_exprs)


def parse_records(
    df: DataFrame, schemas: ExportSchemas, parse_value: ValueParser
) -> DataFrame:
    """Parse ``declared`` cells (null if empty) into typed records with ``fault`` and ``detail``.

    ``df`` must already have the format-specific ``fault`` and ``detail``, which take precedence.
    """
    types = column_types(schemas)

    def build_first_match_sql(template: str) -> str:
        conditions = {
            name: template.format(at=index, name=name)
            for index, name in enumerate(types)
        }
        return (
            "CASE "
            + "".join(f"WHEN {conditions[name]} THEN '{name}' " for name in types)
            + "END"
        )

    missing_column = build_first_match_sql("row_no = 0 AND positions[{at}] = 0")
    invalid_column = build_first_match_sql(
        "{name} IS NULL AND declared[{at}] IS NOT NULL"
    )
    column_fault = f"nvl2(absent, '{MISSING_COLUMN}', nvl2(unfit, '{BAD_VALUE}', NULL))"
    return (
        _with_typed_columns(df, types, parse_value)
        .selectExpr("*", f"{missing_column} AS absent", f"{invalid_column} AS unfit")
        .selectExpr(
            *DELIVERY_KEYS,
            "row_no",
            *types,
            f"coalesce(fault, {column_fault}) AS fault",
            "coalesce(detail, absent, unfit) AS detail",
            *{"delivered"}.intersection(df.columns),
        )
    )


def rejected_files(records_df: DataFrame) -> DataFrame:
    """Return one row per rejected file: the first occurrence of its most severe fault."""
    severity_rank = F.array_position(F.lit(FAULT_TYPES), F.col("fault"))
    invalid_df = records_df.select(*DELIVERY_KEYS, "fault", "row_no", "detail").where(
        "fault IS NOT NULL"
    )
    return keep_first(invalid_df, DELIVERY_KEYS, [severity_rank, "row_no"])


def filter_data_rows(
    records_df: DataFrame, excluded_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the non-header records that do not match ``excluded_df`` on ``keys``."""
    data_df = records_df.where(F.col("row_no") > 0).drop("fault", "detail")
    return lookup_join(data_df, excluded_df.select(*keys), keys, "left_anti")


def delivery_problems(records_df: DataFrame) -> DataFrame:
    """Return the rejected and missing files that block a snapshot's reconciliation."""
    return union_by_name(
        [
            rejected_files(records_df),
            find_missing_exports(records_df.where(F.col("row_no") == 0)),
        ]
    )


def get_valid_exports(
    records_df: DataFrame, problems_df: DataFrame, *extra_columns: str
) -> Exports:
    """Return raw exports for snapshots not in ``problems_df``. Assumes one delivery per export."""
    valid_df = filter_data_rows(records_df, problems_df, SNAPSHOT_KEYS)
    return Exports.from_stacked(
        valid_df.withColumnRenamed("row_no", "src_row"), *extra_columns
    )
