"""DataFrame helpers for column passthrough, deduplication and stratified sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.dedup import keep_first, top_n_per_key

INPUT_ROW_COLUMN = "carried"


def pack_input_row(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and pack the whole input row into a struct to avoid name collisions."""
    return df.select(F.struct("*").alias(INPUT_ROW_COLUMN), *cols)


def unpack_input_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``pack_input_row`` and append ``result_cols``, dropping input columns of those names."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema[INPUT_ROW_COLUMN].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col(INPUT_ROW_COLUMN)[name].alias(name) for name in passthrough_cols),
        *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column, evaluating it once."""
    packed_df = pack_input_row(df, struct.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_input_row(
        packed_df.select(INPUT_ROW_COLUMN, "result.*"), *field_names
    )


def deduplicate_by_doc_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by ``order_by``. Drop rows with a null id."""
    non_null_df = df.where(F.col("doc_id").isNotNull())
    packed_df = pack_input_row(
        non_null_df, "doc_id", F.struct(*order_by).alias("order")
    )
    return unpack_input_row(keep_first(packed_df, ["doc_id"], ["order"]))


def sample_per_class(
    df: DataFrame, key_col: str, label_col: str, limit: int
) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct (key, label) pairs per label.

    Each class is downsampled to about twice the limit before the shuffle, so the tasks that make
    the final selection process a bounded number of rows regardless of class size.
    """
    df = df.select(key_col, label_col).dropna()
    class_sizes = df.groupBy(label_col).agg(F.approx_count_distinct(key_col)).collect()
    if not class_sizes:
        return df.limit(0)
    labels, counts = zip(*class_sizes)
    fractions = F.map_from_arrays(
        F.lit(list(labels)), F.lit([2 * limit / count for count in counts])
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2.0**53
    downsampled_df = df.where(uniform_hash < fractions[F.col(label_col)]).distinct()
    return top_n_per_key(
        downsampled_df, [label_col], [uniform_hash, key_col], limit, "_rank"
    ).drop("_rank")
