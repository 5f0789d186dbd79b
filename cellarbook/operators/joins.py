"""Joins that handle skewed keys.

None of them forces a broadcast. Every input grows with the data, so the join strategy is left to
Spark, which broadcasts only below its size threshold and shuffles otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.workspace import get_shuffle_partitions

# Maximum number of salts per group. Salts are assigned to blocks of 2**10 consecutive IDs.
_NUM_SALTS = 1024
_BLOCK_BITS = 10


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for similarly sized inputs, where a broadcast would not help.

    Spark estimates size from compressed files and can mistake a million rows for a small table.
    """
    return df.hint("merge")


def _cast_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast join keys to the wider of the two types, since int and bigint hash differently."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return [F.col(key) for key in keys]
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [F.col(field.name).cast(field.dataType) for field in common_schema]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A table just grouped or deduplicated on ``keys`` would keep its partitioning and pin
    a hot key to one task. Adding a hash of the keys to the join condition prevents that, and gives
    the sort a selective leading column.
    """
    key_hash = F.hash(*_cast_to_common_types(df, lookup, keys)).alias("_key_hash")
    joined = df.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def bridge_join(
    left: DataFrame,
    bridge: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join two tables with different keys through a bridge table that contains both.

    ``left`` and ``bridge`` must be unique on ``left_key``, and ``right`` on ``right_key``. Many
    left rows may map to one right row. Rows with null keys or no match are dropped.
    """
    mapped = left.join(never_broadcast(bridge), [*by, left_key])
    return lookup_join(mapped, never_broadcast(right), [*by, right_key])


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Column | str,
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    This replaces a window aggregate. Rows are salted by blocks of the integer ID ``spread_by``,
    and each group's aggregates are replicated once per salt in that group: about once for a small
    group, and up to a fixed limit for a very large one. Null keys form their own group.

    ``refine`` can add or modify columns of the aggregated DataFrame before it is joined back.
    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    salt = F.pmod(F.hash(F.shiftright(spread_by, _BLOCK_BITS)), F.lit(_NUM_SALTS))
    salted = df.withColumn("_salt", salt)
    groups = refine(
        salted.groupBy(*by).agg(*aggregates, F.collect_set("_salt").alias("_salt"))
    )
    key_aliases = {key: f"_group_{key}" for key in ["_salt", *by]}
    replicated = groups.withColumn("_salt", F.explode("_salt")).withColumnsRenamed(
        key_aliases
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    # Every row has a match. The left join only stops Spark from broadcasting the input rows.
    return salted.join(replicated, join_condition, "left").drop(
        "_salt", *key_aliases.values()
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a many-to-many join, distributing each key's output rows across all tasks.

    AQE detects skew from a join's input and cannot anticipate a large output. ``left`` is
    therefore salted on the column ``salt_by``, and each ``right`` row is replicated once per salt
    that its key has in ``left``. ``left`` is scanned twice.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, "_salt"]
    salted = left.withColumn(
        "_salt", F.pmod(F.hash(salt_by), F.lit(4 * num_partitions))
    )
    replicated = lookup_join(right, salted.select(*salted_keys).distinct(), keys)
    sides = [
        side.repartition(num_partitions, *salted_keys) for side in (salted, replicated)
    ]
    return sides[0].join(never_broadcast(sides[1]), salted_keys).drop("_salt")
