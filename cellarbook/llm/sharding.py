"""Assign shards using vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Each group of rows has a load vector of bytes, tokens and rows, normalized by their totals. Groups
are assigned, largest first, to the shard whose remaining capacity has the highest dot product with
that vector, which favours shards with spare capacity in the group's dominant dimension.

The few heavy groups are assigned in one pass. The rest are hashed into buckets (*lanes*) of bounded
size, and a task packs each lane into its share of the remaining capacity. A lane holds groups of
the same order of magnitude, so no group is too large for the others to balance out.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import pack_input_row, unpack_input_row
from cellarbook.llm.text import word_count
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.running import running_sums_by_chunk
from cellarbook.workspace import materialize, get_shuffle_partitions

_LOAD_COLUMNS = ["size", "tokens", "rows"]
_PLACEMENT_SCHEMA = "group_key string, part long, shard int"

# Ratio between orders of magnitude. Groups within this factor of a shard's capacity are heavy.
_MAGNITUDE = 256.0


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the ``group_key``, ``size`` and ``tokens`` columns required by ``assign_shards``.

    Identical texts share a group key, and null text is treated as empty. ``size`` is the UTF-8 byte
    length of ``text`` plus one for a separator, and ``tokens`` is its word count.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    return docs.withColumns(
        {"group_key": F.md5(text), "size": size, "tokens": word_count(text)}
    )


def _to_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]).astype(
        float
    )


def _place_groups(
    groups: pa.Table, free_capacity: np.ndarray, scale: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Assign groups by dot product. Return the assignments and each shard's remaining capacity."""
    groups = groups.sort_by([("group_key", "ascending"), ("part", "ascending")])
    loads = _to_load_matrix(groups) * scale
    free_capacity = free_capacity * scale
    shard_ids = np.zeros(len(groups), np.int32)
    for i in np.argsort(-np.linalg.norm(loads, axis=1), kind="stable"):
        shard_ids[i] = (free_capacity @ loads[i]).argmax()
        free_capacity[shard_ids[i]] -= loads[i]
    return (
        groups.select(["group_key", "part"]).append_column("shard", [shard_ids]),
        free_capacity / scale,
    )


def _plan_placement(
    groups: DataFrame,
    capacity: np.ndarray,
    shards: int,
    scale: np.ndarray,
    groups_per_lane: int,
) -> DataFrame:
    max_load_ratio = F.greatest(
        *(F.col(name) / limit for name, limit in zip(_LOAD_COLUMNS, capacity))
    )
    groups = groups.withColumn("order", F.floor(-F.log(_MAGNITUDE, max_load_ratio)))
    is_heavy = F.col("order") <= 0
    heavy_placement, free_capacity = _place_groups(
        groups.where(is_heavy).toArrow(), np.tile(capacity, (shards, 1)), scale
    )

    def place_lane(lane_groups: pa.Table) -> pa.Table:
        capacity_share = _to_load_matrix(lane_groups).sum(axis=0) / np.maximum(
            free_capacity.sum(axis=0), 1
        )
        return _place_groups(lane_groups, free_capacity * capacity_share, scale)[0]

    num_lanes = F.lit(1)
    for order, count in groups.groupBy("order").count().collect():
        num_lanes = F.when(
            F.col("order") == order, math.ceil(count / groups_per_lane)
        ).otherwise(num_lanes)
    lane_id = F.pmod(F.xxhash64("group_key", "part"), num_lanes)
    light_groups = (
        groups.where(~is_heavy).withColumn("lane", lane_id).groupBy("order", "lane")
    )
    heavy_placement_df = groups.sparkSession.createDataFrame(
        heavy_placement, _PLACEMENT_SCHEMA
    )
    return light_groups.applyInArrow(place_lane, _PLACEMENT_SCHEMA).unionByName(
        heavy_placement_df
    )


def assign_shards(
    df: DataFrame,
    shards: int = 16,
    emphasis: tuple[float, float, float] = (1.0, 1.0, 1.0),
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id``, ``group_key``, ``size`` and ``tokens``.

    ``slot`` is a row's contiguous, zero-based position in its shard, in shuffled order.
    ``emphasis`` weights bytes, tokens and rows when they cannot all be balanced. A group stays in
    one shard unless it exceeds a shard's byte capacity, in which case it is split by ``doc_id``
    into parts of about an eighth of a shard. Null keys form one group, null loads count as 0, and
    ties go to the lowest shard id.
    """
    rows = pack_input_row(
        df,
        F.coalesce(F.col("group_key").cast("string"), F.lit("")).alias("group_key"),
        *(
            F.coalesce(name, F.lit(0)).cast("long").alias(name)
            for name in ("size", "tokens")
        ),
        F.lit(1).alias("rows"),
        F.xxhash64("doc_id").alias("draw"),
    )
    # Materialize the row id so duplicate rows keep the same order when a task is retried.
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    load_aggs = [F.sum(name).alias(name) for name in _LOAD_COLUMNS]
    totals = np.array([total or 1 for total in rows.agg(*load_aggs).first()], float)
    capacity = totals / shards

    # There are always fewer oversized groups than shards, so they are safe to broadcast.
    oversized = (
        rows.groupBy("group_key").agg(*load_aggs).where(F.col("size") > capacity[0])
    )
    part_counts = oversized.select(
        "group_key", F.ceil(8 * F.col("size") / capacity[0]).alias("parts")
    )
    rows = rows.join(F.broadcast(materialize(part_counts)), "group_key", "left")
    rows = rows.withColumn("part", F.pmod("draw", F.coalesce("parts", F.lit(1))))
    groups = materialize(rows.groupBy("group_key", "part").agg(*load_aggs))
    placement = _plan_placement(
        groups, capacity, shards, np.array(emphasis) / totals, groups_per_lane
    )

    salt = F.pmod("draw", F.lit(get_shuffle_partitions(df.sparkSession)))
    assigned = materialize(
        lookup_join(rows, placement, ["group_key", "part"]).withColumn("salt", salt)
    )
    ranked = running_sums_by_chunk(
        assigned, ["shard"], ["salt"], ["draw", "row"], nth=F.lit(1)
    )
    return unpack_input_row(
        ranked.withColumn("slot", F.col("nth") - 1), "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
