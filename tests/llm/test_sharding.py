"""Tests for sharding: size, token and row balance, group co-location, contiguous slots and output files."""

import pandas as pd
import pyarrow.parquet as pq

from cellarbook.llm import jobs
from cellarbook.llm.sharding import assign_shards, measure_documents, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def shard_imbalance(assignments: pd.DataFrame) -> pd.Series:
    """Return (max - min) / mean of shard load per dimension, asserting that slots are contiguous."""
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    return (loads.max() - loads.min()) / loads.mean()


def test_assigns_groups_by_remaining_capacity_per_dimension(spark):
    rows = [(1, "a", 90, 10), (2, "b", 80, 20), (3, "c", 20, 60), (4, "d", 10, 70)]
    docs = spark.createDataFrame(
        rows, "doc_id long, group_key string, size long, tokens long"
    )
    assignments = assign_shards(docs, shards=2).select("group_key", "shard")
    assert_rows(assignments, [("a", 0), ("d", 1), ("b", 1), ("c", 0)])


def test_balances_independent_dimensions_despite_hot_key(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 40 = 1 THEN -2 ELSE id END AS group_key",
        "1 + pmod(hash(id), 1000) AS size",
        "pmod(hash(id, 1), 300) AS tokens",
    )
    baseline, repartitioned = (
        assign_shards(docs.repartition(n), 8, groups_per_lane=2000) for n in (2, 5)
    )
    assignments = baseline.toPandas()
    assert (shard_imbalance(assignments) < 0.02).all()
    shards_per_group = assignments.groupby("group_key").shard.nunique()
    assert list(shards_per_group[shards_per_group > 1].index) == [-1]
    assert_rows(repartitioned, assignments.itertuples(index=False))


def test_medium_groups_among_many_small_groups_do_not_skew_shards(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "id AS group_key", "if(id < 600, 1e6, 1) AS size", "0 AS tokens"
    )
    duplicates = spark.range(200_000).selectExpr("id", "-1 - id % 2", "0", "0")
    assignments = assign_shards(docs.union(duplicates), shards=2, groups_per_lane=12)
    sizes = [row[1] for row in assignments.groupBy("shard").sum("size").collect()]
    assert max(sizes) < 1.1 * min(sizes)


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    assignments = assign_shards(
        measure_documents(make_edge_case_documents(spark)), shards=3
    )
    rows = assignments.collect()
    assert_columns_preserved(rows, "size")
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len({row.shard for row in rows if row.doc_id in (8, 9)}) == 1
    write_shards(assignments, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in rows)))


def test_empty_input(spark):
    assert assign_shards(measure_documents(documents(spark, []))).count() == 0


def test_sample_corpus_is_balanced_with_duplicates_colocated(spark, sample_dir):
    assignments = jobs.balanced_shards(spark, sample_dir).toPandas()
    assert assignments.doc_id.is_unique and set(assignments.shard) == set(range(16))
    assert (shard_imbalance(assignments) < [0.02, 0.06, 0.06]).all()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
