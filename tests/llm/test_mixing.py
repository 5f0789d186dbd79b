"""Tests for source mixing against hand-computed targets and a reference fair queue."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellarbook.llm import jobs
from cellarbook.llm.mixing import document_sizes, plan_mix, allocate_source_budgets
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 5.0, 10),
        ("b", 2.0, 100),
        ("c", 1.0, 445),
        ("d", 1.0, 445),
        ("e", 0.0, 50),
    ]
    sources = spark.createDataFrame(
        rows, "source string, weight double, source_size long"
    )
    targets = allocate_source_budgets(sources, 1000, 3).select("source", "target")
    assert_rows(targets, zip("abcde", [30, 300, 335, 335, 0]))
    capped_targets = allocate_source_budgets(sources, 10**6, 3).select(
        "source", "target"
    )
    assert_rows(capped_targets, zip("abcde", [30, 300, 1335, 1335, 0]))


def test_schedule_matches_reference_fair_queue(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["big"] * 6 + ["small", None, None, "unlisted"]
    rows = [(n, generate_text(n, 1 + n % 9), "en", sources[n % 10]) for n in range(300)]
    weights = [("big", 1), ("small", 5), (None, 1), (None, 1), ("absent", 9)]
    weights = spark.createDataFrame(weights, "source string, weight long")
    mix = plan_mix(document_sizes(documents(spark, rows)), weights, seed=4)

    targets = dict(mix.targets.select("source", "target").collect())
    candidates = mix.sizes.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    cumulative_sizes, queue = Counter(), []
    for candidate in candidates.orderBy(
        "epoch", F.xxhash64("doc_id", "epoch", F.lit(4))
    ).collect():
        cumulative_sizes[candidate.source] += candidate.size
        if targets[candidate.source]:
            queue.append(
                (
                    cumulative_sizes[candidate.source] / targets[candidate.source],
                    candidate,
                )
            )
    expected = []
    remaining_budget = sum(len(row[1].split()) for row in rows)
    for position, (_, candidate) in enumerate(sorted(queue)):
        if (remaining_budget := remaining_budget - candidate.size) >= 0:
            expected.append((position, candidate.doc_id, candidate.epoch))
    assert {epoch for _, _, epoch in expected} == {0, 1, 2}
    assert_rows(mix.schedule.select("position", "doc_id", "epoch"), expected)
    selected = mix.documents(documents(spark, rows), position_as="at").select(
        "at", "text"
    )
    assert_rows(
        selected, [(position, rows[doc_id][1]) for position, doc_id, _ in expected]
    )


def test_edge_case_rows(spark):
    mix = jobs.plan_source_mix(make_edge_case_documents(spark))
    report = {row.doc_id: row for row in mix.report().collect()}
    assert set(report) == {*range(1, 11), -(2**63)}
    assert [report[doc_id].copies for doc_id in (1, 2, 3, 5, 8)] == [0, 0, 0, 3, 3]
    assert (report[5].source_size, report[5].target, report[5].taken) == (3, 9.0, 9)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words(spark, rows):
    report = jobs.plan_source_mix(documents(spark, rows)).report()
    assert_rows(
        report.select("doc_id", "target", "taken"), [(row[0], 0.0, 0) for row in rows]
    )


def test_sample_corpus_sources_are_close_to_targets(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir).toPandas()
    sources = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (sources.target / sources.target.min()).round(9).tolist()[:4] == [5, 2, 1, 5]
    assert sources.target.sum() == pytest.approx(report["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
    assert report.taken.sum() <= report["size"].sum() and report.copies.max() <= 3
