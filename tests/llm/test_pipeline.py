"""Tests for the full pipeline on the sample corpus, and for each stage on edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from cellarbook.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_similarity import all_links


def test_packed_sequences_reflect_every_stage(spark, sample_dir):
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    assert max(sequence_lengths(chunks)) == 2048
    copies = Counter(row.doc_id for row in chunks if row.piece == 0)
    assert {1, 2} <= set(copies.values()) <= {1, 2, 3}

    labels = jobs.read_corpus(spark, sample_dir, "labels").collect()
    selected = [row for row in labels if row.doc_id in copies]
    assert len(selected) > 150
    assert sum(row.toxic for row in selected) < 0.04 * len(selected)
    assert sum(row.quality for row in selected) > 0.98 * len(selected)
    texts = dict(jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    assert not all_links({doc_id: texts[doc_id] for doc_id in copies})


@pytest.fixture(scope="module")
def toxicity_model(spark, sample_dir):
    return jobs.train_toxicity(spark, sample_dir)


@pytest.mark.parametrize(
    ("name", "times_by_id"),
    [
        ("toxicity", {1: 1, 2: 1, 8: 2, None: 1}),
        ("quality_classifier", {7: 0}),
        ("jaccard_join", {1: 1, 2: 1, 3: 0, 8: 1, 9: 0, 10: 1, None: 0}),
        ("source_mixing", {1: 0, 2: 0, 5: 3, 8: 3, 10: 3, None: 0}),
        ("best_fit_packing", {1: 1, 2: 1, 8: 2, 10: 2, None: 1}),
    ],
)
def test_stage_handles_edge_case_and_empty_input(
    spark, sample_dir, toxicity_model, monkeypatch, name, times_by_id
):
    monkeypatch.setattr(jobs, "train_toxicity", lambda *_: toxicity_model)
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, sample_dir)
    rows = result.collect()
    row_counts = Counter(row.doc_id for row in rows)
    assert {doc_id: row_counts[doc_id] for doc_id in times_by_id} == times_by_id
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes and {row[:4] for row in rows} <= set(
            EDGE_CASE_ROWS
        )
    assert stage(spark, docs.limit(0), sample_dir).count() == 0
