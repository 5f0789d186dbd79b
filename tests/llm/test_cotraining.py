"""Tests for co-training: logistic regression, pseudo-labelling across views and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarbook.llm import jobs
from cellarbook.llm.cotraining import fit_quality_model, score_quality
from cellarbook.llm.logistic import QuadraticLoss, fit_logistic, approximate_log_loss
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 4))
    return features, (features[:, 0] + rng.normal(size=80) > 0).astype(float)


def test_leave_one_out_log_odds_match_refitting(points):
    features, labels = points
    _, loo_log_odds = fit_logistic(features, labels)
    for i in range(10):
        refitted, _ = fit_logistic(np.delete(features, i, 0), np.delete(labels, i))
        assert loo_log_odds[i] == pytest.approx(
            refitted.log_odds(features[i]), abs=0.02
        )


def test_fit_with_summed_quadratic_losses_matches_full_fit(points):
    features, labels = points
    full_model, _ = fit_logistic(features, labels)
    losses = (
        approximate_log_loss(full_model, features[i : i + 30], labels[i : i + 30])
        for i in (20, 50)
    )
    summed_loss = QuadraticLoss.unpack(sum(loss.packed() for loss in losses))
    assert summed_loss.rows == 60
    approx_model, _ = fit_logistic(features[:20], labels[:20], summed_loss)
    assert np.allclose(approx_model.weights, full_model.weights, atol=1e-3)


def test_content_view_learns_unlabelled_spam_from_metadata_view(spark):
    # Two kinds of synthetic spam share a source and heavy markup, but have no symbols in common.
    def make_rows(start_id: int, syllables: list[str], source: str) -> list[tuple]:
        return [
            (n, generate_text(n, 150, syllables), "en", source)
            for n in range(start_id, start_id + 100)
        ]

    clean = ["ba", "ke", "li", "mo", "nu"]
    labelled = documents(
        spark,
        make_rows(0, clean, "press") + make_rows(100, [*clean, "$$$", "#!#"], "farm"),
    )
    labelled = labelled.withColumn("quality", (F.col("source") == "press").cast("int"))
    unlabelled = documents(
        spark,
        make_rows(200, clean, "press") + make_rows(300, [*clean, "~^~", "+=+"], "farm"),
    )

    def mean_content_scores(rounds: int) -> dict[str, float]:
        model = fit_quality_model(labelled, unlabelled, rounds, confidence=0.8)
        assert len(model.lessons) == rounds and all(
            update.content for update in model.lessons
        )
        return dict(
            score_quality(unlabelled, model)
            .groupBy("source")
            .avg("content_score")
            .collect()
        )

    before = mean_content_scores(0)
    after = mean_content_scores(3)
    assert before["farm"] > 0.5 and after["farm"] < 0.1
    assert after["press"] > 0.9


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_quality_model(
        docs.withColumn("quality", (F.col("doc_id") > 5).cast("int")), docs
    )
    rows = score_quality(docs, model).collect()
    assert_columns_preserved(rows, "Score")
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)


def test_empty_and_single_class_input(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(0, "some text"), (1, "other text")])
    no_labels_model = fit_quality_model(empty_df.withColumn("quality", F.lit(1)), docs)
    assert score_quality(docs, no_labels_model).first().score == 1
    all_negative_model = fit_quality_model(docs.withColumn("quality", F.lit(0)), docs)
    assert score_quality(docs, all_negative_model).first().score == 0
    supervised_model = fit_quality_model(
        docs.withColumn("quality", F.col("doc_id")), empty_df
    )
    assert (
        supervised_model.lessons == ()
        and score_quality(empty_df, supervised_model).count() == 0
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = jobs.document_quality(spark, sample_dir).where("held_out")
    labelled = predictions.join(jobs.read_corpus(spark, sample_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15
