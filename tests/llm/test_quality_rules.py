"""Tests for text signals against a Python reference, and the label model against known accuracies."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarbook.llm import jobs
from cellarbook.llm.quality_rules import (
    Rule,
    fit_label_model,
    apply_label_model,
    with_text_signals,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def reference_signals(text: str) -> dict[str, int]:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    alpha_words = [word for word in words if any(map(str.isalpha, word))]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_echoes": sum(a == b for a, b in pairwise(words)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lettered_words": len(alpha_words),
        "n_short_words": sum(len(word) <= 3 for word in alpha_words),
    }


def assert_signals_match_reference(rows: list) -> None:
    for row in rows:
        expected = {
            name: n
            for name, n in reference_signals(row.text or "").items()
            if name in row
        }
        assert len(expected) >= 5 and {name: row[name] for name in expected} == expected


def test_signals_do_not_cross_document_boundaries(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c",
        "d e a b c d e",
        "x\nx\r\nx\n \n \nX | 🙂",
        "x",
    ]
    assert_signals_match_reference(
        with_text_signals(documents(spark, list(enumerate(texts)))).collect()
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.6}
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        name: labels
        * rng.choice(
            [1, -1, 0], len(labels), p=[0.8 * accuracy, 0.8 * (1 - accuracy), 0.2]
        )
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table(votes))
    model = fit_label_model(
        votes_df, [Rule(name, name, (1, 1), (0, 1)) for name in votes]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    is_kept = {
        tuple(row.votes): row.kept
        for row in apply_label_model(votes_df.distinct(), model).collect()
    }
    assert is_kept[1, 0, -1, -1] and not is_kept[-1, 0, 0, 1] and is_kept[0, 0, 0, 0]


def test_edge_case_rows(spark):
    signals = with_text_signals(make_edge_case_documents(spark))
    rows = apply_label_model(signals, fit_label_model(signals)).collect()
    assert_columns_preserved(rows)
    assert_signals_match_reference(rows)
    kept_ids = {row.doc_id for row in rows if row.kept}
    assert {6, 8, 9} <= kept_ids and kept_ids.isdisjoint({1, 2, 3, 4})


def test_empty_input(spark):
    signals = with_text_signals(documents(spark, []))
    assert apply_label_model(signals, fit_label_model(signals)).count() == 0


def test_sample_corpus_matches_reference_signals_and_labels(spark, sample_dir):
    predictions = jobs.rule_verdicts(spark, sample_dir)
    assert_signals_match_reference(
        predictions.join(jobs.read_corpus(spark, sample_dir), "doc_id").collect()
    )
    assert predictions.where("base_failed AND kept").isEmpty()
    labels = jobs.read_corpus(spark, sample_dir, "labels")
    labelled = predictions.where("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
