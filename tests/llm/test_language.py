"""Tests for language identification against a reference greedy parser and held-out documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarbook.llm import jobs
from cellarbook.llm.frames import sample_per_class
from cellarbook.llm.language import (
    WINDOW_BYTES,
    CrossParser,
    fit_language_model,
    identify_language,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

TEXTS = st.text("abc é", max_size=600).map(str.encode)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    count = 0
    for start in range(0, len(text), WINDOW_BYTES):
        remaining = text[start : start + WINDOW_BYTES]
        while remaining:
            size = 1
            while size < len(remaining) and remaining[: size + 1] in reference:
                size += 1
            remaining, count = remaining[size:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=60)
@given(TEXTS, st.lists(TEXTS, max_size=4))
def test_phrase_counts_match_greedy_parse(reference, texts):
    texts = [*texts, reference * 3, b"".join(texts) * 9]
    expected = [count_greedy_phrases(text, reference) for text in texts]
    assert CrossParser(reference).phrases(texts).tolist() == expected


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 200), "latin") for n in range(5)]
    rows += [
        (n, generate_text(n, 200, ["да", "но", "ми", "ру"]), "cyrillic")
        for n in range(5)
    ]
    rows += [
        (0, "qq", "scant"),
        (0, "unlabelled", None),
        (0, None, "blank"),
        (0, "12", "digits"),
    ]
    return fit_language_model(documents(spark, rows))


def test_prediction_uses_full_text_without_bias_to_short_references(spark, model):
    assert list(model.parsers) == ["cyrillic", "latin", "scant"]
    mixed_text = (
        generate_text(20, 2000)
        + " "
        + generate_text(21, 6000, ["да", "но", "ми", "ру"])
    )
    predictions = identify_language(
        documents(spark, [(1, mixed_text), (2, generate_text(22, 6).upper())]), model
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(1, "cyrillic"), (2, "latin")]
    )


def test_breaks_ties_alphabetically(spark):
    duplicates = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions = identify_language(duplicates, fit_language_model(duplicates))
    assert_rows(predictions.select("lang_pred", "score"), [("a", 0.5)] * 2)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = identify_language(docs, fit_language_model(docs)).collect()
    assert_columns_preserved(rows, "Score")
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        1,
        2,
        3,
        4,
    }
    assert all(0 <= row.score <= 1 for row in rows)


def test_empty_input(spark, model):
    assert identify_language(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(documents(spark, []))
    predictions = identify_language(documents(spark, [(1, "hi")]), empty_model)
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])


def test_samples_are_capped_per_class_and_independent_of_partitioning(spark):
    keys = spark.range(3000).selectExpr("id % 2000 AS key", "id % 2000 < 5 AS rare")
    sample = sample_per_class(keys, "key", "rare", 50).collect()
    assert_rows(sample_per_class(keys.repartition(5), "key", "rare", 50), sample)
    assert (len(sample), sum(row.rare for row in sample)) == (55, 5)


def test_held_out_accuracy(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).where("held_out")
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert (
        predictions.join(jobs.read_corpus(spark, sample_dir), "doc_id")
        .agg(accuracy)
        .first()[0]
        > 0.98
    )
