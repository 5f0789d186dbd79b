"""Test the subsequence kernel against a reference, and toxicity on obfuscated and held-out text."""

import math
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cellarbook.llm import jobs
from cellarbook.llm.string_kernel import SubsequenceKernel, fit_kernel_svm
from cellarbook.llm.toxicity import (
    THRESHOLD,
    calibrate,
    fit_toxicity_model,
    label_sentences,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

# The insulting sentences in this file are synthetic test data.
INSULTS = ["idiot", "nitwit", "dimwit"]
WORDS = ["idiot", "idxiot", "banana", "a", "", "été", "nanana"]
LABELLED_SCHEMA = "text string, toxic int"


def reference_kernel(kernel: SubsequenceKernel, left: str, right: str) -> float:
    def vectorize(word: str) -> Counter:
        padded, features = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            gaps = indices[-1] - indices[0] + 1 - kernel.length
            if gaps <= kernel.max_gap:
                features["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return features

    a, b = vectorize(left), vectorize(right)
    norms = math.hypot(*a.values()) * math.hypot(*b.values())
    return sum(a[key] * b[key] for key in a) / norms if norms else 0.0


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5)])
def test_gram_matrix_and_weighted_sums_match_reference(kernel):
    expected = np.array(
        [[reference_kernel(kernel, a, b) for b in WORDS] for a in WORDS]
    )
    assert np.allclose(kernel.gram(WORDS, WORDS), expected)
    coefficients = np.arange(len(WORDS)) - 2.5
    feature_weights = kernel.fold(WORDS, coefficients)
    assert np.allclose(
        kernel.evaluate(WORDS, feature_weights), expected @ coefficients, atol=1e-5
    )


def test_svm_satisfies_margins_when_all_words_are_landmarks():
    labels = np.array([1, 1, -1, -1, -1, -1, 1.0])
    svm = fit_kernel_svm(
        SubsequenceKernel(), WORDS, labels, np.full(len(WORDS), 1e4), WORDS
    )
    assert (labels * svm.margins(WORDS)).min() == pytest.approx(1, abs=0.01)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 7), 0) for n in range(300)] + [
        (None, 1),
        ("unlabelled", None),
        ("", 1),
    ]
    rows += [
        (f"{generate_text(n, 4)} {INSULTS[n % 3]} {generate_text(n + 500, 3)}", 1)
        for n in range(300, 360)
    ]
    return fit_toxicity_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_detects_insults_in_obfuscated_and_long_text(spark, model):
    variants = [
        "IDIOT!",
        "i d i o t",
        "i.d.i.o.t",
        "id1iot",
        "idixot",
        "nit-wit",
        "dimmwiit",
    ]
    variants += [
        "idi ot",
        "n it wit",
        "a i d i o t",
        "i - d - i - o - t",
        "1d10t",
        "idiiiiiot",
    ]
    variants += ["bakeli-idiot,monupa", "bakeli\N{NO-BREAK SPACE}nitwit", "ｉｄｉｏｔ"]
    toxic = [
        f"{generate_text(900, 5)} {variant} {generate_text(901, 5)}"
        for variant in variants
    ]
    toxic.append(f"{generate_text(902, 50_000)} nitwit")
    clean = [
        generate_text(902, 50_000),
        *(generate_text(n, 30) for n in range(1000, 1020)),
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(toxic + clean))), model)
    assert {row.doc_id for row in scored_df.where("predicted = 1").collect()} == set(
        range(len(toxic))
    )


def test_detects_insults_with_letter_inserted_at_any_position(model):
    variants = [
        f"{word[:i]}x{word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    assert min(model.scores(pa.array(variants)).to_pylist()) >= THRESHOLD


def test_scores_text_without_spaces_in_bounded_memory(model):
    unspaced = pa.array(["".join(generate_text(1, 400_000).split())])
    tracemalloc.start()
    (score,) = model.scores(unspaced).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert score < THRESHOLD and peak < 150e6


def test_detects_single_insult_after_calibrating_on_multiple_insults(spark, model):
    rows = [
        (generate_text(n, 20) + " idiot nitwit dimwit" * (n % 2), n % 2)
        for n in range(200)
    ]
    calibrated = calibrate(model, spark.createDataFrame(rows, LABELLED_SCHEMA))
    texts = ["ba ke", "ba idiot", "idiot ba nitwit", "idiot nitwit ba dimwit"]
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), calibrated)
    no_insults, one_insult, two_insults, three_insults = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert no_insults < 0.05 and 0.3 < one_insult < two_insults < three_insults


def test_only_toxic_sentence_inherits_label_among_near_duplicates(spark):
    rows = [(generate_text(n, 60), 0) for n in range(150)]
    rows += [
        (
            f"{generate_text(n, 16)}\n{generate_text(2 * n, 3)} idiot {generate_text(n, 2)}",
            1,
        )
        for n in range(200, 230)
    ]
    rows += [
        (f"harmless copied words\nthen {generate_text(n, 3)} idiot", 1)
        for n in range(400, 440)
    ]
    rows += [
        ("ba ke " * 20_000 + "idiot", 1),
        (None, 1),
        ("", 1),
        ("unlabelled idiot", None),
    ]
    sentences = label_sentences(spark.createDataFrame(rows, LABELLED_SCHEMA)).collect()
    assert sum(row.toxic for row in sentences) == 71
    assert max(len(row.text) for row in sentences) < 510
    assert all(row.toxic == ("idiot" in row.text) for row in sentences)


def test_edge_case_documents_are_not_toxic(spark, model):
    rows = score_toxicity(make_edge_case_documents(spark), model).collect()
    assert_columns_preserved(rows, "Score")
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in rows)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = calibrate(fit_toxicity_model(label_sentences(empty_df)), empty_df)
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), model).first().predicted == 0
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_f1_score(spark, sample_dir):
    held_out_df = jobs.document_toxicity(spark, sample_dir).where("held_out")
    rows = held_out_df.join(
        jobs.read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
