"""Tests for Merkle fingerprints against a reference implementation, and for tree-only diffs."""

import hashlib

from pyspark.sql import functions as F

from cellarbook.llm.__main__ import main
from cellarbook.llm.merkle import (
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
    with_fingerprints,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

LINES = [generate_text(n, 20) for n in range(60)]


def reference_merkle_root(text: str) -> str:
    def sha(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        sections[-1] += sha(paragraph)
        if not paragraph or sha(paragraph)[0] in "01":
            sections.append("")
    return sha(
        "root\n" + "".join(sha(f"section\n{hashes}") for hashes in sections if hashes)
    )


def test_edge_case_roots_match_reference(spark):
    rows = with_fingerprints(make_edge_case_documents(spark)).drop("tree").collect()
    assert_columns_preserved(rows)
    assert all(row.fingerprint == reference_merkle_root(row.text or "") for row in rows)


def test_distinct_texts_have_distinct_roots(spark):
    texts = ["", "\n", "a\nb", "b\na", "a\n\nb", "a\nb\n", "ab", "a b", "a\nb "]
    result = with_fingerprints(documents(spark, list(enumerate(texts))))
    assert result.select("fingerprint").distinct().count() == len(texts)


def test_similarity_reflects_overlap_and_is_one_only_for_equal_texts(spark):
    cases = [
        ("One. Two.", "One. Two.", 1.0),
        (None, "", 1.0),
        ("One.\nTwo.\nSix.", "Six.\nTwo.\nOne.", 0.75),
        ("One. Two.", "One. Ten.", 0.25),
        ("One.", "Two.", 0.0),
        ("", "\n", 0.0),
    ]
    pairs = spark.createDataFrame(cases, "a string, b string, wanted double")
    trees = pairs.withColumns({"x": merkle_tree("a"), "y": merkle_tree("b")})
    assert_rows(trees.select("a", "b", tree_similarity(F.col("x"), F.col("y"))), cases)


def test_diff_locates_edited_paragraphs(spark):
    def build_trees(lines_by_id: dict[int | None, list[str]]):
        rows = [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_id.items()]
        return with_fingerprints(documents(spark, rows + rows[:2])).drop("text")

    old = build_trees(
        {1: LINES, 2: LINES, 3: LINES, 4: LINES, 5: ["gone"], None: ["unnamed"]}
    )
    rewritten = [*LINES[:41], "new", *LINES[42:]]
    inserted = [*LINES[:3], "new", *LINES[3:]]
    new = build_trees({1: LINES, 2: rewritten, 3: inserted, 4: LINES[::-1]})
    expected = [
        (2, "removed", 41),
        (2, "added", 41),
        (3, "added", 3),
        (5, "removed", 0),
    ]
    assert_rows(diff_paragraphs(old, new).drop("section"), expected)

    section_hashes = dict(new.select("doc_id", "tree.sections.hash").collect())
    assert (
        len(section_hashes[1]) > 3
        and len(set(section_hashes[1]) ^ set(section_hashes[3])) == 1
    )


def test_empty_input(spark):
    empty_df = with_fingerprints(documents(spark, []))
    assert diff_paragraphs(empty_df, empty_df).count() == 0


def test_cli_writes_one_root_per_distinct_text(spark, sample_dir, tmp_path):
    main(["fingerprints", "--input", sample_dir, "--output", str(tmp_path)])
    roots = spark.read.parquet(f"{tmp_path}/results/fingerprints").select("fingerprint")
    texts = spark.read.parquet(f"{sample_dir}/documents.parquet").select("text")
    assert roots.distinct().count() == texts.distinct().count() < roots.count()
