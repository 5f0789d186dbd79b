"""Merkle tree document fingerprints, computed with built-in Spark functions.

A *paragraph* is a line of text, including empty lines. A *section* is a run of paragraphs that ends
at an empty line or at a hash-defined boundary (one in eight paragraphs on average). Because the
boundaries are content-defined, inserting a paragraph changes only the branch that contains it.
Paragraphs, sections and the root are SHA-256 hashes, so equal roots imply equal texts. The tree
also stores short sentence hashes to distinguish an edited paragraph from a replaced one.

Null text is treated as an empty string.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.frames import deduplicate_by_doc_id


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return F.transform(F.array(value), body)[0]


def _branch_hash(level: str, children: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}\n"), F.array_join(children, "")), 256)


def _group_into_sections(paragraphs: Column) -> Column:
    """Group paragraph hashes into sections. ``first`` is the index of a section's first paragraph."""

    def section_end(paragraph_hash: Column, index: Column) -> Column:
        is_empty = paragraph_hash == F.sha2(F.lit(""), 256)
        return F.when(
            is_empty | (paragraph_hash < "2") | (index == F.size(paragraphs) - 1),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        section_hash = _branch_hash("section", children).alias("hash")
        return F.struct(
            section_hash, start.alias("first"), children.alias("paragraphs")
        )

    def build_sections(ends: Column) -> Column:
        return F.zip_with(
            F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, build_section
        )

    return _let(F.array_compact(F.transform(paragraphs, section_end)), build_sections)


def merkle_tree(text: Column | str) -> Column:
    """Build a struct of ``root``, ``sections`` and distinct ``sentences`` hashes for the full text."""
    text = F.coalesce(text, F.lit(""))
    paragraph_hashes = F.transform(
        F.split(text, "\n"), lambda paragraph: F.sha2(paragraph, 256)
    )
    sentences = F.array_remove(
        F.split(F.replace(text, F.lit(". "), F.lit(".\n")), "\n"), ""
    )
    sentence_hashes = F.array_distinct(
        F.transform(sentences, lambda sentence: F.xxhash64(sentence))
    )

    def build_tree(sections: Column) -> Column:
        root = _branch_hash("root", sections["hash"]).alias("root")
        return F.struct(
            root, sections.alias("sections"), sentence_hashes.alias("sentences")
        )

    return _let(_let(paragraph_hashes, _group_into_sections), build_tree)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``tree`` of each ``text``, and its root as ``fingerprint``, without a shuffle."""
    trees = docs.withColumn("tree", merkle_tree("text"))
    return trees.withColumn("fingerprint", F.col("tree.root"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 for equal trees, otherwise the Jaccard similarity of their sentences.

    The differing root adds one to the union size, so unequal trees always score below 1.
    """
    intersection_size = F.size(F.array_intersect(left["sentences"], right["sentences"]))
    union_size = F.size(F.array_union(left["sentences"], right["sentences"]))
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        intersection_size / (union_size + 1)
    )


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find paragraphs added or removed between versions, using only ``doc_id`` and ``tree``.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the zero-based ``section`` and
    ``paragraph`` indices in that version. Roots and sections with matching hashes are skipped.
    Moved paragraphs are not reported, and a document present on only one side is reported as fully
    removed or added. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    smallest root hash.
    """

    def select_version(trees: DataFrame, alias: str) -> DataFrame:
        return deduplicate_by_doc_id(
            trees.select("doc_id", F.col("tree").alias(alias)), f"{alias}.root"
        )

    def filter_unmatched(nodes: DataFrame) -> DataFrame:
        side_count = F.size(
            F.collect_set("change").over(Window.partitionBy("doc_id", "hash"))
        )
        return nodes.withColumn("sides", side_count).where(F.col("sides") == 1)

    joined = select_version(old, "removed").join(
        select_version(new, "added"), "doc_id", "full"
    )
    changed_docs = joined.where(~F.col("removed.root").eqNullSafe(F.col("added.root")))
    sections = (
        changed_docs.unpivot("doc_id", ["removed", "added"], "change", "tree")
        .select(
            "doc_id", "change", F.posexplode("tree.sections").alias("section", "node")
        )
        .select("doc_id", "change", "section", "node.*")
    )
    paragraphs = filter_unmatched(sections).select(
        "doc_id",
        "change",
        "section",
        "first",
        F.posexplode("paragraphs").alias("at", "hash"),
    )
    paragraph_index = (F.col("first") + F.col("at")).alias("paragraph")
    return filter_unmatched(paragraphs).select(
        "doc_id", "change", "section", paragraph_index
    )
