"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from cellarbook.llm import jobs, similarity
from cellarbook.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_similar_pairs,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def all_links(texts: dict[int, str]) -> dict[tuple[int, int], float]:
    def make_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {
        doc_id: make_shingles(text.split()) for doc_id, text in sorted(texts.items())
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    scores = {
        (a, b): shared / (len(shingles[a]) + len(shingles[b]) - shared)
        for a, b, shared in overlaps
        if shared
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    edges = all_links(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return [
        (doc_id, cluster_ids[doc_id], sum(doc_id in pair for pair in edges))
        for doc_id in texts
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build texts with a sparse cluster, a chain, duplicates, a shared passage and a pair at exactly 0.8."""
    corpus = [
        apply_random_edits(generate_text(1, 200), n % 7, n) for n in range(60)
    ] + [generate_text(2, 150)]
    for step in range(8):
        corpus.append(apply_random_edits(corpus[-1], 2, step))
    corpus += corpus[3:6] * 2 + [
        f"{generate_text(3, 100)} {generate_text(n, 30)}" for n in range(10, 25)
    ]
    corpus += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "too short",
        "too  short",
        "too brief",
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.mark.parametrize("sets_per_tile", [512, 7])
def test_clusters_and_edge_counts_match_brute_force(
    spark, texts, monkeypatch, sets_per_tile
):
    monkeypatch.setattr(similarity, "_TILE_SETS", sets_per_tile)
    clusters = jaccard_join(documents(spark, list(texts.items())))
    assert_rows(clusters.drop("representative_id"), brute_force_clusters(texts))


def test_pairs_report_exact_similarity(spark, texts):
    edges = all_links(texts)
    duplicate_ids = {b for (_, b), score in edges.items() if score == 1}
    expected = [
        (*pair, score)
        for pair, score in edges.items()
        if duplicate_ids.isdisjoint(pair)
    ]
    assert 0.8 in edges.values()
    assert_rows(find_similar_pairs(documents(spark, list(texts.items()))), expected)


def test_deduplication_keeps_one_document_per_cluster(spark, texts):
    deduplicated = drop_near_duplicates(documents(spark, list(texts.items()))).select(
        "doc_id"
    )
    assert_rows(
        deduplicated,
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(texts)},
    )


def test_large_clique_is_compared_only_with_non_members(spark):
    shingle_sets = spark.range(5001).selectExpr(
        "id", "1 copies", "if(id < 5000, 0, id) clique", "100 size", "array(0L) homes"
    )
    tiles = similarity._replicate_to_tiles(
        shingle_sets.selectExpr("*", "homes AS leaders", "homes AS grams")
    )
    sizes = [
        row["count"] for row in tiles.groupBy("home", "low", "high").count().collect()
    ]
    assert max(sizes) < 600 and sum(sizes) < 5020


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    miss_probability = 1 - threshold**rows_per_band
    assert bands * rows_per_band <= SimilarityConfig().max_hashes
    assert 1 - miss_probability**bands >= recall > 1 - miss_probability ** (bands - 1)


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot give"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_edge_case_rows(spark):
    singletons = [
        (doc_id, doc_id, 0, doc_id) for doc_id in (1, 4, 5, 6, 7, 10, -(2**63))
    ]
    duplicates = [(2, 2, 1, 2), (3, 2, 1, 2), (8, 8, 1, 8), (9, 8, 1, 8)]
    assert_rows(jaccard_join(make_edge_case_documents(spark)), singletons + duplicates)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(jobs.read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    clusters = jobs.near_duplicate_classes(spark, sample_dir)
    assert_rows(clusters.drop("representative_id"), brute_force_clusters(texts))
