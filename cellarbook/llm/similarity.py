"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated, so exact duplicates add no further work.
2. The sets are shuffled on their band hashes. Each bucket is identified by its minimum id, the
   ``leader``, and all buckets with the same leader form a bucket group, keyed by ``home``. A set is
   shuffled once per bucket group, which is far less than once per band or per candidate pair.
3. A set that is highly similar to its minimum leader is assigned to that leader's ``clique``.
   Jaccard distance is a metric, so all members of a clique are linked and need no pairwise
   comparison. This keeps the cost linear even for a million versions of the same page.
4. All other candidate pairs are verified on their full sets. A large bucket group is partitioned
   into tiles of bounded size, each processed within one task, and a tile emits one row per set
   rather than one per pair.

Words are compared without normalization. A text with fewer than n words is a single n-gram, so it
matches only texts with the same words; all texts without words match each other. A null text
matches nothing. ``doc_id`` is an integer. Rows with a null ``doc_id`` are dropped, and rows that
share a ``doc_id`` are deduplicated, keeping the text with the smallest hash.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import (
    INPUT_ROW_COLUMN,
    pack_input_row,
    deduplicate_by_doc_id,
    unpack_input_row,
)
from cellarbook.llm.text import (
    make_blockwise_udf,
    combined_hash,
    run_starts,
    encode_utf8,
    window_hashes,
    word_hashes,
)
from cellarbook.operators.components import connected_components
from cellarbook.operators.dedup import keep_first
from cellarbook.operators.joins import lookup_join
from cellarbook.workspace import ScratchTables, materialize

_HASHES = pa.list_(pa.int64())
_SKETCH = pa.struct({"digest": pa.binary(), "bands": _HASHES})

# Approximate limits on the number of n-grams and sets on each side of a tile.
_TILE_GRAMS = 1 << 19
_TILE_SETS = 512
_GRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    A pair at exactly ``threshold`` becomes a candidate with probability at least ``recall``, and
    the probability rises with similarity. Bands use as many rows as ``max_hashes`` allows at that
    recall, which minimizes false positives.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and the number of rows per band."""
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        for band_size in range(self.max_hashes, 0, -1):
            log_miss_prob = math.log1p(-(self.threshold**band_size))
            if self.max_hashes // band_size * log_miss_prob <= math.log1p(-self.recall):
                return math.ceil(math.log1p(-self.recall) / log_miss_prob), band_size
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall}."
        )

    def gram_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct n-grams of each text as sorted 64-bit hashes."""
        tokenized = [text.split() for text in encode_utf8(texts)]
        tokenized = [words + [b""] * (self.n - len(words)) for words in tokenized]
        ngrams = window_hashes(word_hashes(tokenized), self.n).view(np.int64)
        ngram_sets, start = [], 0
        for words in tokenized:
            sorted_ngrams = np.sort(ngrams[start : start + len(words) - self.n + 1])
            ngram_sets.append(sorted_ngrams[run_starts(sorted_ngrams)])
            start += len(words)
        return pa.array(ngram_sets, _HASHES)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a 128-bit digest and the LSH band hashes of each text's n-gram set."""
        num_bands, band_size = self.banding()
        ngram_sets = self.gram_sets(texts)
        ngrams = ngram_sets.values.to_numpy()
        offsets = ngram_sets.offsets.to_numpy()
        digests = [
            xxhash.xxh3_128_digest(part) for part in np.split(ngrams, offsets[1:-1])
        ]
        # The n-gram hashes are already uniform, so an odd multiplier is a sufficient permutation.
        hashes32 = (ngrams >> 32).astype(np.uint32)
        multipliers = (
            np.random.default_rng(0).integers(
                0, 2**32, num_bands * band_size, np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * m, offsets[:-1]) for m in multipliers]
        )
        band_hashes = combined_hash(*minhashes.reshape(band_size, num_bands, -1)).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [digests, pa.array(band_hashes.T.tolist())], type=_SKETCH
        )


@dataclass(frozen=True)
class _ShingleSets:
    """``members`` maps documents to their ``digest``; ``distinct`` maps digests to a set ``id``."""

    members: DataFrame
    distinct: DataFrame

    def membership(self) -> DataFrame:
        """Return each document with its set's ``id`` and document count (``copies``)."""
        sets_df = self.distinct.select("digest", "id", "copies")
        return lookup_join(self.members.select("doc_id", "digest"), sets_df, ["digest"])


def _deduplicate_shingle_sets(
    docs: DataFrame, config: SimilarityConfig
) -> _ShingleSets:
    sketch = make_blockwise_udf(config.sketches, _SKETCH, 1 << 19)("text")
    has_text = F.col("text").isNotNull()
    sketches = docs.select(
        F.col("doc_id").cast("long"),
        F.when(has_text, sketch.digest)
        .otherwise(F.hex("doc_id").cast("binary"))
        .alias("digest"),
        F.when(has_text, sketch.bands).alias("bands"),
        F.xxhash64("text").alias("text_hash"),
    )
    members = materialize(deduplicate_by_doc_id(sketches, "text_hash"))
    distinct_sets = members.groupBy("digest").agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    return _ShingleSets(members, materialize(distinct_sets))


def _find_lsh_candidates(
    docs: DataFrame, shingle_sets: _ShingleSets, config: SimilarityConfig
) -> DataFrame:
    """Return sets that share a bucket, with their ``grams``, ``homes`` and per-band ``leaders``."""
    band_hashes = shingle_sets.distinct.select(
        "id", "copies", F.posexplode("bands").alias("band", "hash")
    )
    buckets = band_hashes.groupBy("band", "hash").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    collisions = lookup_join(
        band_hashes, buckets.where(F.col("n") > 1), ["band", "hash"]
    )
    leader_by_band = F.map_from_entries(F.collect_list(F.struct("band", "leader")))
    candidates = collisions.groupBy("id").agg(
        F.max("copies").alias("copies"), leader_by_band.alias("by_band")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    with_text = keep_first(texts.join(candidates, "id"), ["id"], [F.xxhash64("text")])
    bands = F.sequence(F.lit(0), F.lit(config.banding()[0] - 1))
    return with_text.select(
        "id",
        "copies",
        F.transform(bands, lambda band: F.coalesce(F.col("by_band")[band], "id")).alias(
            "leaders"
        ),
        F.array_distinct(F.map_values("by_band")).alias("homes"),
        make_blockwise_udf(config.gram_sets, _HASHES)("text").alias("grams"),
    ).withColumn("size", F.size("grams"))


def _assign_cliques(candidates: DataFrame, closeness: float) -> DataFrame:
    """Add ``clique``: the set's minimum leader if similarity >= ``closeness``, else its own id."""
    anchors = candidates.select(
        F.col("id").alias("anchor"), F.col("grams").alias("anchor_grams")
    )
    anchors = anchors.where(F.array_contains("homes", F.col("anchor")))
    with_anchor = lookup_join(
        candidates.withColumn("anchor", F.array_min("homes")), anchors, ["anchor"]
    )
    union_size = F.size(F.array_union("grams", "anchor_grams"))
    is_similar = (
        F.col("size") + F.size("anchor_grams") - union_size
    ) / union_size >= closeness
    clique = F.when(is_similar, F.col("anchor")).otherwise(F.col("id"))
    return with_anchor.withColumn("clique", clique).drop("anchor", "anchor_grams")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each set to the tiles ``(home, low, high)`` that compare it with other cliques.

    The sets in a bucket group are hash-partitioned into blocks, with the largest clique in the last
    blocks. A tile is a pair of blocks; pairs with both blocks in the largest clique are skipped.
    """
    load = F.least(
        F.greatest(F.col("size") / _TILE_GRAMS, F.lit(1 / _TILE_SETS)), F.lit(1.0)
    )
    group_members = candidates.withColumn("home", F.explode("homes")).drop("homes")
    clique_loads = group_members.groupBy("home", "clique").agg(
        F.sum(load).alias("load")
    )
    largest_clique = F.max(F.struct("load", "clique"))
    block_counts = clique_loads.groupBy("home").agg(
        largest_clique.clique.alias("main"),
        F.ceil(largest_clique.load).alias("inner"),
        F.ceil(F.sum("load") - largest_clique.load).alias("outer"),
    )
    id_hash = F.xxhash64("id")
    block = F.when(
        F.col("clique") == F.col("main"), F.col("outer") + F.pmod(id_hash, "inner")
    )
    assignments = lookup_join(
        group_members, block_counts.where(F.col("outer") > 0), ["home"]
    )
    assignments = assignments.withColumn(
        "block", block.otherwise(F.pmod(id_hash, "outer"))
    )
    num_tiles = F.col("outer") + F.when(
        F.col("block") < F.col("outer"), F.col("inner")
    ).otherwise(0)
    return assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        "home",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "id", "copies", "clique", "leaders", "grams"),
    )


def _count_shared_ngrams(
    ngram_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` sets."""
    ngrams = ngram_sets.flatten().to_numpy()
    order = np.argsort(ngrams)
    set_indices = ngram_sets.value_parent_indices().to_numpy()[order]
    freqs = np.diff(run_starts(ngrams[order]), append=len(ngrams))
    set_indices = set_indices[np.repeat(freqs > 1, freqs)]
    freqs = freqs[freqs > 1]
    ngram_indices = np.repeat(np.arange(len(freqs)), freqs)
    shared_counts = np.zeros((len(left), len(right)))
    for start in range(0, len(freqs), _GRAMS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(ngram_indices, [start, start + _GRAMS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(ngram_sets), min(_GRAMS_PER_PRODUCT, len(freqs) - start)), np.float32
        )
        incidence[set_indices[chunk], ngram_indices[chunk] - start] = 1
        shared_counts += incidence[left] @ incidence[right].T
    return shared_counts


def _verify_candidate_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return this tile's matching pairs as two arrays of row indices and their similarities.

    A pair can appear in several bucket groups. Only the group of its first shared band emits it.
    """
    group_id, low, high = (tile[name][0].as_py() for name in ("home", "low", "high"))
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    same_bucket = leaders[left, None] == leaders[None, right]
    should_verify = same_bucket.any(axis=2) & (
        leaders[left[:, None], same_bucket.argmax(axis=2)] == group_id
    )
    should_verify &= cliques[left, None] != cliques[None, right]
    rows, columns = np.nonzero(np.triu(should_verify) if low == high else should_verify)
    if not len(rows):
        return rows, columns, np.zeros(0)
    ngram_sets = tile["grams"].combine_chunks()
    sizes = ngram_sets.value_lengths().to_numpy()
    shared_counts = _count_shared_ngrams(ngram_sets, left, right)[rows, columns]
    ones, others = left[rows], right[columns]
    similarity = shared_counts / (sizes[ones] + sizes[others] - shared_counts)
    is_match = similarity >= threshold
    return ones[is_match], others[is_match], similarity[is_match]


def _summarize_links(
    tile: pa.Table, ones: np.ndarray, others: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked set's matching document count and minimum reachable id in the tile."""
    src = np.concatenate([ones, others])
    dst = np.concatenate([others, ones])
    ids = tile["id"].to_numpy()
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = ids.copy()
    while (roots[ones] != roots[others]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _map_tiles(
    candidates: DataFrame,
    threshold: float,
    build_output: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    tiles = _replicate_to_tiles(candidates).groupBy("home", "low", "high")
    return tiles.applyInArrow(
        lambda tile: build_output(tile, *_verify_candidate_pairs(tile, threshold)),
        schema,
    )


def _find_linked_sets(
    docs: DataFrame,
    shingle_sets: _ShingleSets,
    config: SimilarityConfig,
    closeness: float,
) -> DataFrame:
    """Return ``id``, a ``root`` in its component, and partial ``links`` counts to sum per id."""
    with ScratchTables() as scratch:
        candidates = scratch.store(_find_lsh_candidates(docs, shingle_sets, config))
        with_cliques = scratch.store(_assign_cliques(candidates, closeness))
        schema = "id long, links long, root long"
        inter_clique_links = _map_tiles(
            with_cliques, config.threshold, _summarize_links, schema
        )
        clique_sizes = with_cliques.groupBy("clique").agg(
            F.sum("copies").alias("total")
        )
        intra_clique_links = lookup_join(
            with_cliques.select("id", "copies", "clique"), clique_sizes, ["clique"]
        ).select(
            "id",
            (F.col("total") - F.col("copies")).alias("links"),
            F.col("clique").alias("root"),
        )
        return materialize(inter_clique_links.unionByName(intra_clique_links))


def _with_duplicate_classes(shingle_sets: _ShingleSets, links: DataFrame) -> DataFrame:
    components = connected_components(links, [], "id", "root").withColumnRenamed(
        "node", "id"
    )
    with_components = lookup_join(shingle_sets.membership(), components, ["id"], "left")
    return with_components.withColumn("class_id", F.coalesce("component", "id"))


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``representative_id`` for each document.

    ``n_links`` counts the other documents, including exact duplicates, whose similarity meets the
    threshold. ``class_id`` is the minimum id in the connected component, and ``representative_id``
    is the minimum id with the same n-gram set. Other input columns are ignored.
    """
    shingle_sets = _deduplicate_shingle_sets(docs, config)
    # By the triangle inequality, sets within half the allowed distance of a leader all match.
    links = _find_linked_sets(
        docs, shingle_sets, config, closeness=(1 + config.threshold) / 2
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return lookup_join(
        _with_duplicate_classes(shingle_sets, links), link_counts, ["id"], "left"
    ).select(
        "doc_id",
        "class_id",
        n_links.alias("n_links"),
        F.col("id").alias("representative_id"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of representatives: ``left_id`` < ``right_id`` and ``similarity``.

    Unlike ``jaccard_join``, the output grows quadratically with the size of a near-duplicate group.
    """

    def build_pairs(
        tile: pa.Table, ones: np.ndarray, others: np.ndarray, similarities: np.ndarray
    ) -> pa.Table:
        left_ids, right_ids = np.sort(tile["id"].to_numpy()[[ones, others],], axis=0)
        return pa.table(
            {"left_id": left_ids, "right_id": right_ids, "similarity": similarities}
        )

    candidates = materialize(
        _find_lsh_candidates(docs, _deduplicate_shingle_sets(docs, config), config)
    )
    schema = "left_id long, right_id long, similarity double"
    singleton_cliques = candidates.withColumn("clique", F.col("id"))
    return _map_tiles(singleton_cliques, config.threshold, build_pairs, schema)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each duplicate class, preserving all columns."""
    shingle_sets = _deduplicate_shingle_sets(docs, config)
    # Links are not counted here, so clique members only need to match their leader.
    links = _find_linked_sets(docs, shingle_sets, config, closeness=config.threshold)
    duplicate_ids = connected_components(links, [], "id", "root").select(
        F.col("node").alias("id")
    )
    retained_ids = shingle_sets.distinct.select("id").join(
        duplicate_ids, "id", "left_anti"
    )
    packed_rows = pack_input_row(docs, F.col("doc_id").cast("long").alias("id"))
    text_hash = F.xxhash64(F.col(INPUT_ROW_COLUMN)["text"])
    return unpack_input_row(
        keep_first(
            packed_rows.join(retained_ids, "id", "left_semi"), ["id"], [text_hash]
        )
    )
