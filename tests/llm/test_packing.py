"""Tests for token IDs against the tokenizer, subset sums against brute force, and exact round trips."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarbook.llm import jobs, packing
from cellarbook.llm.tokens import _Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

FRAGMENTS = [*"   \n\t\r\x1c\x85\xa0 　ae7.'<é漢🙂", "'s", "the", "<|endoftext|>"]
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, as_bytes(ids[start:end]))
            )
    return chunks


def sequence_lengths(rows: list) -> list[int]:
    """Return the length of each sequence, asserting that there are no gaps or overlaps."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert set(lengths) == set(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = _Encoder(tokenizer_file(name))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check(texts):
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode(pa.array(["before", *texts])[1:]).to_pylist() == expected

    check()


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 70))
def test_best_subset_sum_matches_brute_force(histogram, capacity):
    choices = product(*(range(count + 1) for count in histogram.values()))
    sums = (
        sum(length * n for length, n in zip(histogram, choice)) for choice in choices
    )
    subset = packing.best_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_patterns_cover_every_chunk_at_any_scale(histogram, scale):
    counts = {length: count * scale for length, count in histogram.items()}
    used = Counter()
    for pattern, repeats in packing.minimum_slack_patterns(counts, 30):
        assert sum(pattern.elements()) <= 30
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == counts


def test_minimum_slack_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert list(packing.minimum_slack_patterns({3: 2, 2: 4}, 7)) == [
        (Counter([3, 2, 2]), 2)
    ]


def test_edge_case_rows_round_trip_through_packing(spark):
    packed = packing.pack_chunks(
        packing.tokenize_and_chunk(
            make_edge_case_documents(spark), tokenizer_file(), 64
        ),
        64,
    )
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_pieces(EDGE_CASE_ROWS, 64)
    )
    assert max(sequence_lengths(rows)) == 64
    expected = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert (
        dict(packing.assemble_sequences(packed).select("sequence_id", "ids").collect())
        == expected
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks = (
        make_edge_case_documents(spark)
        .drop("length")
        .selectExpr("*", "0 AS piece", "3 AS length")
    )
    rows = packing.pack_chunks(chunks, 10).collect()
    assert_columns_preserved(rows, "length")
    assert sorted(sequence_lengths(rows)) == [6, 9, 9, 9, 9]
    with pytest.raises(ValueError, match="14 pieces"):
        packing.pack_chunks(chunks, 2)


def test_empty_input(spark):
    assert (
        packing.pack_chunks(jobs.build_token_chunks(documents(spark, []))).count() == 0
    )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    expected = reference_pieces(jobs.read_corpus(spark, sample_dir).collect(), 2048)
    with_checksums = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert sorted(row[:5] for row in rows) == sorted(with_checksums)
    lengths = sequence_lengths(rows)
    assert max(lengths) == 2048 and len(lengths) <= 1.003 * math.ceil(
        sum(lengths) / 2048
    )
