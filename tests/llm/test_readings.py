"""Tests for word deobfuscation against reference implementations. All text is synthetic."""

from itertools import combinations, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.llm.readings import SplitWordMatcher, WordBatch, spelling_variants

TEXTS = st.lists(
    st.text("aabbÉ  \n\N{NO-BREAK SPACE}.-7", max_size=24), min_size=1, max_size=5
)
WANTED = {"ab", "aba", "abab", "bbé"}
VOCABULARY = {"a", "b", "ab", "unrelated"}


def plain_words(text: str) -> list[str]:
    normalized = ("".join(filter(str.isalpha, word)) for word in text.lower().split())
    return [word for word in normalized if word]


def group_single_letters(text: str) -> list[list[str]]:
    """Group consecutive single letters, leaving each longer word in its own group."""
    groups = groupby(plain_words(text), lambda word: len(word) == 1 or object())
    return [list(words) for _, words in groups]


def flatten_readings(*variants) -> list[tuple[int, str]]:
    return sorted(
        pair
        for positions, words in variants
        for pair in zip(positions, words.to_pylist())
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_merges_single_letters_within_document_boundaries(texts):
    batch = WordBatch(pa.array(["left out", *texts])[1:])
    assert batch.by_text().to_pylist() == [
        list(map("".join, group_single_letters(text))) for text in texts
    ]
    expected, position = [], 0
    for run in (run for text in texts for run in group_single_letters(text)):
        expected += [(position, "".join(run))] * (len(run) > 1)
        position += len(run)
    assert flatten_readings(batch.spelled_out()) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_split_word_matcher_matches_brute_force(texts):
    expected, offset = [], 0
    for words in map(plain_words, texts):
        for start, last in combinations(range(len(words)), 2):
            fragments = words[start : last + 1]
            are_separate_words = (
                VOCABULARY.issuperset(fragments) and max(map(len, fragments)) > 1
            )
            if "".join(fragments) in WANTED and not are_separate_words:
                expected.append((offset + start, "".join(fragments)))
        offset += len(words)
    assert flatten_readings(
        *SplitWordMatcher.of(WANTED, VOCABULARY).find(WordBatch(pa.array(texts)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("spelling", "readings"),
    [
        ("letter", []),
        ("été", []),
        ("you-fool", ["fool", "you", "youfool"]),
        ("f00l", ["f", "fl", "fool", "l"]),
        ("fooool", ["fol", "fool", "fooool"]),
        ("ｆｏｏｌ", ["fool"]),
    ],
)
def test_spelling_variants(spelling, readings):
    assert list(spelling_variants(spelling)) == readings
