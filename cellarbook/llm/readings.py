"""Generate normalized variants of words that were obfuscated to evade a filter.

A word's *plain* form is its letters in lowercase. Symbols, digits and repeated letters produce more
variants (*readings*), and adjacent words may be fragments of a single word. This module does not
score variants. Text is split on Unicode whitespace, and tokens without letters are dropped.
"""

import re
import unicodedata
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarbook.llm.text import group_indices

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_PUNCTUATION = ".,;:?!\"'()"
_NON_LETTERS = re.compile(r"[\W\d_]+")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")

# Parallel arrays of word or spelling indices and their variants.
type Readings = tuple[np.ndarray, pa.Array]


def spelling_variants(spelling: str) -> Sequence[str]:
    """Return variants of spellings like ``you-idiot``, ``1d10t`` or ``idiiiot``. Most words have none."""
    normalized = unicodedata.normalize("NFKC", spelling)
    if (
        normalized == spelling
        and normalized.isalpha()
        and not _REPEATED_CHARS.search(normalized)
    ):
        return ()
    parts = _NON_LETTERS.split(normalized.lower())
    full_words = {
        "".join(parts),
        _NON_LETTERS.sub("", normalized.lower().translate(_LEETSPEAK_TABLE)),
    }
    collapsed = (
        _REPEATED_CHARS.sub(repl, word)
        for word in full_words
        for repl in (r"\1", r"\1\1")
    )
    return sorted({*parts, *collapsed} - {""})


def _concat_fragments(fragments: pa.Array, starts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(fragments)), fragments), ""
    )


class WordBatch:
    """The words of a batch of non-null texts, flattened and dictionary-encoded.

    ``codes`` index the distinct ``spellings`` and their ``plain`` forms, so string operations run
    once per spelling. The words of text i are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        encoded = pc.ascii_trim(tokens.flatten(), _PUNCTUATION).dictionary_encode()
        self.spellings = encoded.dictionary.cast(pa.string())
        self.plain = pc.replace_substring_regex(self.spellings, r"\PL+", "")
        lengths = pc.utf8_length(self.plain).to_numpy()
        self.is_letter = lengths == 1
        codes = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        non_word_indices = np.flatnonzero((lengths == 0)[codes])
        self.codes = np.delete(codes, non_word_indices)
        self.bounds = bounds - np.searchsorted(non_word_indices, bounds)
        self.follows_a_word = np.ones(len(self.codes) + 1, bool)
        self.follows_a_word[self.bounds] = False

    def _spells_on(self) -> np.ndarray:
        """Return a mask of single letters that follow another single letter in the same text."""
        is_letter = self.is_letter[self.codes]
        return is_letter & np.roll(is_letter, 1) & self.follows_a_word[:-1]

    def by_text(self) -> pa.ListArray:
        """Return the plain words of each text, merging each run of single letters into one word."""
        starts = np.flatnonzero(~self._spells_on())
        words = _concat_fragments(self.plain.take(self.codes), starts)
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), words)

    def readings(self) -> Readings:
        """Return the plain form and all variants of every distinct spelling."""
        variant_lists = [
            spelling_variants(spelling) for spelling in self.spellings.to_pylist()
        ]
        flattened = pa.array(
            [variant for variants in variant_lists for variant in variants], pa.string()
        )
        spelling_indices = np.concatenate(
            [np.arange(len(variant_lists)), group_indices(variant_lists)]
        )
        return spelling_indices, pa.concat_arrays([self.plain, flattened])

    def spelled_out(self) -> Readings:
        """Return the start position and merged word for each run of single letters."""
        continues_run = self._spells_on()
        positions = np.flatnonzero(continues_run | np.roll(continues_run, -1))
        starts = np.flatnonzero(~continues_run[positions])
        return positions[starts], _concat_fragments(
            self.plain.take(self.codes[positions]), starts
        )


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class SplitWordMatcher:
    """Finds ``wanted`` words split by whitespace into any number of fragments, like ``id i ot``.

    A match is ignored if all its fragments are ``ordinary`` (in-vocabulary) words, like ``lo ser``
    in Spanish, unless each is a single letter.
    """

    wanted: pa.Array
    beginnings: pa.Array
    ordinary: pa.Array

    @classmethod
    def of(cls, targets: Iterable[str], vocabulary: Container[str]) -> Self:
        """Build a matcher, keeping only the ``vocabulary`` words that are substrings of a target."""
        targets = set(targets)
        prefixes = {word[:end] for word in targets for end in range(1, len(word))}
        substrings = {
            word[a:b]
            for word in targets
            for a, b in combinations(range(len(word) + 1), 2)
        }
        vocab_words = (substring for substring in substrings if substring in vocabulary)
        return cls(
            *(
                pa.array(sorted(values), pa.string())
                for values in (targets, prefixes, vocab_words)
            )
        )

    def find(self, words: WordBatch) -> Iterator[Readings]:
        """Yield start positions and matched words for two fragments, then three, and so on."""
        is_oov = ~_is_in(words.plain, self.ordinary)
        is_letter = words.is_letter
        starts = np.flatnonzero(_is_in(words.plain, self.beginnings)[words.codes])
        codes, ends = words.codes[starts], starts + 1
        candidates = words.plain.take(codes)
        any_oov = is_oov[codes]
        all_letters = is_letter[codes]
        while (
            can_extend := _is_in(candidates, self.beginnings)
            & words.follows_a_word[ends]
        ).any():
            starts = starts[can_extend]
            codes = words.codes[ends[can_extend]]
            ends = ends[can_extend] + 1
            any_oov = any_oov[can_extend] | is_oov[codes]
            all_letters = all_letters[can_extend] & is_letter[codes]
            fragments = candidates.filter(can_extend), words.plain.take(codes)
            candidates = pc.binary_join_element_wise(*fragments, "")
            is_match = (any_oov | all_letters) & _is_in(candidates, self.wanted)
            yield starts[is_match], candidates.filter(is_match)
