"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. The
number of phrases, times the bits needed to encode one, estimates the text's cross-entropy under
that language, and the language with the lowest is predicted. A suffix automaton finds the phrases
in one pass.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.frames import sample_per_class, with_struct_fields
from cellarbook.llm.text import make_blockwise_udf, encode_utf8

UNDETERMINED = "und"

# Texts are parsed in full, vectorized across windows of this many bytes.
# Phrases cannot span a window boundary, which penalizes all languages equally.
WINDOW_BYTES = 256

_PASSAGE = r"(?s).{1,160}\S{0,40}"
_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def spelling(texts: pa.Array) -> list[bytes]:
    """Normalize texts for parsing: lowercase UTF-8, with a single space around every word."""
    word_lists = (
        text.translate(_LETTERS_ONLY).split()
        for text in encode_utf8(pc.utf8_lower(texts))
    )
    return [b" ".join([b"", *words, b""]) for words in word_lists]


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton matching the substrings of a text and return its transitions."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """Cross-parses texts against one reference text and counts the resulting phrases.

    The transition table has one column per distinct byte in the reference, and column 0 for all
    other bytes. Its first rows are the states for starting a new phrase with each byte. Missing
    transitions fall back to these, so each byte costs one lookup whether it matches or not.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        self._width = len(alphabet) + 1
        self._columns = np.zeros(256, np.uint8)
        self._columns[alphabet] = range(1, self._width)
        transitions = _build_suffix_automaton(self._columns[list(reference)].tolist())
        restart_rows = [
            {},
            *(transitions[transitions[0][column]] for column in range(1, self._width)),
        ]
        rows = restart_rows + transitions
        table = np.tile(
            np.arange(self._width, dtype=np.min_scalar_type(len(rows))), (len(rows), 1)
        )
        for row, edges in zip(table, rows):
            for column, state in edges.items():
                row[column] = self._width + state
        self._table = table.ravel()
        # A phrase is encoded as an offset into the reference or as a literal byte.
        self.bits_per_phrase = float(np.log2(len(reference) + 256))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Count the phrases in each text. A byte absent from the reference counts as one phrase."""
        lengths = np.array([len(text) for text in texts], np.int64)
        padding = -lengths % WINDOW_BYTES
        padded = b"".join(
            text + bytes(pad) for text, pad in zip(texts, padding.tolist())
        )
        windows = np.frombuffer(padded.translate(self._columns), np.uint8).reshape(
            -1, WINDOW_BYTES
        )
        states = np.zeros(len(windows), np.intp)
        counts = np.zeros(len(windows), np.int16)
        for columns in np.ascontiguousarray(windows.T):
            states[:] = self._table[states * self._width + columns]
            counts += states < self._width
        doc_indices = np.repeat(
            np.arange(len(texts)), (lengths + padding) // WINDOW_BYTES
        )
        return np.bincount(doc_indices, counts, len(texts)) - padding


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one parser per language, sorted by language name."""

    parsers: dict[str, CrossParser]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the lowest cross-entropy for each text and its softmax score."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.parsers:
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            normalized = spelling(texts.filter(has_letter))
            phrase_bits = np.array(
                [parser.bits_per_phrase for parser in self.parsers.values()]
            )
            phrase_counts = np.column_stack(
                [parser.phrases(normalized) for parser in self.parsers.values()]
            )
            costs = phrase_counts * phrase_bits / phrase_bits.mean()
            valid_indices = np.flatnonzero(has_letter)
            languages[valid_indices] = np.array(list(self.parsers), object)[
                costs.argmin(axis=1)
            ]
            scores[valid_indices] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], type=_PREDICTION
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    reference_bytes: int = 32_000,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Each language's reference text is about ``reference_bytes`` of passages, sampled across at most
    ``texts_per_language`` distinct texts. With the defaults, each parser takes about 3 MB.
    """
    valid_df = labelled_df.where(F.col("text").rlike(r"\p{L}"))
    keyed_df = valid_df.select("lang", "text", F.xxhash64("text").alias("key"))
    sample_df = sample_per_class(keyed_df, "key", "lang", texts_per_language)
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias(
        "passage"
    )
    passages_df = (
        keyed_df.join(F.broadcast(sample_df), ["key", "lang"])
        .select("lang", passage)
        .distinct()
    )
    hash_order_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("passage"), "passage"
    )
    size = F.octet_length("passage")
    offsets_df = passages_df.withColumn(
        "start", F.sum(size).over(hash_order_window) - size
    )
    passages_by_lang = defaultdict(list)
    selected_df = offsets_df.where(F.col("start") < reference_bytes).select(
        "lang", "start", "passage"
    )
    for lang, _, text in sorted(selected_df.collect()):
        passages_by_lang[lang].append(text)
    references = spelling(
        pa.array([" ".join(parts) for parts in passages_by_lang.values()], pa.string())
    )
    return LanguageModel(
        {lang: CrossParser(text) for lang, text in zip(passages_by_lang, references)}
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from the full ``text``, without a shuffle.

    ``score`` is the predicted language's softmax probability, where each extra phrase makes a
    language e times less likely. Ties are broken by language name. The result is ``und`` and 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    return with_struct_fields(
        docs_df, make_blockwise_udf(model.predict, _PREDICTION, 1 << 21)("text")
    )
