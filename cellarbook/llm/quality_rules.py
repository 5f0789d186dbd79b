"""Quality rules combined by weak supervision.

Each rule votes for a document, votes against it or abstains. Expectation-maximisation estimates
each rule's vote probabilities on good and bad documents from rule agreement alone (Dawid and Skene,
1979). Documents are scored by their posterior probability of being good, so a single weak negative
vote does not filter out a document that passes every other rule.

The model is fitted on all documents, aggregated into counts of distinct vote patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import with_struct_fields
from cellarbook.llm.logistic import logit
from cellarbook.llm.text import (
    make_blockwise_udf,
    code_points,
    combined_hash,
    group_indices,
    encode_utf8,
    window_hashes,
    word_hashes,
)

AGAINST, ABSTAIN, FOR = -1, 0, 1
THRESHOLD = 0.5

# Three possible votes per rule give at most 3**12 (about half a million) vote patterns.
MAX_RULES = 12

_REPEAT_NGRAM_SIZE = 5
_SHORT_WORD_LENGTH = 3
_CHARACTER_COUNTS = {
    "word_chars": lambda character: character not in " \t\n\v\f\r",
    "n_symbols": lambda character: character in "#*$%&|<>",
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_exclamations": lambda character: character in "!?",
}
_WORD_COUNTS = ["n_words", "n_repeat_words", "n_echoes", "n_lines", "n_dup_lines"]
_SHAPE_COUNTS = ["n_lettered_words", "n_short_words"]
_SIGNALS = pa.struct(
    dict.fromkeys([*_WORD_COUNTS, *_CHARACTER_COUNTS, *_SHAPE_COUNTS], pa.int64())
)


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes on the value of the SQL expression ``measure``.

    Votes ``FOR`` inside the ``good`` range and ``AGAINST`` outside the ``bearable`` range. Abstains
    between the two ranges and when the value is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    bearable: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        value = F.expr(self.measure)
        negative_vote = F.when(~value.between(*self.bearable), AGAINST)
        return negative_vote.when(value.between(*self.good), FOR).otherwise(ABSTAIN)


# Thresholds similar to the web text filters of Rae et al. (2021).
RULES = (
    Rule("length", "n_words", (20, 100_000), (10, np.inf)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3, 8), (2, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.87, 1), (0.7, 1)),
    Rule("real_words", "try_divide(n_lettered_words, n_words)", (0.9, 1), (0.8, 1)),
    Rule("function_words", "(n_short_words + 1) / (n_words + 2)", (0.15, 1), (0.1, 1)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.2), (0, 0.5)),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", (0, 0.1), (0, 0.3)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.2), (0, 0.3)),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)),
    Rule("echoes", "try_divide(n_echoes, n_words)", (0, 0.1), (0, 0.3)),
)


def _count_character_classes(texts: list[str]) -> list[np.ndarray]:
    """Compute ``_CHARACTER_COUNTS`` and ``_SHAPE_COUNTS`` from a per-character class bitmask."""
    terminated = [f"{text}\n" for text in texts]
    characters = code_points("".join(terminated))
    text_indices = group_indices(terminated)
    distinct_chars = np.flatnonzero(np.bincount(characters))
    predicates = _CHARACTER_COUNTS.values()
    class_bits = {name: 1 << i for i, name in enumerate(_CHARACTER_COUNTS)}
    flag_lookup = np.zeros(distinct_chars[-1] + 1, np.uint8)
    flag_lookup[distinct_chars] = [
        sum(pred(chr(c)) << i for i, pred in enumerate(predicates))
        for c in distinct_chars
    ]
    flags = flag_lookup[characters]
    flag_values = np.arange(1 << len(predicates))
    flag_counts = np.bincount(
        text_indices * len(flag_values) + flags, minlength=len(texts) * len(flag_values)
    )
    counts = [
        flag_counts.reshape(len(texts), -1) @ (flag_values & bit > 0)
        for bit in class_bits.values()
    ]

    word_boundaries = np.flatnonzero(
        np.diff(flags & class_bits["word_chars"] > 0, prepend=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    has_letter = np.bitwise_or.reduceat(flags, starts) & class_bits["n_letters"] > 0
    shape_masks = (has_letter, has_letter & (ends - starts <= _SHORT_WORD_LENGTH))
    return counts + [
        np.bincount(text_indices[starts[mask]], minlength=len(texts))
        for mask in shape_masks
    ]


def _repeated_ngram_mask(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_NGRAM_SIZE] == text_indices[_REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_hashes = combined_hash(
        window_hashes(hashes, _REPEAT_NGRAM_SIZE)[starts], text_indices[starts]
    )
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    mask = np.zeros(len(hashes), bool)
    mask[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return mask


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    encoded = encode_utf8(texts)
    words = [text.split() for text in encoded]
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in encoded]
    hashes = word_hashes(words)
    text_indices = group_indices(words)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    counts = [
        [len(text_words) for text_words in words],
        np.bincount(
            text_indices[_repeated_ngram_mask(hashes, text_indices)],
            minlength=len(texts),
        ),
        np.bincount(text_indices[1:][repeats_previous], minlength=len(texts)),
        [len(text_lines) for text_lines in lines],
        [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        *_count_character_classes(texts.to_pylist()),
    ]
    return pa.StructArray.from_arrays(counts, type=_SIGNALS)


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, computed over the full ``text``. All are 0 for null text.

    - ``n_words``; ``n_echoes``, words that repeat the previous word; ``n_repeat_words``, words in
      5-grams that occur more than once, including the first occurrence.
    - ``n_lettered_words``, words with a letter; ``n_short_words``, those of up to three characters.
    - ``n_lines``, non-blank lines; ``n_dup_lines``, those that duplicate an earlier line.
    - ``word_chars``, the code points in words, and among them ``n_symbols`` (``#*$%&|<>``),
      ``n_letters``, ``n_capitals`` and ``n_exclamations`` (``!?``).
    """
    return with_struct_fields(
        docs, make_blockwise_udf(_compute_signals, _SIGNALS, 1 << 18)("text")
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model over rule votes.

    ``habits[quality, rule, vote + 1]`` is the probability of a rule's vote given a bad (0) or
    good (1) document.
    """

    rules: Sequence[Rule]
    good_share: float
    habits: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad quality for each rule and vote."""
        return np.log(self.habits[1] / self.habits[0])

    def prior(self) -> float:
        """Return the prior log odds of good quality."""
        return logit(self.good_share)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_bad = self.habits[0] * (1 - self.good_share)
        joint_good = self.habits[1] * self.good_share
        correct = joint_good[:, FOR + 1] + joint_bad[:, AGAINST + 1]
        incorrect = joint_good[:, AGAINST + 1] + joint_bad[:, FOR + 1]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def posterior(self) -> Column:
        """Return the probability of good quality given a row's votes."""
        rule_weights = zip(self.rules, self.evidence().tolist())
        log_odds = sum(
            (F.lit(weights)[rule.vote() + 1] for rule, weights in rule_weights),
            F.lit(self.prior()),
        )
        return 1 / (1 + F.exp(-log_odds))


# Pseudocounts (against, abstain, for) for every rule on bad and good documents. They assume rules
# beat chance, which makes the classes identifiable and stabilises the fit on tiny or uniform corpora.
_PRIOR_VOTE_COUNTS = np.array([[3.0, 1.0, 2.0], [0.1, 0.9, 5.0]])


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's vote probabilities without labels, from all rows including duplicates."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    patterns = sorted(signals.groupBy(_rule_votes(rules)).count().collect())
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns], float)
    one_hot_votes = np.eye(3)[votes + 1]
    posterior = np.where((votes == AGAINST).any(axis=1), 0.1, 1.0)
    delta = np.inf
    while delta > 1e-9:
        weights = np.stack([1 - posterior, posterior]) * counts
        vote_counts = (
            np.tensordot(weights, one_hot_votes, 1) + _PRIOR_VOTE_COUNTS[:, None]
        )
        good_share = (weights[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            rules, good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        new_posterior = 1 / (
            1
            + np.exp(-model.prior() - np.tensordot(one_hot_votes, model.evidence(), 2))
        )
        posterior, delta = new_posterior, np.abs(new_posterior - posterior).max(
            initial=0
        )
    return model


def apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``votes`` (in rule order), ``quality_probability`` and ``kept``."""
    probability = model.posterior()
    return signals.withColumns(
        {
            "votes": _rule_votes(model.rules),
            "quality_probability": probability,
            "kept": probability >= threshold,
        }
    )
