"""Toxicity classification with a subsequence-kernel SVM trained on labelled sentences.

A single insult makes a sentence toxic regardless of its length, so each sentence is modelled as a
bag of words whose margin is the maximum word margin (the multiple-instance SVM of Andrews et al.,
2002). Every word in a clean sentence must be classified as clean, and one word in each toxic
sentence, its witness, as toxic. Spark counts the words and selects the witnesses; the SVM is fitted
on distinct words. A word's margin is the maximum over its spelling variants (see ``readings``), and
a document's score is a logistic function of its top-k margins, regardless of their position.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.logistic import Regression, fit_logistic, logit, sigmoid
from cellarbook.llm.readings import SplitWordMatcher, WordBatch
from cellarbook.llm.string_kernel import KernelSVM, SubsequenceKernel, fit_kernel_svm
from cellarbook.llm.text import make_blockwise_udf
from cellarbook.operators.joins import lookup_join
from cellarbook.workspace import ScratchTables, materialize, repartition_for_parallelism

THRESHOLD = 0.3

_SENTENCE_END = r"\n|(?<=\p{L}\p{L}[.!?]) "

# Sentences longer than this are split into chunks that are treated as separate sentences.
_SENTENCE_PART = r"(?s).{1,500}\S*"

# Assumed fraction of texts containing an insult that are toxic. The rest allows for label noise.
_INSULT_PRECISION = 0.98

# A word needs this much evidence to flag its sentence, unless another exceeds it by this factor.
_MIN_EVIDENCE = 0.75
_EXPLAIN_AWAY_FACTOR = 10

# High support means this many sentences, or a quarter of the most frequent insult's count.
_HIGH_SUPPORT_THRESHOLD = 30
_OBFUSCATIONS_PER_INSULT = 12

# Words with more characters than this (e.g. in scripts without spaces) are scored in chunks.
_WINDOW_WORDS = 256

_STEM_LENGTHS = range(4, 9)
_MAX_TRAINING_WORD_LENGTH = 64
_MINING_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 1500

# Use large blocks, since each distinct word is scored only once per block.
_BLOCK_BYTES = 16 << 20

# Number of top margins used to score a text. An uncalibrated model uses only the largest.
_TOP_K_MARGINS = 3
_SIGMOID_SLOPE = 5.0
_UNCALIBRATED = Regression(np.array([_SIGMOID_SLOPE] + [0.0] * _TOP_K_MARGINS))


def _normalized_words(text: Column | str) -> Column:
    """Split ``text`` into words, using the same normalization as scoring."""
    return make_blockwise_udf(
        lambda texts: WordBatch(texts).by_text(), pa.list_(pa.string())
    )(text)


def _word_counts(bags: DataFrame) -> DataFrame:
    """Return the number of clean bags containing each word and its ``support`` in toxic bags.

    Near duplicates of a toxic text repeat harmless words in the same context, whereas insults
    appear in many contexts. Support is therefore the number of distinct contexts (previous and next
    word), discounted by how often they repeat.
    """
    clean_words = bags.where(~F.col("toxic")).select(
        F.explode(F.array_distinct("words")).alias("word"), F.lit(1).alias("clean")
    )
    previous_words = F.concat(F.array(F.lit("")), "words")
    next_words = F.slice("words", 2, F.size("words"))
    trigrams = F.arrays_zip(F.col("words").alias("word"), previous_words, next_words)
    toxic_trigrams = bags.where("toxic").select(
        F.xxhash64("words").alias("bag"), trigrams.alias("triples")
    )
    context_counts = (
        toxic_trigrams.select("bag", F.explode("triples").alias("triple"))
        .groupBy("bag", "triple.word")
        .agg(F.min(F.xxhash64("triple")).alias("surrounding"))
        .groupBy("word", "surrounding")
        .agg(F.count("*").alias("toxic"))
    )
    counts = clean_words.unionByName(context_counts, allowMissingColumns=True)
    support = F.try_divide(F.count("surrounding") ** 2, F.sum("toxic"))
    return (
        counts.where(F.length("word").between(1, _MAX_TRAINING_WORD_LENGTH))
        .groupBy("word")
        .agg(
            F.count("clean").alias("clean"),
            F.coalesce(support, F.lit(0.0)).alias("support"),
        )
    )


def _find_candidate_insults(counts: DataFrame) -> DataFrame:
    """Return the words associated with toxic bags, with their ``evidence``.

    Evidence is a log-likelihood ratio, scaled so that the maximum expected by chance is about 1.
    Rare words inherit the evidence of their stem, pooled over all words with the same prefix.
    """
    total_support, total_clean, vocab_size = counts.agg(
        F.sum("support"), F.sum("clean"), F.count("*")
    ).first()
    base_rate = ((total_support or 0) + 1) / (
        (total_support or 0) + (total_clean or 0) + 2
    )
    toxic_weight = np.log(_INSULT_PRECISION / min(base_rate, 0.9))
    clean_weight = np.log((1 - _INSULT_PRECISION) / max(1 - base_rate, 0.1))
    log_ratio = F.col("support") * float(toxic_weight) + F.col("clean") * float(
        clean_weight
    )
    stems = (
        F.when(
            F.length("word") > length,
            F.concat(F.left("word", F.lit(length)), F.lit("-")),
        )
        for length in _STEM_LENGTHS
    )
    form = F.explode(F.array_compact(F.array("word", *stems))).alias("form")
    word_forms = counts.select("word", log_ratio.alias("ratio"), form)
    toxic_forms = (
        word_forms.groupBy("form")
        .agg(F.sum("ratio").alias("pooled"))
        .where(F.col("pooled") > 0)
    )
    evidence = F.max("pooled") / float(np.log(vocab_size + 2))
    candidates = lookup_join(
        word_forms.where(F.col("ratio") > 0), toxic_forms, ["form"]
    )
    return candidates.groupBy("word").agg(evidence.alias("evidence"))


def _build_word_bags(labelled_texts: DataFrame) -> DataFrame:
    valid_rows = labelled_texts.dropna(subset=["text", "toxic"])
    distinct_rows = valid_rows.select("text", F.col("toxic").cast("boolean")).distinct()
    return repartition_for_parallelism(distinct_rows).withColumn(
        "words", _normalized_words("text")
    )


def label_sentences(labelled_docs: DataFrame) -> DataFrame:
    """Convert document-level ``text`` and ``toxic`` rows into sentence-level rows.

    All sentences in a clean document are clean. A sentence in a toxic document is toxic if one of
    its words is significantly associated with toxic documents, unless a word with much stronger
    evidence elsewhere in the document explains the label. The remaining sentences have no known
    label and are dropped.
    """
    with ScratchTables() as scratch:
        bags = scratch.store(_build_word_bags(labelled_docs))
        candidates = _find_candidate_insults(scratch.store(_word_counts(bags)))
        insults = scratch.store(candidates.where(F.col("evidence") > _MIN_EVIDENCE))
        sentences = bags.select(
            F.xxhash64("text").alias("document"),
            F.explode(F.split("text", _SENTENCE_END)).alias("text"),
            "toxic",
        ).withColumn(
            "text", F.explode(F.regexp_extract_all("text", F.lit(_SENTENCE_PART), 0))
        )
        occurrences = sentences.where("toxic").withColumn(
            "word", F.explode(_normalized_words("text"))
        )
        max_evidence = F.max("evidence").over(Window.partitionBy("document"))
        with_evidence = lookup_join(occurrences, insults, ["word"]).withColumn(
            "strongest", max_evidence
        )
        toxic_sentences = with_evidence.where(
            F.col("evidence") * _EXPLAIN_AWAY_FACTOR >= F.col("strongest")
        )
        labelled_sentences = (
            toxic_sentences.select(sentences.columns)
            .distinct()
            .union(sentences.where(~F.col("toxic")))
        )
        return materialize(labelled_sentences.drop("document"))


def _generate_obfuscations(insult_counts: dict[str, int]) -> dict[str, int]:
    """Generate insults with an underscore inserted, to make the SVM robust to extra characters.

    Only high-support insults are augmented, since uncertain ones would cause false positives.
    """
    min_support = min(_HIGH_SUPPORT_THRESHOLD, max(insult_counts.values()) / 4)
    return {
        f"{word[:i]}_{word[i:]}": count
        for word, count in insult_counts.items()
        if count >= min_support
        for i in range(1, len(word), math.ceil(len(word) / _OBFUSCATIONS_PER_INSULT))
    }


def _fit_with_hard_negatives(
    kernel: SubsequenceKernel,
    insult_counts: dict[str, int],
    clean_counts: dict[str, int],
    num_landmarks: int,
    cost: float,
) -> KernelSVM:
    """Fit the SVM using hard negative mining.

    Starts with the clean words most similar to the insults, then adds the highest-scoring clean
    words in each round. Errors on frequent words are penalized more heavily.
    """
    svm = KernelSVM(
        kernel, kernel.fold(list(insult_counts), np.ones(len(insult_counts))), -1.0
    )
    if not insult_counts:
        return svm
    positives = _generate_obfuscations(insult_counts) | insult_counts
    vocabulary = list(clean_counts)
    hard_negatives = {"": 1}
    for _ in range(_MINING_ROUNDS):
        top_indices = np.argsort(-svm.margins(vocabulary), kind="stable")[
            :_CLEAN_WORDS_PER_ROUND
        ]
        hard_negatives |= {
            vocabulary[i]: clean_counts[vocabulary[i]] for i in top_indices
        }
        landmark_words = [*list(insult_counts)[: num_landmarks // 2], *hard_negatives][
            :num_landmarks
        ]
        labels = np.repeat([1.0, -1.0], [len(positives), len(hard_negatives)])
        costs = cost * np.sqrt([*positives.values(), *hard_negatives.values()])
        svm = fit_kernel_svm(
            kernel, [*positives, *hard_negatives], labels, costs, landmark_words
        )
    return svm


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM, its probability calibration, and a matcher for insults split by spaces."""

    machine: KernelSVM
    calibration: Regression
    splicer: SplitWordMatcher

    def _margins(self, variants: pa.Array) -> np.ndarray:
        """Return the margin of each spelling variant, scoring each distinct value only once."""
        encoded = variants.dictionary_encode()
        distinct = encoded.dictionary
        is_short = pc.utf8_length(distinct).to_numpy() <= _WINDOW_WORDS
        margins = np.zeros(len(distinct), np.float32)
        margins[is_short] = self.machine.margins(distinct.filter(is_short).to_pylist())
        for i in np.flatnonzero(~is_short):
            word = distinct[i].as_py()
            chunks = [
                word[start : start + _WINDOW_WORDS]
                for start in range(0, len(word), _WINDOW_WORDS)
            ]
            margins[i] = self.machine.margins(chunks).max()
        return margins[encoded.indices.to_numpy()]

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return the top-k word margins of each text in descending order, clipped to [-1, 1]."""
        words = WordBatch(texts)
        spelling_indices, variants = words.readings()
        spelling_margins = np.full(len(words.spellings), -1, np.float32)
        np.maximum.at(spelling_margins, spelling_indices, self._margins(variants))
        word_margins = spelling_margins[words.codes]
        for starts, joined_words in (words.spelled_out(), *self.splicer.find(words)):
            np.maximum.at(word_margins, starts, self._margins(joined_words))
        word_indices = np.flatnonzero(word_margins > -1)
        text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
        margins = word_margins[word_indices]
        margins = margins[np.lexsort((-margins, text_indices))]
        ranks = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        top_margins = np.full((len(texts), _TOP_K_MARGINS), -1.0)
        is_top_k = ranks < _TOP_K_MARGINS
        top_margins[text_indices[is_top_k], ranks[is_top_k]] = np.minimum(
            margins[is_top_k], 1
        )
        return top_margins

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, at least 0.5 if any word has a margin >= 1."""
        top_margins = self.worst_margins(texts)
        min_log_odds = _SIGMOID_SLOPE * (top_margins[:, 0] - 1)
        return pa.array(
            sigmoid(np.maximum(self.calibration.log_odds(top_margins), min_log_odds))
        )


def fit_toxicity_model(
    sentences: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    num_landmarks: int = 768,
    cost: float = 10.0,
    max_insults: int = 1000,
    max_clean_words: int = 200_000,
) -> ToxicityModel:
    """Train on ``text`` and ``toxic``, dropping duplicates and rows where either column is null.

    Word counts cover all sentences. The SVM is then fitted on the ``max_insults`` most frequent
    witnesses and the ``max_clean_words`` most frequent clean words. If there are no toxic
    sentences, the model classifies everything as clean.
    """
    with ScratchTables() as scratch:
        bags = scratch.store(_build_word_bags(sentences).drop("text"))
        counts = scratch.store(_word_counts(bags))
        toxic_bags = bags.where("toxic").select(
            F.xxhash64("words").alias("bag"), "words"
        )
        occurrences = toxic_bags.select(
            "bag", F.explode(F.array_distinct("words")).alias("word")
        )
        witnesses = (
            lookup_join(occurrences, _find_candidate_insults(counts), ["word"])
            .groupBy("bag")
            .agg(F.max(F.struct("evidence", "word")).word.alias("word"))
            .groupBy("word")
            .count()
        )
        insult_counts = dict(
            witnesses.orderBy(F.desc("count"), "word").limit(max_insults).collect()
        )
        ranked_clean_words = counts.where(F.col("clean") > 0).orderBy(
            F.desc("clean"), F.xxhash64("word")
        )
        top_clean_words = (
            ranked_clean_words.limit(max_clean_words).select("word", "clean").toArrow()
        )
    clean_counts = dict(zip(*top_clean_words.to_pydict().values()))
    svm = _fit_with_hard_negatives(
        kernel, insult_counts, clean_counts, num_landmarks, cost
    )
    return ToxicityModel(
        svm, _UNCALIBRATED, SplitWordMatcher.of(insult_counts, clean_counts)
    )


def calibrate(
    model: ToxicityModel,
    labelled_texts: DataFrame,
    toxic_prior: float | None = None,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Calibrate the top-k margins to probabilities on up to ``max_rows`` of ``text`` and ``toxic``.

    Calibration lets a single borderline word score lower than several. If the sample is stratified
    by class, pass the fraction of toxic texts in the corpus as ``toxic_prior``. The model is
    returned unchanged if either class has fewer than 20 rows.
    """

    def compute_top_margins(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.worst_margins(texts)))

    top_margins = make_blockwise_udf(
        compute_top_margins, pa.list_(pa.float64()), _BLOCK_BYTES
    )("text")
    examples = labelled_texts.dropna(subset=["text", "toxic"]).select(
        F.xxhash64("text").alias("draw"),
        F.col("toxic").cast("int"),
        top_margins.alias("worst"),
    )
    with ScratchTables() as scratch:
        sample = (
            scratch.store(examples).orderBy("draw", "toxic").limit(max_rows).collect()
        )
    labels = np.array([row.toxic for row in sample], int)
    if np.bincount(labels, minlength=2).min() < 20:
        return model
    calibration, _ = fit_logistic(np.array([row.worst for row in sample]), labels)
    if toxic_prior is not None:
        calibration = calibration.shifted(logit(toxic_prior) - logit(labels.mean()))
    return replace(model, calibration=calibration)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score the toxicity of the full text from 0 to 1. Null and empty texts score as fully clean."""
    return make_blockwise_udf(model.scores, pa.float64(), _BLOCK_BYTES)(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) columns without a shuffle."""
    scored_docs = docs.withColumn("score", toxicity_score("text", model))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
