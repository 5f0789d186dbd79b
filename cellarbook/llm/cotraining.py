"""Document quality classification with co-training (Blum and Mitchell, 1998).

Two logistic classifiers are trained on different feature views. The *content* view uses hashed
character trigrams of the text. The *metadata* view uses only page-level features: source,
language, size, layout, markup density and compressibility. Both start from the labelled rows.
In each round, every document that one view classifies with high confidence becomes a training
example for the other. Finally, each view is calibrated, and a third regression combines the two.

Pseudo-labelled documents are never collected to the driver. Each task sums the gradient and
curvature of its loss, and only those partial sums are aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.frames import with_struct_fields
from cellarbook.llm.logistic import (
    QuadraticLoss,
    Regression,
    fit_logistic,
    approximate_log_loss,
    logit,
    sigmoid,
)
from cellarbook.llm.text import (
    make_blockwise_udf,
    group_indices,
    encode_utf8,
    window_hashes,
)
from cellarbook.workspace import ScratchTables

THRESHOLD = 0.5

_TRIGRAM_BITS = 8
_CATEGORY_BUCKETS = 32
_PARTIAL_SUMS = 16
_VECTOR = pa.list_(pa.float32())
_SCORES = pa.struct(
    dict.fromkeys(["score", "content_score", "metadata_score"], pa.float64())
)
_NOT_MARKUP = bytes(
    b for b in range(256) if b > 127 or chr(b).isalnum() or chr(b).isspace()
)


class ViewPair[T](NamedTuple):
    """A pair of values, one per feature view."""

    content: T
    metadata: T


def _content_features(texts: list[bytes]) -> np.ndarray:
    """Return the scaled log ratio of each trigram bucket's count to the text's mean count."""
    num_buckets = 1 << _TRIGRAM_BITS
    doc_indices = group_indices(texts)
    trigrams = window_hashes(np.frombuffer(b"".join(texts), np.uint8), 3) >> (
        64 - _TRIGRAM_BITS
    )
    flat_indices = (doc_indices[2:] * num_buckets + trigrams.view(np.int64))[
        doc_indices[:-2] == doc_indices[2:]
    ]
    counts = np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
        -1, num_buckets
    )
    return np.log((counts + 1) / (counts.mean(axis=1, keepdims=True) + 1)) / 4


def _page_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> tuple[float, ...]:
    size = len(text) + 1
    num_lines = text.count(b"\n") + 1
    return (
        np.log(size / 1000),
        np.log(size / num_lines / 200),
        4 * np.log(size / (text.count(b" ") + num_lines) / 6),
        10 * len(text.translate(None, _NOT_MARKUP)) / size,
        4 * np.log(2 * min(len(compressor.compress(text)) / size, 1)),
    )


def _features(texts: pa.Array, *categories: pa.Array) -> ViewPair[np.ndarray]:
    """Build both views. Page statistics are scaled to be near 0 for prose, then split by sign."""
    pages = encode_utf8(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    stats = np.array([_page_statistics(page, compressor) for page in pages]).clip(-8, 8)
    one_hots = [
        np.eye(_CATEGORY_BUCKETS)[category.to_numpy()] / 4 for category in categories
    ]
    metadata = np.hstack([np.maximum(stats, 0), np.minimum(stats, 0), *one_hots])
    return ViewPair(
        _content_features(pages).astype(np.float32), metadata.astype(np.float32)
    )


def _input_columns() -> list[Column]:
    categories = (
        F.pmod(F.xxhash64(name), F.lit(_CATEGORY_BUCKETS))
        for name in ("source", "lang")
    )
    return [F.col("text"), *categories]


def _build_feature_table(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    def featurize(*inputs: pa.Array) -> pa.StructArray:
        views = _features(*inputs)
        vectors = [
            pa.FixedSizeListArray.from_arrays(view.ravel(), view.shape[1])
            for view in views
        ]
        return pa.StructArray.from_arrays(vectors, ViewPair._fields)

    features_udf = make_blockwise_udf(
        featurize, pa.struct(dict.fromkeys(ViewPair._fields, _VECTOR)), 1 << 17
    )
    return docs_df.select(
        features_udf(*_input_columns()).alias("views"), *passthrough_cols
    ).select("views.*", *passthrough_cols)


def _to_feature_matrices(batch: pa.Table | pa.RecordBatch) -> ViewPair[np.ndarray]:
    flattened = (pc.list_flatten(batch[view]).to_numpy() for view in ViewPair._fields)
    return ViewPair(*(values.reshape(len(batch), -1) for values in flattened))


@dataclass(frozen=True)
class _CalibratedClassifier:
    """One view's regression, with a second one that maps its output to calibrated log odds."""

    regression: Regression
    calibration: Regression

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.log_odds(self.regression.log_odds(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """The per-view classifiers and their combiner. Without ``views``, every score is ``base_rate``.

    ``lessons`` records how many pseudo-labels each view received in each round.
    """

    base_rate: float
    views: ViewPair[_CalibratedClassifier] | None = None
    combination: Regression | None = None
    lessons: tuple[ViewPair[int], ...] = ()

    def scores(self, *inputs: pa.Array) -> pa.StructArray:
        """Return the combined and per-view probabilities that each document is of good quality."""
        if self.views is None:
            return pa.StructArray.from_arrays(
                [[self.base_rate] * len(inputs[0])] * 3, type=_SCORES
            )
        logits = [
            classifier.log_odds(x)
            for classifier, x in zip(self.views, _features(*inputs))
        ]
        combined = self.combination.log_odds(np.column_stack(logits))
        return pa.StructArray.from_arrays(
            list(map(sigmoid, [combined, *logits])), type=_SCORES
        )


def _fit_views(
    features: ViewPair[np.ndarray],
    labels: np.ndarray,
    pseudo_losses: ViewPair[QuadraticLoss | None],
) -> tuple[ViewPair[_CalibratedClassifier], Regression]:
    """Fit both classifiers, then calibrate and combine them using out-of-sample predictions."""
    classifiers, calibrated_logits = [], []
    for x, pseudo_loss in zip(features, pseudo_losses):
        regression, held_out_logits = fit_logistic(x, labels, extra=pseudo_loss)
        calibration, _ = fit_logistic(held_out_logits[:, None], labels)
        classifiers.append(_CalibratedClassifier(regression, calibration))
        calibrated_logits.append(calibration.log_odds(held_out_logits[:, None]))
    combiner, _ = fit_logistic(np.column_stack(calibrated_logits), labels)
    return ViewPair(*classifiers), combiner


def _compute_pseudo_label_losses(
    features_df: DataFrame,
    classifiers: ViewPair[_CalibratedClassifier],
    confidence: float,
) -> ViewPair[QuadraticLoss]:
    """Compute each view's loss on the documents that the other view confidently pseudo-labels.

    Only the more confident view provides a label, so views that disagree do not just swap
    predictions.
    """
    min_logit = logit(confidence)

    def compute_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss_sums = {}
        for batch in batches:
            features = _to_feature_matrices(batch)
            logits = [
                classifier.log_odds(x) for classifier, x in zip(classifiers, features)
            ]
            for student, teacher in ((0, 1), (1, 0)):
                is_confident = np.abs(logits[teacher]) > np.maximum(
                    min_logit, np.abs(logits[student])
                )
                pseudo_labels = logits[teacher][is_confident] > 0
                loss = approximate_log_loss(
                    classifiers[student].regression,
                    features[student][is_confident],
                    pseudo_labels,
                )
                loss_sums[student] = loss_sums.get(student, 0) + loss.packed()
        if loss_sums:
            yield pa.record_batch(
                {"view": list(loss_sums), "loss": list(loss_sums.values())}
            )

    def sum_losses(table: pa.Table) -> pa.Table:
        total = sum(loss.values.to_numpy() for loss in table["loss"])
        return pa.table({"view": table["view"][:1], "loss": [total]})

    schema = "view long, loss array<double>"
    salt = F.spark_partition_id() % _PARTIAL_SUMS
    partition_losses_df = features_df.mapInArrow(
        compute_partition_losses, schema
    ).withColumn("lot", salt)
    partial_sums = (
        partition_losses_df.groupBy("view", "lot")
        .applyInArrow(sum_losses, schema)
        .toArrow()
    )
    totals = (
        sum_losses(partial_sums.filter(pc.field("view") == view))["loss"][0]
        for view in (0, 1)
    )
    return ViewPair(
        *(QuadraticLoss.unpack(total.values.to_numpy()) for total in totals)
    )


def fit_quality_model(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    rounds: int = 3,
    confidence: float = 0.95,
    pseudo_weight: float = 0.5,
    max_labelled: int = 10_000,
) -> QualityModel:
    """Co-train on ``text``, ``source`` and ``lang``; ``labelled_df`` also has ``quality``, 0 or 1.

    Uses at most ``max_labelled`` labelled rows, sampled by hash, and all unlabelled rows. The total
    weight of a round's pseudo-labels is capped at ``pseudo_weight`` times that of the true labels,
    so a larger corpus refines the model without overwhelming them. Null labels are ignored. With
    only one class, the model always predicts it; with no labels, it always predicts good quality.
    """
    train_df = labelled_df.select(
        "text", "source", "lang", F.col("quality").cast("double")
    )
    train_df = train_df.dropna(subset="quality").withColumn("draw", F.xxhash64("*"))
    with ScratchTables() as scratch:
        train_features_df = scratch.store(
            _build_feature_table(train_df, "quality", "draw")
        )
        sample = train_features_df.orderBy("draw").limit(max_labelled).toArrow()
        labels = sample["quality"].to_numpy()
        if len(set(labels)) < 2:
            return QualityModel(float(labels[0]) if len(labels) else 1.0)
        features = _to_feature_matrices(sample)
        pseudo_label_counts = []
        classifiers, combiner = _fit_views(features, labels, ViewPair(None, None))
        unlabelled_features_df = scratch.store(_build_feature_table(unlabelled_df))
        for _ in range(0 if unlabelled_features_df.isEmpty() else rounds):
            losses = _compute_pseudo_label_losses(
                unlabelled_features_df, classifiers, confidence
            )
            pseudo_label_counts.append(ViewPair(*(loss.rows for loss in losses)))
            capped_losses = ViewPair(
                *(loss.worth_at_most(pseudo_weight * len(labels)) for loss in losses)
            )
            classifiers, combiner = _fit_views(features, labels, capped_losses)
    return QualityModel(
        float(labels.mean()), classifiers, combiner, tuple(pseudo_label_counts)
    )


def quality_scores(model: QualityModel) -> Column:
    """Return a struct of ``score``, ``content_score`` and ``metadata_score``, each from 0 to 1.

    Reads ``text``, ``source`` and ``lang``. A null text is treated as an empty string, and a null
    source or language as its own category.
    """
    return make_blockwise_udf(model.scores, _SCORES, 1 << 17)(*_input_columns())


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the ``quality_scores`` fields and ``kept`` (``score >= threshold``) without a shuffle."""
    return with_struct_fields(docs_df, quality_scores(model)).withColumn(
        "kept", F.col("score") >= threshold
    )
