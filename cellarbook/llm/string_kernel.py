"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a Nystroem-approximated kernel SVM."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np

from cellarbook.llm.text import code_points, combined_hash, group_indices, run_starts

# Number of bits used to hash subsequences into feature indices.
_FEATURE_BITS = 20
_GAP_BITS = 4
_WORDS_PER_BATCH = 512
_POINTS_PER_BATCH = 2048


class _SparseFeatures(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format, one per word."""

    words: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity over subsequences of ``length`` characters, including word boundaries.

    A subsequence may skip up to ``max_gap`` characters, and each skipped character multiplies its
    weight by ``decay``. This makes the kernel robust to character insertions.
    """

    length: int = 3
    max_gap: int = 3
    decay: float = 0.8

    def _features(self, words: Sequence[str]) -> _SparseFeatures:
        padded_words = [f"<{word}>" for word in words]
        chars = code_points("".join(padded_words)).astype(np.uint64)
        word_indices = group_indices(padded_words)
        packed_keys = []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            count = max(len(chars) - offsets[-1], 0)
            hashes = combined_hash(
                *(chars[offset : offset + count] for offset in (0, *offsets))
            )
            keys = word_indices[:count] << _FEATURE_BITS | (
                hashes >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            gaps = offsets[-1] + 1 - self.length
            packed_keys.append(
                (keys << _GAP_BITS | gaps)[
                    word_indices[:count] == word_indices[offsets[-1] :]
                ]
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        weights = (self.decay ** np.arange(self.max_gap + 1))[
            sorted_keys & ((1 << _GAP_BITS) - 1)
        ]
        starts = run_starts(sorted_keys >> _GAP_BITS)
        keys = sorted_keys[starts] >> _GAP_BITS
        values = np.add.reduceat(weights, starts)
        rows = keys >> _FEATURE_BITS
        norms = np.sqrt(np.bincount(rows, values * values))
        return _SparseFeatures(
            rows, keys & ((1 << _FEATURE_BITS) - 1), values / norms[rows]
        )

    def _in_steps(self, words: Sequence[str]) -> Iterator[tuple[int, _SparseFeatures]]:
        return (
            (len(batch), self._features(batch))
            for batch in batched(words, _WORDS_PER_BATCH)
        )

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        basis = self._features(landmarks)
        basis = _SparseFeatures(
            *(field[np.argsort(basis.subsequences)] for field in basis)
        )
        blocks = []
        for batch_size, features in self._in_steps(words):
            starts = np.searchsorted(basis.subsequences, features.subsequences, "left")
            match_counts = (
                np.searchsorted(basis.subsequences, features.subsequences, "right")
                - starts
            )
            left = np.repeat(np.arange(len(starts)), match_counts)
            right = (
                np.arange(len(left))
                + (starts - np.cumsum(match_counts) + match_counts)[left]
            )
            flat_indices = features.words[left] * len(landmarks) + basis.words[right]
            products = features.values[left] * basis.values[right]
            blocks.append(
                np.bincount(
                    flat_indices, products, batch_size * len(landmarks)
                ).reshape(batch_size, -1)
            )
        return np.vstack(blocks)

    def fold(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to one weight per subsequence, for use in ``evaluate``."""
        word_indices, subsequences, values = self._features(landmarks)
        weights = np.bincount(
            subsequences, values * coefficients[word_indices], 1 << _FEATURE_BITS
        )
        return weights.astype(np.float32)

    def evaluate(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``gram(words, landmarks) @ coefficients`` in time independent of landmark count."""
        batch_scores = [
            np.bincount(
                features.words,
                features.values * weights[features.subsequences],
                batch_size,
            )
            for batch_size, features in self._in_steps(words)
        ]
        return np.concatenate([np.zeros(0), *batch_scores])


@dataclass(frozen=True)
class KernelSVM:
    """Binary word classifier. Margins are roughly >= 1 for one class and <= -1 for the other."""

    kernel: SubsequenceKernel
    folded: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the decision function value for each word."""
        return self.kernel.evaluate(words, self.folded) + self.bias


def _solve_primal_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Chapelle, 2007)."""

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(features.dtype)), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_loss(weights) ** 2

    weights, sqrt_costs = np.zeros(features.shape[1]), np.sqrt(costs)
    while True:
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for support_indices in map(
            list, batched(np.flatnonzero(hinge_loss(weights)), _POINTS_PER_BATCH)
        ):
            scaled = features[support_indices] * sqrt_costs[support_indices, None]
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (sqrt_costs[support_indices] * labels[support_indices])
        step = np.linalg.solve(hessian, rhs) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(next_weights) > 0.999 * objective(weights):
            return next_weights
        weights = next_weights


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelSVM:
    """Train an SVM in the Nystroem feature space spanned by ``landmarks``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    # The last feature is a constant 1, so its weight is the bias.
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(words), _POINTS_PER_BATCH):
        batch = slice(start, start + _POINTS_PER_BATCH)
        features[batch, :-1] = kernel.gram(words[batch], landmarks) @ whitening
    weights = _solve_primal_svm(features, labels, costs)
    return KernelSVM(
        kernel, kernel.fold(landmarks, whitening @ weights[:-1]), weights[-1]
    )
