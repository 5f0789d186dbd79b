"""Logistic regression on a bounded sample, to which tasks can add the loss of further rows."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_INTERCEPT_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probability that belongs to these log odds."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: float) -> float:
    """The log odds that belong to this probability."""
    return math.log(probability / (1 - probability))


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class Regression:
    """One weight per feature, and the intercept last."""

    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row."""
        return features @ self.weights[:-1] + self.weights[-1]

    def shifted(self, log_odds: float) -> Self:
        """The same regression with so much added to all of its log odds."""
        return type(self)(np.append(self.weights[:-1], self.weights[-1] + log_odds))


@dataclass(frozen=True)
class QuadraticLoss:
    """The loss of ``rows`` rows near some weights: ``w @ curvature @ w / 2 + slope @ w``."""

    rows: int
    slope: np.ndarray
    curvature: np.ndarray

    def packed(self) -> np.ndarray:
        """One vector. The sum of such vectors is the packed loss of all their rows."""
        return np.concatenate([[self.rows], self.slope, self.curvature.ravel()])

    @classmethod
    def unpack(cls, vector: np.ndarray) -> Self:
        """Undo ``packed``."""
        size = math.isqrt(len(vector))
        return cls(
            int(vector[0]), vector[1 : size + 1], vector[size + 1 :].reshape(size, size)
        )

    def worth_at_most(self, rows: float) -> Self:
        """The same loss, scaled down if it is that of more than so many rows."""
        share = min(1.0, rows / max(self.rows, 1))
        return type(self)(self.rows, self.slope * share, self.curvature * share)


def approximate_log_loss(
    regression: Regression, features: np.ndarray, labels: np.ndarray
) -> QuadraticLoss:
    """The log loss of these rows, to second order around the regression's weights."""
    belief = sigmoid(regression.log_odds(features))
    design = _with_intercept(features)
    gradient = design.T @ (belief - labels)
    design *= np.sqrt(belief * (1 - belief))[:, None]
    curvature = design.T @ design
    return QuadraticLoss(
        len(labels), gradient - curvature @ regression.weights, curvature
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, extra: QuadraticLoss | None = None
) -> tuple[Regression, np.ndarray]:
    """Minimise log loss, a ridge penalty and ``extra`` by Newton's method.

    Also returns each row's log odds as they would be had it been left out, by the one-step formula
    of Rad and Maleki (2020), so that no label has to be set aside for calibration.
    """
    size = features.shape[1] + 1
    curvature, slope = np.diag([1.0] * (size - 1) + [_INTERCEPT_PENALTY]), np.zeros(
        size
    )
    if extra is not None:
        curvature, slope = curvature + extra.curvature, extra.slope

    def objective(weights: np.ndarray) -> float:
        odds = Regression(weights).log_odds(features)
        penalty = weights @ curvature @ weights / 2 + slope @ weights
        return np.logaddexp(0, odds).sum() - labels @ odds + penalty

    features, weights, gain = features.astype(float), np.zeros(size), math.inf
    while gain > 1e-4:
        own = approximate_log_loss(Regression(weights), features, labels)
        inverse = np.linalg.inv(own.curvature + curvature)
        step = -inverse @ (own.slope + slope) - weights
        better = min(
            (weights + step * scale for scale in (2, 1, 0.5, 0.1, 0)), key=objective
        )
        weights, gain = better, objective(weights) - objective(better)

    odds = Regression(weights).log_odds(features)
    design = _with_intercept(features)
    belief = sigmoid(odds)
    reach = np.einsum("ij,ij->i", design @ inverse, design)
    leverage = np.minimum(belief * (1 - belief) * reach, 0.99)
    return Regression(weights), odds + (belief - labels) * reach / (1 - leverage)
