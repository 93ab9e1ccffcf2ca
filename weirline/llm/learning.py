"""Optimization and calibration utilities shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 61)


class Adam:
    """Adam optimizer with momentum and per-weight step sizes. Updates weights in place."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(array) for array in weights]
        self._squares = [np.zeros_like(array) for array in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, gradient, first_moment, second_moment in zip(
            self.weights, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits, one row per example, to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the gradient of each example's cross-entropy loss with respect to its logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(classes)), classes] -= 1
    return gradient


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that minimizes held-out log loss, or 1 if there are no examples."""

    def log_loss(temperature: float) -> float:
        true_class_probs = softmax(logits / temperature)[
            np.arange(len(classes)), classes
        ]
        return -np.log(true_class_probs + 1e-12).sum()

    return float(min(_TEMPERATURES, key=log_loss)) if len(classes) else 1.0


def fit_confidence_threshold(
    confidence: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold at which accepted predictions reach ``precision``.

    Return 1 if no threshold achieves it, and 0 if there are no predictions.
    """
    order = np.argsort(-confidence, kind="stable")
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return (
        float(confidence[order][meets_precision].min(initial=1.0))
        if len(order)
        else 0.0
    )
