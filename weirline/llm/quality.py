"""A quality classifier trained without negative examples, using positive-unlabelled (PU) learning.

Web text mixes high-quality (positive) and low-quality (negative) documents. Given trusted positives
and the fraction of positives in the corpus (the class prior), the loss on negatives can be
estimated by subtraction. The model minimises that unbiased risk with a non-negativity correction,
as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior
comes from best bin estimation, as in Garg et al., "Mixture Proportion Estimation and PU Learning"
(2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.llm.learning import Adam, sigmoid
from weirline.llm.quality_signals import compute_quality_signals
from weirline.llm.sampling import collect_stratified_sample
from weirline.llm.skew import uniform
from weirline.llm.words import map_texts
from weirline.storage import materialize

MAX_TRAINING_ROWS = 20_000

_STEPS, _RATE, _DECAY = 400, 0.3, 2e-5
# Class prior used for the initial ranking of the corpus, then replaced by the estimated prior.
_INITIAL_PRIOR = 0.8
_PRIOR_RANGE = (0.05, 0.99)
_BINS = 1_000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``compute_quality_signals`` features, with its assumed class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: str | Column = "text") -> Column:
        """Score the full text from 0 to 1 by how closely it resembles the trusted documents.

        Null, empty or whitespace-only text scores 0.
        """
        return map_texts(lambda texts: pa.array(self._score(texts)), text, "double")

    def _score(self, texts: pa.Array) -> np.ndarray:
        is_blank = pc.or_(pc.utf8_is_space(texts), pc.equal(texts, "")).fill_null(True)
        scores = sigmoid(compute_quality_signals(texts) @ self.weights + self.bias)
        return scores * ~is_blank.to_numpy(zero_copy_only=False)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    prior: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train a model with the ids in ``trusted`` as positives and all of ``docs`` as unlabelled.

    Training uses the signals of at most ``max_rows`` documents from each set; no text is collected
    to the driver. If ``prior`` is not given, it is estimated from the scores of all documents.
    Null ids are never trusted. With no trusted documents the classes cannot be separated, so every
    non-blank text scores close to 1.
    """
    signals = map_texts(_compute_signal_arrays, text, "array<float>").alias("signals")
    trusted_ids = trusted.select(
        column(doc_id).alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    signals_df = docs.select(column(doc_id).alias("id"), signals).join(
        trusted_ids, "id", "left"
    )
    signals_df = materialize(signals_df.fillna(False, "trusted"), "quality-signals")

    positive, unlabelled = (
        _sample_signals(df, max_rows, seed)
        for df in (signals_df.filter("trusted"), signals_df)
    )
    if not len(positive):
        return QualityModel(np.zeros(positive.shape[1]), 10.0, 1.0)
    if prior is None:
        prior = _estimate_prior(
            signals_df, _minimise_risk(positive, unlabelled, _INITIAL_PRIOR), max_rows
        )
    return _minimise_risk(positive, unlabelled, prior)


def _minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise ``prior * positive risk + max(0, estimated negative risk)`` with the sigmoid loss.

    An estimate below zero means the model has started to overfit the sample, so that step uses
    gradient ascent on the estimate instead.
    """
    positive_mean = positive.mean(axis=0)
    positive, unlabelled = (
        _add_intercept(features - positive_mean) for features in (positive, unlabelled)
    )
    weights = np.zeros(positive.shape[1])
    optimizer = Adam([weights], _RATE)
    for optimizer.rate in np.linspace(_RATE, 0, _STEPS, endpoint=False):
        positive_loss, positive_grad = _sigmoid_loss_and_gradient(positive, weights)
        unlabelled_loss, unlabelled_grad = _sigmoid_loss_and_gradient(
            unlabelled, weights
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_loss - prior * positive_loss < 0:
            negative_grad = -negative_grad
        optimizer.step([negative_grad - prior * positive_grad + _DECAY * weights])
    return QualityModel(
        weights[:-1], float(weights[-1] - positive_mean @ weights[:-1]), prior
    )


def _sigmoid_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient, treating every row as a negative example."""
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _estimate_prior(signals_df: DataFrame, model: QualityModel, max_rows: int) -> float:
    """Estimate the class prior using best bin estimation.

    Above some score threshold nearly all documents are positive, so the prior is the fraction of
    all documents above it divided by the fraction of trusted documents above it. The threshold
    that minimises the upper confidence bound on this ratio is used.

    Overestimating the prior forces false positives, while underestimating it does little harm, so
    the estimate is reduced by two standard errors.
    """
    weighted = F.zip_with("signals", F.lit(model.weights.tolist()), lambda x, w: x * w)
    logit = F.aggregate(weighted, F.lit(model.bias), lambda acc, x: acc + x)
    bins = signals_df.groupBy(F.floor(_BINS * F.tanh(logit / 8)).alias("bin"))
    bin_counts = bins.agg(F.count("*"), F.count_if("trusted")).collect()
    tail_counts = np.cumsum(
        [row[1:] for row in sorted(bin_counts, reverse=True)], axis=0
    )
    overall_fraction, trusted_fraction = (tail_counts / tail_counts[-1]).T
    margin = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin(
        (overall_fraction + margin) / np.maximum(trusted_fraction, 1e-9)
    )
    prior = np.clip(
        overall_fraction[best_bin] / trusted_fraction[best_bin], *_PRIOR_RANGE
    )
    std_error = np.sqrt(prior * (1 - prior) / min(tail_counts[-1, 1], max_rows))
    return float(max(prior - 2 * std_error, prior / 2))


def _sample_signals(signals_df: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    sample = collect_stratified_sample(
        signals_df, uniform(seed, "id", "signals") * signals_df.count(), max_rows
    )
    values = sample["signals"].combine_chunks().flatten().to_numpy().astype(float)
    return values.reshape(-1, compute_quality_signals(pa.array([""])).shape[1])


def _compute_signal_arrays(texts: pa.Array) -> pa.ListArray:
    signals = compute_quality_signals(texts).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * signals.shape[1], signals.ravel()
    )


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
