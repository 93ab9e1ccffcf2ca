"""Language identification from averaged subword embeddings, with calibrated rejection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from weirline.functions.names import column
from weirline.llm.learning import fit_temperature, fit_confidence_threshold, softmax
from weirline.llm.sampling import Sample, SampleLimit, draw_sample, text_digests
from weirline.llm.subwords import BagClassifier, NgramBags, Subwords
from weirline.llm.words import map_texts, chunk_texts

UNDETERMINED = "und"
TRAINING_LIMIT = SampleLimit(rows=4_000, size=4 << 20)

_SUBWORDS = Subwords(shortest=1, longest=4, bits=18)
_WIDTH, _STEPS, _BATCH, _RATE = 16, 800, 32, 1.0
# The model is trained and calibrated on passages of 1 to this many words.
_MAX_PASSAGE_WORDS = 64
_CALIBRATION_EVERY = 8
_CALIBRATION_PASSAGES = 4_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with confidence and n-gram coverage thresholds for its predictions.

    ``familiar`` is a mask of the hash buckets seen in the training texts.
    """

    languages: list[str]
    logits: Callable[[NgramBags], np.ndarray]
    familiar: np.ndarray
    temperature: float
    least_score: float
    least_familiarity: float

    def identify(self, text: str | Column = "text") -> Column:
        """Classify a whole text as a struct of ``lang``, calibrated ``score`` and ``rejected``.

        A prediction is rejected if its score is too low, or if too few of the text's n-grams were
        seen in training, as with an unknown script. Text that is null or has no letters is
        rejected as ``und`` with score 0, as is every text if the model has no languages.
        """
        return map_texts(
            self._identify, text, "lang string, score double, rejected boolean"
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        bags = _SUBWORDS.bags(texts)
        probs = softmax(self.logits(bags) / self.temperature)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        is_classifiable = has_letter & bool(self.languages)
        labels = pa.array([UNDETERMINED, *self.languages])
        score = probs.max(axis=1) * is_classifiable
        has_coverage = _ngram_coverage(bags, self.familiar) >= self.least_familiarity
        rejected = ~(is_classifiable & has_coverage & (score >= self.least_score))
        fields = [
            labels.take((probs.argmax(axis=1) + 1) * is_classifiable),
            score,
            rejected,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])


def fit_language_model(
    docs: DataFrame,
    *,
    lang: str = "lang",
    text: str = "text",
    precision: float = 0.99,
    sample_limit: SampleLimit = TRAINING_LIMIT,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier with SGD on a document sample capped at ``sample_limit``.

    Rows with a null language or no text are ignored, and identical texts are deduplicated. One
    text in eight is held out to calibrate the scores and to choose the confidence threshold at
    which accepted predictions on held-out passages reach the target ``precision``.
    """
    digests = text_digests(docs, column(lang).cast("string"), text)
    sample = draw_sample(docs, digests, sample_limit, seed, text)
    rng = np.random.default_rng(seed)
    num_classes = max(len(sample.labels), 1)
    classifier = BagClassifier.untrained(_SUBWORDS.buckets, _WIDTH, num_classes, rng)
    seen_buckets = np.zeros(_SUBWORDS.buckets, bool)
    if not sample.labels:
        return LanguageModel([], classifier.frozen(), seen_buckets, 1.0, 1.0, 1.0)

    is_holdout = (
        _rank_in_class(sample.classes) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    )
    _train_sgd(classifier, _PassageSampler(sample, ~is_holdout, rng))
    for chunk in chunk_texts(sample.texts.filter(~is_holdout)):
        seen_buckets[_SUBWORDS.bags(chunk).bucket_of_gram] = True

    calibration_sampler = _PassageSampler(
        sample, is_holdout if is_holdout.any() else ~is_holdout, rng
    )
    bags, true_classes = calibration_sampler.draw(_CALIBRATION_PASSAGES)
    logits = classifier.logits(bags)
    temperature = fit_temperature(logits, true_classes)
    score = softmax(logits / temperature).max(axis=1)
    is_correct = logits.argmax(axis=1) == true_classes
    # Set the coverage threshold halfway between atypical text in a known language and the
    # coverage expected from hash collisions alone.
    low_coverage = np.quantile(_ngram_coverage(bags, seen_buckets), 1 - precision)
    thresholds = (
        fit_confidence_threshold(score, is_correct, precision),
        float(low_coverage + seen_buckets.mean()) / 2,
    )
    return LanguageModel(
        sample.labels, classifier.frozen(), seen_buckets, temperature, *thresholds
    )


class _PassageSampler:
    """Sample random word spans from a subset of texts, balanced across languages.

    Whole documents are too easy to classify to train a model that generalizes to short texts.
    """

    def __init__(self, sample: Sample, mask: np.ndarray, rng: np.random.Generator):
        word_lists = pc.utf8_split_whitespace(sample.texts.filter(mask))
        self._words = word_lists.values
        self._bounds = word_lists.offsets.to_numpy()
        self._classes = sample.classes[mask]
        self._random = rng
        inverse_frequency = 1 / np.bincount(self._classes)[self._classes]
        self._chances = inverse_frequency / inverse_frequency.sum()

    def draw(self, count: int) -> tuple[NgramBags, np.ndarray]:
        text_idx = self._random.choice(len(self._classes), count, p=self._chances)
        text_starts = self._bounds[text_idx]
        text_ends = self._bounds[text_idx + 1]
        target_lengths = np.rint(
            _MAX_PASSAGE_WORDS ** self._random.random(count)
        ).astype(int)
        lengths = np.minimum(target_lengths, text_ends - text_starts)
        starts = self._random.integers(text_starts, text_ends - lengths, endpoint=True)
        offsets = np.append(0, np.cumsum(lengths))
        word_idx = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        passages = pa.ListArray.from_arrays(offsets, self._words.take(word_idx))
        return _SUBWORDS.bags(pc.binary_join(passages, " ")), self._classes[text_idx]


def _train_sgd(classifier: BagClassifier, sampler: _PassageSampler) -> None:
    """Run mini-batch SGD with learning rate decay, updating only the embeddings in each batch."""
    for learning_rate in np.linspace(_RATE, 0, _STEPS, endpoint=False):
        bags, classes = sampler.draw(_BATCH)
        buckets, local_idx = np.unique(bags.bucket_of_gram, return_inverse=True)
        batch_model = BagClassifier(
            classifier.embeddings[buckets], classifier.output, classifier.bias
        )
        embeddings_grad, output_grad, bias_grad = batch_model.gradients(
            bags._replace(bucket_of_gram=local_idx), classes, np.ones(_BATCH)
        )
        classifier.embeddings[buckets] -= learning_rate * embeddings_grad
        classifier.output -= learning_rate * output_grad / _BATCH
        classifier.bias -= learning_rate * bias_grad / _BATCH


def _ngram_coverage(bags: NgramBags, seen_buckets: np.ndarray) -> np.ndarray:
    return bags.average(seen_buckets[:, None])[:, 0]


def _rank_in_class(classes: np.ndarray) -> np.ndarray:
    order = np.argsort(classes, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(
        classes[order], classes[order]
    )
    return ranks
