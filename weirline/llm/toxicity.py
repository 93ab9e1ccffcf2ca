"""Toxicity scoring with a linear softmax classifier over mean-pooled subword embeddings.

Abuse is typically a few words in a long, otherwise ordinary text, so averaging over all n-grams
would dilute the signal. Only n-grams that are significantly more common in toxic texts get an
embedding; the rest stay zero. The embeddings and softmax layer are then trained jointly. A
misspelling such as "idiottt" is scored through the n-grams it shares with the original word.

Embeddings are averaged per passage, and passage scores are max-pooled in both training and
inference, so one abusive comment counts regardless of page length. Words are deduplicated within
each passage, so repeating a harmless word that resembles an insult does not inflate the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from weirline.llm.learning import Adam, softmax
from weirline.llm.sampling import Sample, SampleLimit, draw_sample, labelled_digests
from weirline.llm.subwords import BagClassifier, NgramBags, Subwords
from weirline.llm.words import map_texts, chunk_texts

TRAINING_LIMIT = SampleLimit(rows=8_000, size=16 << 20)
PASSAGE_WORDS = 512

_SUBWORDS = Subwords(shortest=3, longest=6, bits=21)
_WIDTH, _STEPS, _RATE = 8, 100, 0.05
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
# A predictive n-gram makes up about 1% of its text, so its embedding is scaled up to compensate.
_GAIN = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with one embedding per hash bucket selected by the ``used`` mask."""

    used: np.ndarray
    classifier: BagClassifier

    def score(self, text: str | Column = "text") -> Column:
        """Return the highest toxicity probability across all passages of the text.

        Assumes equal class priors. Null texts and texts without words score 0.
        """
        return map_texts(lambda texts: pa.array(self._score(texts)), text, "double")

    def _score(self, texts: pa.Array) -> np.ndarray:
        bags, text_ids = _SUBWORDS.bags(texts).passages(PASSAGE_WORDS)
        has_words = np.bincount(bags.words.text_of, minlength=len(text_ids)) > 0
        probabilities = softmax(self.classifier.logits(bags.renumbered(self.used)))[
            :, 1
        ]
        return _max_pool(probabilities * has_words, text_ids)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    bound: SampleLimit = TRAINING_LIMIT,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample, capped by ``bound``, of documents labelled 1 (toxic) or 0 (clean).

    Other labels, null ids and null texts are ignored, and duplicate texts count once. If either
    class has no examples, the model scores every text near 0.
    """
    digests = labelled_digests(docs, labels, label, doc_id, text)
    digests = digests.withColumn("label", digests.label.try_cast("int")).filter(
        "label IN (0, 1)"
    )
    return _train(
        draw_sample(docs, digests, bound, seed, text), np.random.default_rng(seed)
    )


def _train(sample: Sample, rng: np.random.Generator) -> ToxicityModel:
    chunks = list(chunk_texts(sample.texts))
    classes = np.split(
        sample.classes, np.cumsum([len(chunk) for chunk in chunks[:-1]], dtype=int)
    )
    counts = np.zeros((2, _SUBWORDS.buckets), np.float32)
    for chunk, targets in zip(chunks, classes, strict=True):
        _count_ngrams(counts, _SUBWORDS.bags(chunk), targets)
    bucket_mask, scale = _select_toxic_ngrams(counts)
    classifier = BagClassifier.untrained(len(scale), _WIDTH, 2, rng)
    if not len(scale):
        classifier.bias[0] = 10
        return ToxicityModel(bucket_mask, classifier)

    raw_passages = (_SUBWORDS.bags(chunk).passages(PASSAGE_WORDS) for chunk in chunks)
    passages = [
        (bags.renumbered(bucket_mask), text_ids) for bags, text_ids in raw_passages
    ]
    class_weights = 0.5 / np.bincount(sample.classes)
    unscaled = np.zeros_like(classifier.embeddings)
    optimizer = Adam([unscaled, classifier.output, classifier.bias], _RATE)
    for _ in range(_STEPS):
        chunk_grads = []
        for (bags, text_ids), targets in zip(passages, classes, strict=True):
            weights = class_weights[targets[text_ids]] * _max_pool_weights(
                classifier.logits(bags), text_ids
            )
            chunk_grads.append(classifier.gradients(bags, targets[text_ids], weights))
        embedding_grad, *softmax_grads = map(sum, zip(*chunk_grads, strict=True))
        optimizer.step([embedding_grad * scale, *softmax_grads])
        classifier.embeddings = unscaled * scale
    return ToxicityModel(bucket_mask, classifier)


def _max_pool(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the maximum passage value per text. Assumes every text has at least one passage."""
    return np.maximum.reduceat(values, np.flatnonzero(np.diff(text_ids, prepend=-1)))


def _max_pool_weights(logits: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Assign each text's full weight to its most toxic passage, splitting it evenly on ties."""
    margins = logits[:, 1] - logits[:, 0]
    is_max = margins == _max_pool(margins, text_ids)[text_ids]
    return is_max / np.bincount(text_ids, is_max)[text_ids]


def _count_ngrams(counts: np.ndarray, bags: NgramBags, classes: np.ndarray) -> None:
    """Add each class's n-gram counts to its row of ``counts``, counting a word once per text."""
    vocab_size = max(len(bags.words.distinct), 1)
    text_ids, word_ids = np.divmod(
        np.unique(bags.words.text_of * vocab_size + bags.words.word_of), vocab_size
    )
    for class_id, class_counts in enumerate(counts):
        doc_freq = np.bincount(
            word_ids[classes[text_ids] == class_id], minlength=vocab_size
        )
        class_counts += np.bincount(
            bags.bucket_of_gram, doc_freq[bags.word_of_gram], len(class_counts)
        )


def _select_toxic_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the buckets that predict toxicity, and a learning rate scale for each."""
    bucket_mask = counts[1] > 0
    if not (bucket_mask.any() and counts[0].any()):
        return np.zeros_like(bucket_mask), np.zeros((0, 1))
    priors = counts.sum(axis=1, keepdims=True, dtype=float) / counts.sum(dtype=float)
    observed = counts[:, bucket_mask].astype(float)
    g_stat = 2 * (
        observed * np.log((observed + 1e-9) / (observed.sum(axis=0) * priors))
    ).sum(axis=0)
    log_clean, log_toxic = np.log(observed / priors + 4)
    is_predictive = (g_stat > _SIGNIFICANCE_THRESHOLD) & (log_toxic > log_clean)
    bucket_mask[bucket_mask] = is_predictive
    importance = (log_toxic - log_clean)[is_predictive] * np.sqrt(g_stat[is_predictive])
    top_mean = np.sort(importance)[-20:].mean() if len(importance) else 1.0
    return bucket_mask, _GAIN * importance[:, None] / top_mean
