"""Licence notice detection using a paragraph classifier verified by template matching.

A logistic regression over sparse word 1- to 3-grams labels each paragraph with a licence family,
``unknown`` or no licence. It is trained on notice templates that are augmented with random noise
and embedded in paragraphs sampled from the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.learning import (
    Adam,
    fit_temperature,
    fit_confidence_threshold,
    softmax,
    cross_entropy_gradient,
)
from weirline.llm.license_notices import (
    HARD_NEGATIVES,
    NOTICES,
    UNKNOWN_LICENSE_TEMPLATES,
)
from weirline.llm.sampling import SampleLimit, draw_sample, text_digests
from weirline.llm.words import map_texts

UNKNOWN = "unknown"
BACKGROUND_LIMIT = SampleLimit(rows=500, size=2 << 20)
# Minimum fraction of a template's words that a paragraph must contain, in order, to confirm its
# family and to count as a licence notice, respectively.
FAMILY_SIMILARITY, NOTICE_SIMILARITY = 0.75, 0.6

FINDINGS_SCHEMA = (
    "array<struct<paragraph: int, start: int, end: int, family: string, predicted: string,"
    " probability: double, similarity: double>>"
)

# A newline after a word or a comma is treated as a line wrap, unless a blank line follows.
_PARAGRAPH_BREAK = re.compile(
    r"\n(?:(?<![\w,;:/-]\n)(?<![\w,;:/-][ \r]\n)|[ \t\r]*\n)\s*"
)
# Lowercase ASCII letters, map digits to 0, and replace all other ASCII characters with a space.
_NORMALIZATION_TABLE = np.array(
    [
        ord(c.lower() if c.isalpha() else "0" if c.isdigit() else " ")
        for c in map(chr, range(128))
    ]
    + list(range(128, 256)),
    np.uint8,
)
_NO_LICENCE, _UNKNOWN_CLASS = 0, 1
_LONGEST_GRAM, _VARIANTS = 3, 24
_STEPS, _RATE, _SHRINKAGE = 150, 0.1, 1e-5


class _NgramMatrix(NamedTuple):
    """A sparse binary text-by-n-gram matrix in coordinate (COO) format, with ``texts`` rows."""

    text_of: np.ndarray
    gram_of: np.ndarray
    texts: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.text_of, row[self.gram_of], self.texts) for row in weights
        ]
        return np.column_stack(sums)

    def transposed_times(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.gram_of, col[self.text_of], n_features)
                for col in errors.T
            ]
        )


class _Vocabulary(NamedTuple):
    """The distinct words of the reference texts and the sorted codes of their n-grams."""

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _Vocabulary:
        words = pa.array(sorted({word for text in texts for word in _tokenize(text)}))
        return cls(words, np.unique(_encode_ngrams(pa.array(texts), words)[1]))

    def grams(self, texts: pa.Array) -> _NgramMatrix:
        text_ids, codes = _encode_ngrams(texts, self.words)
        ngram_ids = np.searchsorted(self.codes, codes) % len(self.codes)
        in_vocabulary = self.codes[ngram_ids] == codes
        flat_indices = np.sort(
            text_ids[in_vocabulary] * len(self.codes) + ngram_ids[in_vocabulary]
        )
        flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        return _NgramMatrix(*np.divmod(flat_indices, len(self.codes)), len(texts))


class _Prediction(NamedTuple):
    family: str
    predicted: str
    probability: float
    similarity: float


class _TemplateMatch(NamedTuple):
    """The fraction of a template matched, and the span of ``length`` words from ``start``."""

    similarity: float
    length: int
    start: int


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with one row of ``weights`` per class and templates for each family."""

    templates: Mapping[str, list[list[str]]]
    vocabulary: _Vocabulary
    weights: np.ndarray
    bias: np.ndarray
    least_probability: float

    def findings(self, text: str | Column = "text") -> Column:
        """Return the licence notices in the full text, or an empty array for null or empty text.

        Each finding has a paragraph index and ``start`` and ``end`` character offsets (all
        zero-based), the ``predicted`` class with its calibrated ``probability``, and the
        ``similarity`` to that class's closest template. ``family`` is the predicted class if both
        scores meet their thresholds, and ``unknown`` otherwise. Paragraphs that match no template
        are omitted. A paragraph with several licences produces one finding per family.
        """
        return map_texts(self._findings, text, FINDINGS_SCHEMA)

    def _findings(self, texts: pa.Array) -> pa.Array:
        documents = [text or "" for text in texts.to_pylist()]
        spans = [
            (row, *span)
            for row, text in enumerate(documents)
            for span in _iter_paragraph_spans(text)
        ]
        paragraphs = [documents[row][start:end] for row, _, start, end in spans]
        probs = self._chances(paragraphs)
        findings = [[] for _ in documents]
        for index in np.flatnonzero(probs[:, _NO_LICENCE] < 0.5):
            row, *span = spans[index]
            predictions = self._verdicts(_tokenize(paragraphs[index]), probs[index])
            findings[row] += [(*span, *prediction) for prediction in predictions]
        field_types = [pa.int32()] * 3 + [pa.string()] * 2 + [pa.float64()] * 2
        fields = zip(re.findall(r"(\w+):", FINDINGS_SCHEMA), field_types, strict=True)
        return pa.array(findings, pa.list_(pa.struct(fields)))

    def _chances(self, paragraphs: list[str]) -> np.ndarray:
        features = self.vocabulary.grams(pa.array(paragraphs, pa.string()))
        return softmax(features.times(self.weights) + self.bias)

    def _verdicts(self, words: list[str], probs: np.ndarray) -> list[_Prediction]:
        """Return one prediction per family, reclassifying the words before and after each match.

        Multiple notices split their paragraph's probability mass, so a low-confidence match is
        also classified in isolation.
        """
        by_family, pending = {}, [(words, probs)]
        while pending:
            words, probs = pending.pop()
            prediction, match = self._judge(words, probs)
            if match.similarity < NOTICE_SIMILARITY:
                continue
            end = match.start + match.length
            parts = [words[match.start : end], words[: match.start], words[end:]]
            matched, *adjacent = zip(
                parts, self._chances([*map(" ".join, parts)]), strict=True
            )
            adjacent = [
                (part, part_probs)
                for part, part_probs in adjacent
                if part and part_probs[_NO_LICENCE] < 0.5
            ]
            if adjacent and prediction.family == UNKNOWN:
                prediction, _ = self._judge(*matched)
            by_family.setdefault(prediction.family, prediction)
            pending += adjacent
        return list(by_family.values())

    def _judge(
        self, words: list[str], probs: np.ndarray
    ) -> tuple[_Prediction, _TemplateMatch]:
        best_index = probs[_UNKNOWN_CLASS:].argmax()
        predicted = list(self.templates)[best_index]
        probability = probs[_UNKNOWN_CLASS + best_index]
        match = max(
            _match_template(template, words) for template in self.templates[predicted]
        )
        is_confident = (
            probability >= self.least_probability
            and match.similarity >= FAMILY_SIMILARITY
        )
        family = predicted if is_confident else UNKNOWN
        return _Prediction(family, predicted, probability, match.similarity), match


def fit_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    text: str = "text",
    precision: float = 0.99,
    sample_limit: SampleLimit = BACKGROUND_LIMIT,
    seed: int = 0,
) -> LicenseModel:
    """Train a licence classifier from ``notices``, which maps each family to its templates.

    Negative examples come from a sample of ``docs`` capped by ``sample_limit``; ``docs`` may be
    empty. A separate set of examples calibrates the probabilities and sets the confidence
    threshold for the target ``precision``. Families below that threshold become ``unknown``.
    """
    sample = draw_sample(
        docs, text_digests(docs, F.lit(0), text), sample_limit, seed, text
    )
    notice_texts = [
        *UNKNOWN_LICENSE_TEMPLATES,
        *(notice for group in notices.values() for notice in group),
    ]
    background = _background_paragraphs(sample.texts.to_pylist(), notice_texts)
    vocabulary = _Vocabulary.of([*notice_texts, *HARD_NEGATIVES])
    rng = np.random.default_rng(seed)

    def generate_dataset() -> tuple[_NgramMatrix, np.ndarray]:
        texts, labels = zip(
            *_generate_training_examples(notices, background, rng), strict=True
        )
        return vocabulary.grams(pa.array(texts)), np.array(labels)

    weights, bias = _fit_logistic_regression(
        *generate_dataset(), len(vocabulary.codes), len(notices) + 2
    )
    features, labels = generate_dataset()
    logits = features.times(weights) + bias
    temperature = fit_temperature(logits, labels)
    probs = softmax(logits / temperature)
    is_known_family = logits.argmax(axis=1) > _UNKNOWN_CLASS
    is_correct = logits.argmax(axis=1) == labels
    threshold = fit_confidence_threshold(
        probs.max(axis=1)[is_known_family], is_correct[is_known_family], precision
    )
    by_class = {UNKNOWN: UNKNOWN_LICENSE_TEMPLATES, **notices}
    templates = {name: [*map(_tokenize, group)] for name, group in by_class.items()}
    return LicenseModel(
        templates, vocabulary, weights / temperature, bias / temperature, threshold
    )


def _fit_logistic_regression(
    features: _NgramMatrix, labels: np.ndarray, n_features: int, n_classes: int
) -> list[np.ndarray]:
    """Fit a multinomial logistic regression with an L2 penalty and return its weights and bias."""
    weights = np.zeros((n_classes, n_features))
    bias = np.zeros(n_classes)
    optimizer = Adam([weights, bias], _RATE)
    for _ in range(_STEPS):
        errors = cross_entropy_gradient(features.times(weights) + bias, labels) / len(
            labels
        )
        optimizer.step(
            [
                features.transposed_times(errors, n_features) + _SHRINKAGE * weights,
                errors.sum(0),
            ]
        )
    return [weights, bias]


def _generate_training_examples(
    notices: Mapping[str, Sequence[str]],
    background: list[str],
    rng: np.random.Generator,
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, label) pairs for training and calibration.

    Some notice variants have a random word replaced, and half are padded with background text.
    """

    def sample_filler(max_words: int) -> str:
        return " ".join(background[rng.integers(len(background))].split()[:max_words])

    for paragraph in background:
        yield paragraph, _NO_LICENCE
        yield sample_filler(rng.integers(8)), _NO_LICENCE
    for label, templates in enumerate(
        [HARD_NEGATIVES, UNKNOWN_LICENSE_TEMPLATES, *notices.values()]
    ):
        for template in templates:
            for variant in range(_VARIANTS):
                words = template.replace("{}", sample_filler(2)).split()
                if variant % 3 == 0 and len(words) > 5:
                    words[rng.integers(len(words))] = sample_filler(1)
                n_before, n_after = rng.integers(40, size=2) * (variant % 2)
                long_prefix = [
                    sample_filler(200) for _ in range(10 if variant % 8 == 1 else 0)
                ]
                yield " ".join(
                    [
                        *long_prefix,
                        sample_filler(n_before),
                        *words,
                        sample_filler(n_after),
                    ]
                ), label


def _background_paragraphs(texts: list[str], notice_texts: list[str]) -> list[str]:
    """Return the hard negatives plus the paragraphs that share no word trigram with any notice."""

    def get_trigrams(text: str) -> set[tuple[str, ...]]:
        words = _tokenize(text)
        return set(zip(words, words[1:], words[2:], strict=False))

    notice_trigrams = set().union(*map(get_trigrams, notice_texts))
    paragraphs = {
        text[start:end]
        for text in texts
        for _, start, end in _iter_paragraph_spans(text)
    }
    return [
        *HARD_NEGATIVES,
        *sorted(
            text
            for text in paragraphs
            if notice_trigrams.isdisjoint(get_trigrams(text))
        ),
    ]


def _match_template(template: list[str], words: list[str]) -> _TemplateMatch:
    """Align ``template`` with ``words`` in a window around their longest contiguous match."""
    anchor = SequenceMatcher(None, template, words, autojunk=False).find_longest_match()
    start = anchor.b - anchor.a
    padding = len(template) // 2
    window_start = max(start - padding, 0)
    window = words[window_start : start + len(template) + padding]
    *blocks, _ = SequenceMatcher(
        None, template, window, autojunk=False
    ).get_matching_blocks()
    if not blocks:
        return _TemplateMatch(0.0, 0, 0)
    length = blocks[-1].b + blocks[-1].size - blocks[0].b
    return _TemplateMatch(
        sum(block.size for block in blocks) / len(template),
        length,
        window_start + blocks[0].b,
    )


def _iter_paragraph_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the index, start offset and end offset of each paragraph."""
    index, start = 0, 0
    for separator in _PARAGRAPH_BREAK.finditer(text):
        yield index, start, separator.start()
        index, start = index + 1, separator.end()
    if start < len(text):
        yield index, start, len(text)


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(_NORMALIZATION_TABLE.tobytes()).split()
    ]


def _encode_ngrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and integer code of every 1- to 3-gram of ``vocabulary`` words."""
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(_NORMALIZATION_TABLE[np.frombuffer(data, np.uint8)])
    tokens = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, normalized)
    )
    word_ids = (
        pc.index_in(tokens.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )
    # Append a sentinel that belongs to no text, so n-grams cannot run past the end of the array.
    word_ids = np.append(word_ids, 0)
    text_ids = np.append(pc.list_parent_indices(tokens), -1)
    ends = np.flatnonzero(word_ids)
    ngrams = [(text_ids[ends], word_ids[ends])]
    for _ in range(1, _LONGEST_GRAM):
        can_extend = (word_ids[ends + 1] > 0) & (text_ids[ends + 1] == text_ids[ends])
        ends = ends[can_extend] + 1
        ngrams.append(
            (
                text_ids[ends],
                ngrams[-1][1][can_extend] * (len(vocabulary) + 1) + word_ids[ends],
            )
        )
    return tuple(map(np.concatenate, zip(*ngrams, strict=True)))
