"""A linear softmax text classifier over mean-pooled embeddings of hashed character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification", and Bojanowski et al.,
"Enriching Word Vectors with Subword Information" (both 2017). An out-of-vocabulary word still
shares most of its n-grams, and therefore their embeddings, with similarly spelled words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.learning import cross_entropy_gradient
from weirline.llm.words import TokenizedTexts, split_words

# Fibonacci hashing: multiplying by 2**64 / golden ratio mixes a value into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBags(NamedTuple):
    """Bags of n-grams, stored as mappings from texts to distinct words to hash buckets."""

    words: TokenizedTexts
    word_of_gram: np.ndarray
    bucket_of_gram: np.ndarray
    grams_in_text: np.ndarray

    def average(self, table: np.ndarray) -> np.ndarray:
        """Average the rows of ``table`` over each text's n-grams, giving zeros if it has none."""
        vocab_size = len(self.words.distinct)
        sums = [
            self.words.total(
                np.bincount(self.word_of_gram, col[self.bucket_of_gram], vocab_size)
            )
            for col in table.T
        ]
        return np.column_stack(sums) / self.grams_in_text[:, None]

    def spread(self, values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Distribute each text's ``values`` row over its n-grams (the transpose of ``average``)."""
        words, columns = self.words, []
        for weights in (values / self.grams_in_text[:, None]).T:
            word_sums = np.bincount(
                words.word_of, weights[words.text_of], len(words.distinct)
            )
            columns.append(
                np.bincount(
                    self.bucket_of_gram, word_sums[self.word_of_gram], num_buckets
                )
            )
        return np.column_stack(columns)

    def passages(self, length: int) -> tuple[NgramBags, np.ndarray]:
        """Return a bag and source text index for each passage of ``TokenizedTexts.passages``."""
        words, text_ids = self.words.passages(length)
        ngram_counts = words.total(
            np.bincount(self.word_of_gram, minlength=len(words.distinct))
        )
        return (
            self._replace(words=words, grams_in_text=np.maximum(ngram_counts, 1)),
            text_ids,
        )

    def renumbered(self, bucket_mask: np.ndarray) -> NgramBags:
        """Reindex the bags to the buckets in ``bucket_mask``. Other n-grams count as zeros."""
        ngram_mask = bucket_mask[self.bucket_of_gram]
        words = self.words
        bucket_ids = np.searchsorted(
            np.flatnonzero(bucket_mask), self.bucket_of_gram[ngram_mask]
        )
        word_mask = (
            np.bincount(self.word_of_gram[ngram_mask], minlength=len(words.distinct))
            > 0
        )
        indices = np.flatnonzero(word_mask[words.word_of])
        words = words._replace(
            word_of=words.word_of[indices], text_of=words.text_of[indices]
        )
        return NgramBags(
            words, self.word_of_gram[ngram_mask], bucket_ids, self.grams_in_text
        )


class Subwords(NamedTuple):
    """Character n-gram featurizer, defined by an n-gram length range and a hash width in bits."""

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def bags(self, texts: pa.Array) -> NgramBags:
        """Extract the n-grams of each lowercased word, with ``<`` and ``>`` as boundary markers."""
        words = split_words(texts)
        padded = pc.binary_join_element_wise("<", words.bare(), ">", "")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_to_word = np.repeat(
            np.arange(len(padded)), pc.utf8_length(padded).to_numpy()
        )
        hashes = np.zeros(len(codepoints), np.uint64)
        word_ids = []
        buckets = []
        for n in range(1, self.longest + 1):
            last_chars = codepoints[n - 1 :]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
            if n >= self.shortest:
                within_word = char_to_word[: len(last_chars)] == char_to_word[n - 1 :]
                word_ids.append(char_to_word[: len(last_chars)][within_word])
                buckets.append(
                    (hashes[within_word] >> np.uint64(64 - self.bits)).view(np.int64)
                )
        ngram_to_word = np.concatenate(word_ids)
        ngram_counts = words.total(np.bincount(ngram_to_word, minlength=len(padded)))
        return NgramBags(
            words, ngram_to_word, np.concatenate(buckets), np.maximum(ngram_counts, 1)
        )


@dataclass
class BagClassifier:
    """An embedding table with one row per hash bucket, then mean pooling and a linear layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_buckets: int,
        embedding_dim: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> BagClassifier:
        """Initialize with zero embeddings, so n-grams unseen in training contribute nothing."""
        output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, num_classes))
        return cls(
            np.zeros((num_buckets, embedding_dim)), output, np.zeros(num_classes)
        )

    def logits(self, bags: NgramBags) -> np.ndarray:
        """Compute logits. Projecting before pooling is equivalent and averages fewer columns."""
        return bags.average(self.embeddings @ self.output) + self.bias

    def gradients(
        self, bags: NgramBags, classes: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute weighted cross-entropy gradients for the embeddings, output weights and bias."""
        errors = cross_entropy_gradient(self.logits(bags), classes) * weights[:, None]
        bucket_grads = bags.spread(errors, len(self.embeddings))
        return [
            bucket_grads @ self.output.T,
            self.embeddings.T @ bucket_grads,
            errors.sum(axis=0),
        ]

    def frozen(self) -> Callable[[NgramBags], np.ndarray]:
        """Return a ``logits`` function with both layers fused, so tasks hold only their product."""
        table = np.asfortranarray(self.embeddings @ self.output, np.float32)
        bias = self.bias
        return lambda bags: bags.average(table) + bias
