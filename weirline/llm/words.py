"""Helpers for tokenizing Arrow batches of text and applying models to them within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.names import column

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Per-word values are computed once on ``distinct``, then reused."""

    distinct: pa.Array
    word_of: np.ndarray
    text_of: np.ndarray
    texts: int

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct word, over each text's tokens."""
        return np.bincount(self.text_of, values[self.word_of], self.texts)

    def passages(self, length: int) -> tuple[TokenizedTexts, np.ndarray]:
        """Return each passage's distinct words and the index of its source text.

        Passages have about ``length`` words and overlap by half. A shorter text is one passage.
        """
        word_counts = np.bincount(self.text_of, minlength=self.texts)
        passage_counts = np.maximum(2 * word_counts // length - 1, 1)
        passage_offsets = np.cumsum(passage_counts) - passage_counts
        num_passages = passage_counts[self.text_of]
        positions = (
            np.arange(len(self.text_of))
            - (np.cumsum(word_counts) - word_counts)[self.text_of]
        )
        stride_ids = positions * (num_passages + 1) // word_counts[self.text_of]
        token_passages = passage_offsets[self.text_of] + np.clip(
            [stride_ids - 1, stride_ids], 0, num_passages - 1
        )
        vocab_size = max(len(self.distinct), 1)
        packed_keys = np.sort(token_passages * vocab_size + self.word_of, axis=None)
        passage_ids, word_ids = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], vocab_size
        )
        text_ids = np.repeat(np.arange(self.texts), passage_counts)
        return (
            TokenizedTexts(self.distinct, word_ids, passage_ids, len(text_ids)),
            text_ids,
        )

    def bare(self) -> pa.Array:
        """Return ``distinct`` lowercased, with leading and trailing punctuation stripped."""
        return pc.utf8_lower(pc.utf8_trim(self.distinct, PUNCTUATION))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on whitespace. A null text produces no tokens."""
    return _dictionary_encode(pc.utf8_split_whitespace(texts.cast(pa.string())))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Like ``split_words``, but treat each non-empty line as one token."""
    return _dictionary_encode(pc.split_pattern(texts.cast(pa.string()), "\n"))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts whose start offsets fall in the same ``chunk_bytes`` range."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_column: str | Column, return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. Only that column leaves the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(column(text_column).cast("string")))


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    text_ids = pc.list_parent_indices(token_lists).to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    return TokenizedTexts(
        encoded.dictionary,
        word_ids[is_nonempty],
        text_ids[is_nonempty],
        len(token_lists),
    )
