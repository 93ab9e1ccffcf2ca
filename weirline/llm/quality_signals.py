"""Text features for the quality classifier, such as symbol, uppercase and repetition ratios.

The signals use no word lists and apply to any language that separates words with spaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.words import PUNCTUATION, TokenizedTexts, split_lines, split_words

# Added to ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING = 4


def compute_quality_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of features, roughly in [0, 1], per full text. Null is treated as empty."""
    words = split_words(texts)
    lines = split_lines(texts)
    stripped = pc.utf8_trim(words.distinct, PUNCTUATION)
    length = _to_float_array(pc.utf8_length(words.distinct))
    stripped_length = _to_float_array(pc.utf8_length(stripped))
    word_count = words.total(np.ones(len(stripped)))
    last_char = pc.utf8_slice_codeunits(words.distinct, -1)
    word_flags = [
        _to_float_array(pc.utf8_is_upper(stripped)) * (stripped_length > 1),
        _to_float_array(pc.utf8_is_title(stripped)),
        _to_float_array(pc.utf8_is_digit(stripped)),
        _to_float_array(pc.invert(pc.utf8_is_alpha(stripped))),
        _to_float_array(pc.is_in(last_char, pa.array([".", "?", "。"]))),
        _to_float_array(pc.is_in(last_char, pa.array([",", ";", ":"]))),
        _to_float_array(pc.equal(last_char, "!")),
        stripped_length == 0,
        stripped_length > 20,
        length - stripped_length > 1,
    ]
    feature_counts = [words.total(flag) for flag in word_flags] + _count_repetitions(
        words
    )
    line_length = _to_float_array(pc.utf8_length(lines.distinct))
    line_count = lines.total(np.ones(len(line_length))) + _SMOOTHING
    return np.column_stack(
        [
            *(count / (word_count + _SMOOTHING) for count in feature_counts),
            words.total(length - stripped_length)
            / (words.total(length) + 5 * _SMOOTHING),
            lines.total(line_length < 30) / line_count,
            _count_duplicates(lines, lines.word_of, lines.text_of) / line_count,
            np.log1p(words.total(stripped_length) / np.maximum(word_count, 1)) / 10,
            np.log1p(word_count) / 20,
        ]
    )


def _count_repetitions(words: TokenizedTexts) -> list[np.ndarray]:
    """Count consecutive duplicate words, duplicate 2-grams and duplicate 4-grams per text."""
    word_ids, text_ids = words.word_of, words.text_of
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    counts = [np.bincount(text_ids[1:][repeats_previous], minlength=words.texts)]
    ngram_hashes = word_ids
    for half_width in (1, 2):
        ngram_hashes = (
            ngram_hashes[:-half_width] * (0x2545F4914F6CDD1D + 2 * half_width)
            + ngram_hashes[half_width:]
        )
        start_text_ids = text_ids[: len(ngram_hashes)]
        in_same_text = start_text_ids == text_ids[2 * half_width - 1 :]
        counts.append(
            _count_duplicates(
                words, ngram_hashes[in_same_text], start_text_ids[in_same_text]
            )
        )
    return counts


def _count_duplicates(
    tokens: TokenizedTexts, values: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Count duplicate ``values`` per text, comparing only the leading bits of their hashes."""
    id_bits = np.uint64(tokens.texts.bit_length() + 1)
    hashes = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys = np.sort(
        text_ids.astype(np.uint64) << (np.uint64(64) - id_bits) | hashes >> id_bits
    )
    duplicate_text_ids = keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - id_bits)
    return np.bincount(duplicate_text_ids.astype(np.intp), minlength=tokens.texts)


def _to_float_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(float)
