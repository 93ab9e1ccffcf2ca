"""Column expressions for text processing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.names import column


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def split_on_whitespace(text: str | Column) -> Column:
    """Split text into tokens on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(column(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def lexical_diversity(words: Column) -> Column:
    """Compute Herdan's log type-token ratio, in (0, 1]. Only repetitive texts score low."""
    return F.log(F.size(F.array_distinct(words)) + 2) / F.log(F.size(words) + 2)
