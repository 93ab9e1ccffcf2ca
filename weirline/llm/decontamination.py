"""Detect benchmark contamination in training text and remove the affected spans or documents.

Implemented entirely in Spark SQL. The hashes of the benchmark's word n-grams are broadcast, every
document n-gram is looked up in that set, and hash matches are verified against the actual words.
Only the hits are shuffled during the scan, not the corpus.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
benchmark item shorter than the window yields one n-gram, and an item with no words yields none.
Null text has no words. Rows with the same id and text, including null ids, get the same result.
An item with a null id produces hits but is not listed in ``items``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.llm.skew import broadcast_if_small
from weirline.llm.text import ascii_lower
from weirline.storage import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least this fraction of its words are in matching n-grams.
CONTAMINATION_THRESHOLD = Fraction(1, 20)
# Benchmark n-grams that exceed this total size are broadcast in chunks, with one scan per chunk.
MAX_BROADCAST_BYTES = 64 << 20

# All non-alphanumeric ASCII. Java matches an explicit character list much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


class BenchmarkScan:
    """N-gram overlap between ``docs`` and ``benchmark``. The scan runs eagerly on construction."""

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        item_id: str = "item_id",
        item_text: str = "text",
        window_words: int = WINDOW_WORDS,
        share: Fraction = CONTAMINATION_THRESHOLD,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._docs = docs
        self._text = text
        self._share = share
        self._key = F.struct(
            column(doc_id).alias("id"), F.xxhash64(column(text)).alias("digest")
        )
        tokens = docs.select(self._key.alias("key"), _words(text).alias("words"))
        items = benchmark.select(
            column(item_id).alias("item"), _words(item_text).alias("words")
        )
        self._hits = _hits_per_document(
            tokens, _build_benchmark_windows(items, window_words), broadcast_bytes
        )

    def report(self) -> DataFrame:
        """Return every document with its overlap metrics and a ``contaminated`` flag.

        ``n_words`` is the word count and ``n_hit`` is the number of words in matching n-grams.
        ``spans`` are the 1-based, inclusive ranges of matched words, from ``first`` to ``last``.
        ``items`` are the sorted ids of the matching benchmark items.
        """
        word_count = F.regexp_count(
            F.coalesce(column(self._text), F.lit("")), F.lit(_WORD_PATTERN)
        )
        count_col = unique_column_name("_n_words", self._docs)
        df, hits_col = self._with_hits(
            self._docs.withColumn(count_col, word_count.cast("long"))
        )
        hits = F.col(hits_col)
        report_columns = {
            "n_words": F.col(count_col),
            "n_hit": F.coalesce(hits["n_hit"], F.lit(0)),
            "spans": F.coalesce(hits["spans"], F.array()),
            "items": F.coalesce(hits["items"], F.array()),
            "contaminated": F.coalesce(self._is_contaminated(hits), F.lit(False)),
        }
        return df.withColumns(report_columns).drop(count_col, hits_col)

    def without_documents(self) -> DataFrame:
        """Return the uncontaminated documents, unchanged."""
        return self._matched(
            self._hits.filter(self._is_contaminated(self._hits)), "left_anti"
        )

    def without_spans(self) -> DataFrame:
        """Return every document with matched words and their trailing separators removed.

        Documents without hits are not shuffled if the matched keys are small enough to broadcast.
        """
        df, hits_col = self._with_hits(self._matched(self._hits, "left_semi"))
        tokens_col = unique_column_name("_pieces", df)
        spans = F.col(hits_col)["spans"]
        text = column(self._text)
        tokens = F.regexp_extract_all(
            text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        gaps = F.zip_with(
            F.array_prepend(spans["last"], 0),
            F.array_append(spans["first"], F.size(tokens_col) + 1),
            lambda prev_end, next_start: F.array_join(
                F.slice(tokens_col, prev_end + 1, next_start - prev_end - 1), ""
            ),
        )
        clean_text = F.concat(
            F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.array_join(gaps, "")
        )
        cleaned = (
            df.withColumn(tokens_col, tokens)
            .withColumn(self._text, clean_text)
            .drop(tokens_col, hits_col)
        )
        return self._matched(self._hits, "left_anti").union(cleaned)

    def _matched(self, hits: DataFrame, how: str) -> DataFrame:
        key_col = unique_column_name("_key", self._docs)
        keys = broadcast_if_small(hits.select(F.col("key").alias(key_col)))
        return self._docs.join(keys, self._key == F.col(key_col), how)

    def _with_hits(self, docs: DataFrame) -> tuple[DataFrame, str]:
        key_col = unique_column_name("_key", docs)
        hits_col = unique_column_name("_hits", docs)
        hits = self._hits.select(
            F.col("key").alias(key_col), F.struct("*").alias(hits_col)
        )
        return (
            docs.withColumn(key_col, self._key)
            .join(hits, key_col, "left")
            .drop(key_col),
            hits_col,
        )

    def _is_contaminated(self, hits: Column | DataFrame) -> Column:
        return (
            hits["n_hit"] * self._share.denominator
            >= hits["n_words"] * self._share.numerator
        )


def _words(text: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(column(text), F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Return one row per ``start`` position of an n-gram of ``width`` consecutive ``words``."""
    last_start = F.size("words") - F.col("width") + 1
    return df.withColumn(
        "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram ``window`` with its ``hash``, ``width`` and ``items``."""
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    )
    ngram = F.slice("words", "start", "width")
    windows = _explode_ngrams(with_width.filter("width > 0")).groupBy(
        F.concat_ws(" ", ngram).alias("window"),
        F.xxhash64(ngram).alias("hash"),
        "width",
    )
    return materialize(
        windows.agg(F.array_sort(F.collect_set("item")).alias("items")), "windows"
    )


def _hits_per_document(
    tokens: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    size_estimate = F.sum(
        F.octet_length("window") + F.octet_length(F.to_json("items")) + 100
    )
    total_bytes, widths = windows.agg(size_estimate, F.collect_set("width")).first()
    ngrams = _explode_ngrams(
        tokens.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    num_chunks = (total_bytes or 0) // broadcast_bytes + 1
    chunk_hits = [
        materialize(
            _verify_hits(
                ngrams, windows.filter(F.pmod("hash", F.lit(num_chunks)) == chunk)
            ),
            "hits",
        )
        for chunk in range(num_chunks)
    ]

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    hits = reduce(DataFrame.union, chunk_hits).groupBy("key", "n_words")
    span_starts = F.filter(
        "hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    return hits.agg(union_arrays("hit"), union_arrays("items")).select(
        "key",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.arrays_zip(span_starts.alias("first"), span_ends.alias("last")).alias(
            "spans"
        ),
        "items",
    )


def _verify_hits(ngrams: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``hit`` word positions and item ids for each document matching ``windows``."""
    ngram = F.slice("words", "start", "width")
    hashes = F.broadcast(windows.select("hash"))
    candidates = ngrams.join(
        hashes, F.xxhash64(ngram) == F.col("hash"), "left_semi"
    ).select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.sequence("start", F.col("start") + F.col("width") - 1).alias("hit"),
        F.concat_ws(" ", ngram).alias("window"),
    )
    hits = candidates.join(F.broadcast(windows.select("window", "items")), "window")
    aggregations = [
        F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
        for name in ("hit", "items")
    ]
    return hits.groupBy("key", "n_words").agg(*aggregations)
