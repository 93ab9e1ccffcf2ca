import random
import re

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from weirline.llm.decontamination import BenchmarkScan

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_TEXT = prose("item", 20, "bb")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (10, "Two words"),
    (3, "solo"),
]
BENCHMARK_ITEMS += [(4, None), (5, "..."), (None, "anon")]


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions |= set(range(start, start + width))
                matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_report(docs, items, window=13, **scan_options):
    benchmark = table(docs.sparkSession, items, BENCHMARK_SCHEMA)
    report = (
        BenchmarkScan(docs, benchmark, window_words=window, **scan_options)
        .report()
        .collect()
    )
    assert len(report) == docs.count()
    for row in report:
        actual = (row.n_words, row.n_hit, row["items"], row.contaminated)
        assert actual == reference_contamination(row.text, items, window)
        assert sum(span.last - span.first + 1 for span in row.spans) == row.n_hit


def test_edge_cases_match_reference(spark):
    thirteen_words, twelve_words = (
        " ".join(BENCHMARK_TEXT.split()[2:end]) for end in (15, 14)
    )
    texts = [
        BENCHMARK_TEXT.upper(),
        BENCHMARK_TEXT.replace(" ", "_\n"),
        f"{prose(1, 247)} {thirteen_words}",
        f"{prose(1, 248)} {thirteen_words}",
        twelve_words,
        "TWO, words! solo anon",
        " ".join([BENCHMARK_TEXT] * 1_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, BENCHMARK_TEXT),
        (None, "clean"),
        (0, "solo"),
        (0, "solo"),
    ]
    assert_report(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1_500])
def test_dense_overlaps_match_reference_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    rng = random.Random(0)

    def make_random_text(min_words, max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(min_words, max_words)))

    docs = create_documents_df(spark, [make_random_text(0, 60) for _ in range(150)])
    items = [(item_id, make_random_text(2, 9)) for item_id in range(14)]
    assert_report(docs, items, window=5, broadcast_bytes=broadcast_bytes)


def test_removes_only_contaminated_documents_or_spans(spark):
    filler = prose(1, 500)
    texts = [
        f"** Start. {BENCHMARK_TEXT} Middle, solo; End!",
        f"{filler} {BENCHMARK_TEXT}",
        BENCHMARK_TEXT,
        filler,
        None,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    scan = BenchmarkScan(docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    filtered_df = scan.without_documents()
    redacted_df = scan.without_spans()
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == [
        row for row in docs.collect() if row.doc_id in (1, 3, 4)
    ]
    redacted_texts = [row.text for row in sorted(redacted_df.collect())]
    assert redacted_texts == ["** Start. Middle, End!", f"{filler} ", "", filler, None]


def test_empty_tables(spark):
    assert_report(create_documents_df(spark, []), BENCHMARK_ITEMS)
    assert_report(create_documents_df(spark, ["some words"]), [])
