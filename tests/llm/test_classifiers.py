import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    table,
    values,
    with_conflicting_columns,
)
from weirline.llm.language import fit_language_model
from weirline.llm.quality import fit_quality_model
from weirline.llm.sampling import SampleLimit, draw_sample, text_digests
from weirline.llm.toxicity import fit_toxicity_model
from weirline.llm.words import split_words

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "fleepox", "dunzyl"]


def make_corrupted_text(seed, words):
    """Generate synthetic text corrupted with symbols, repeated words or separators."""
    tokens = prose(seed, words).split()
    if seed % 3 == 0:
        return " ".join(f"{word}$$$" for word in tokens)
    if seed % 3 == 1:
        return " ".join(word for word in tokens[:10] for _ in range(words // 10))
    return " | ".join(tokens)


def abusive(seed, words, insults=INSULTS):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 100):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def create_df_with_edge_cases(spark, rows):
    edge_case_rows = [
        (10_000 + n, text, "aa") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*rows, *edge_case_rows, *rows[:3], (None, prose(0, 30))]
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(n, f"common {n}", "aa") for n in range(3_000)] + [
        (0, "copy", "aa")
    ] * 2_000
    rows += [(n, f"rare {n}", "bb") for n in range(100)] + [
        (1, None, "bb"),
        (2, "text", None),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)

    def sample_by_language(df, limit):
        return draw_sample(df, text_digests(df, "lang"), limit, 0)

    sample = sample_by_language(docs, SampleLimit(100, 1 << 20))
    texts = sample.texts.to_pylist()
    assert (sample.labels, len(set(texts))) == (["aa", "bb"], 100)
    assert [text.startswith("rare") for text in texts] == sample.classes.tolist()
    assert 35 < sample.classes.sum() < 65
    capped_texts = sample_by_language(
        docs.repartition(5), SampleLimit(100, 300)
    ).texts.to_pylist()
    assert (
        280 < len("".join(capped_texts)) <= 300
        and capped_texts == texts[: len(capped_texts)]
    )


def test_quality_model_trains_without_negative_labels(spark):
    texts = [
        make_corrupted_text(n, 40 + n % 200) if n % 4 == 0 else prose(n, 5 + n % 300)
        for n in range(1_200)
    ]
    trusted_df = table(
        spark, [(n,) for n in range(1, 1_200, 4)] + [(None,), (1,)], "doc_id long"
    )
    model = fit_quality_model(
        create_df_with_edge_cases(spark, [*enumerate(texts)]), trusted_df, max_rows=800
    )
    assert model.prior == pytest.approx(0.72, abs=0.06)
    assert (
        min(values(spark, [prose(-n, 3 + 20 * n) for n in range(30)], model.score))
        > 0.7
    )
    assert (
        max(
            values(
                spark,
                [make_corrupted_text(-n, 40 + 20 * n) for n in range(30)],
                model.score,
            )
        )
        < 0.3
    )
    edge_case_scores = values(spark, EDGE_CASE_TEXTS, model.score)
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [(prose if n % 8 else abusive)(n, 20 + n % 300) for n in range(800)]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (10_000, 1),
    ]
    return fit_toxicity_model(
        create_df_with_edge_cases(spark, [*enumerate(texts)]),
        table(spark, labels, "doc_id long, toxic int"),
    )


def test_detects_toxicity_at_any_position_in_long_text(spark, toxicity):
    word_offsets = [0, 200, 490, 1_000, 14_990, 30_000]
    comment = " ".join(f"{prose(word, 8)} {word}" for word in INSULTS)
    texts = [f"{prose(1, n)} {comment} {prose(2, 30_000 - n)}" for n in word_offsets]
    *toxic_scores, clean_score = values(
        spark, [*texts, prose(1, 30_000)], toxicity.score
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_passages_overlap_and_cover_all_words():
    texts = [" ".join(map(str, range(size))) for size in (0, 1, 11, 12, 101)] + [
        None,
        "a a b a",
    ]
    words, passage_to_text = split_words(pa.array(texts)).passages(8)
    passage_words = [set() for _ in passage_to_text]
    for passage, word in zip(words.text_of, words.word_of, strict=True):
        passage_words[passage].add(words.distinct[word].as_py())
    assert np.bincount(passage_to_text).tolist() == [1, 1, 1, 2, 24, 1, 1]
    assert (
        sum(map(len, passage_words)) == len(words.word_of)
        and max(map(len, passage_words)) < 12
    )
    for text_index, text in enumerate(texts):
        passages, tokens = [
            passage_words[n] for n in np.flatnonzero(passage_to_text == text_index)
        ], (text or "").split()
        for start in range(len(tokens)):
            assert any(
                passage.issuperset(tokens[start : start + 4]) for passage in passages
            )


def test_toxicity_model_generalizes_to_unseen_misspellings(spark, toxicity):
    model = toxicity
    misspellings = ["grobnikkk", "Fleepoxes!", "duunzyl"]
    assert (
        max(values(spark, [prose(-n, 1 + 40 * n) for n in range(30)], model.score))
        < 0.5
    )
    assert (
        min(values(spark, [abusive(-n, 5 + 90 * n) for n in range(30)], model.score))
        > 0.5
    )
    assert (
        min(
            values(
                spark, [abusive(-n, 40, misspellings) for n in range(30)], model.score
            )
        )
        > 0.5
    )
    edge_case_scores = values(spark, EDGE_CASE_TEXTS, model.score)
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score < 0.5 for score in edge_case_scores
    )


def test_identifies_languages_and_rejects_out_of_distribution_text(spark):
    languages = [*SYLLABLES, "aa", "aa"]
    rows = [
        (n, prose(n, 10 + n % 90, languages[n % 5]), languages[n % 5])
        for n in range(400)
    ]
    model = fit_language_model(create_df_with_edge_cases(spark, rows))
    held_out = [(prose(-n, 3 + n, lang), lang) for n in range(20) for lang in SYLLABLES]
    preds = values(spark, [text for text, _ in held_out], model.identify)
    assert [pred.lang for pred in preds] == [lang for _, lang in held_out]
    assert sum(pred.rejected for pred in preds) <= 3

    mixed_text = f"{prose(1, 2_000, 'bb')} {prose(1, 20_000, 'cc')}"
    *edge_case_preds, unknown_lang_pred, mixed_pred = values(
        spark, [*EDGE_CASE_TEXTS, "Пример текста", mixed_text], model.identify
    )
    assert [pred.lang == "und" for pred in edge_case_preds] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert all(0 <= pred.score <= 1 for pred in edge_case_preds) and edge_case_preds[
        0
    ] == ("und", 0, True)
    assert unknown_lang_pred.rejected and unknown_lang_pred.lang in SYLLABLES
    assert mixed_pred.lang == "cc"


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_df = create_documents_df(spark, [])
    texts = ["Some words.", None]
    empty_model = fit_quality_model(empty_df, empty_df)
    assert values(spark, texts, empty_model.score) == pytest.approx([1, 0], abs=0.01)
    assert (
        values(spark, texts, fit_language_model(empty_df).identify)
        == [("und", 0, True)] * 2
    )
    single_row_df = create_documents_df(spark, texts[:1]).withColumns(
        {"lang": F.lit("aa"), "toxic": F.lit(1)}
    )
    assert (
        values(spark, texts[:1], fit_language_model(single_row_df).identify)[0].lang
        == "aa"
    )
    for docs in (single_row_df.limit(0), single_row_df):
        model = fit_toxicity_model(docs, docs)
        assert values(spark, texts, model.score) == pytest.approx([0, 0], abs=0.01)
    assert values(spark, [], model.score) == []
