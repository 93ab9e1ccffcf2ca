import textwrap
from itertools import permutations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    values,
    with_conflicting_columns,
)
from weirline.llm.license_notices import NOTICES
from weirline.llm.licenses import fit_license_model


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(n, 30)}\nThe {prose(-n, 20)} is a work of all." for n in range(200)
    ]
    texts += ["Released under the MIT License."] * 5 + EDGE_CASE_TEXTS
    return fit_license_model(
        with_conflicting_columns(create_documents_df(spark, texts))
    )


def detect_families(spark, model, texts):
    return [
        [finding.family for finding in findings]
        for findings in values(spark, texts, model.findings)
    ]


def test_detects_standalone_wrapped_and_embedded_notices(spark, model):
    cases = [
        (variant, [family])
        for family, notices in NOTICES.items()
        for notice in notices
        for variant in (
            notice,
            textwrap.fill(notice, 30),
            f"{prose(1, 80)} {notice} {prose(2, 80)}",
        )
    ]
    texts = [text for text, _ in cases]
    assert [*zip(texts, detect_families(spark, model, texts), strict=True)] == cases


def test_classifies_held_out_texts(spark, model):
    # The copyright holders and unknown licenses are fictional.
    expected = {
        "Copyright 2031 Foo Ltd. ALL RIGHTS RESERVED": ["proprietary"],
        "This project is licensed under the MIT License - see the file for details.": [
            "MIT"
        ],
        "# Licensed under the Apache License, Version 2.0 (the 'License');": ["Apache"],
        "The code is licensed under the GNU General Public License, version 2.": [
            "GPL"
        ],
        "Photo by Foo, licensed under CC BY-SA 2.0.": ["CC-BY-SA"],
        "Released under the Foobar License.": ["unknown"],
        "This work is licensed under the Quux Public License, version 7.": ["unknown"],
        "The album was released in the spring.": [],
        "Das Haus mit dem Garten ist alt.": [],
        "All of the work is in the public interest.": [],
    }
    assert (
        dict(zip(expected, detect_families(spark, model, list(expected)), strict=True))
        == expected
    )


def test_reports_each_license_once_per_paragraph(spark, model):
    pairs = list(permutations(NOTICES, 2))
    texts = [f"{NOTICES[a][0]} {prose(1, 12)} {NOTICES[b][0]}" for a, b in pairs]
    assert [*map(sorted, detect_families(spark, model, texts))] == [*map(sorted, pairs)]
    mixed_text = "All rights reserved. Released under the MIT License. Licensed under CC BY-NC 4.0. "
    for families in detect_families(spark, model, [mixed_text, mixed_text * 50]):
        assert sorted(families) == ["CC-BY-NC", "MIT", "proprietary"]


def test_findings_report_paragraph_index_and_offsets(spark, model):
    first_notice = "All rights reserved."
    last_notice = "Licensed under CC BY-NC 4.0."
    text = f"𝒳 é.\n{first_notice}\n\n{EDGE_CASE_TEXTS[-1]}\n{last_notice}"
    (findings,) = values(spark, [text], model.findings)
    assert [
        (finding.paragraph, text[finding.start : finding.end]) for finding in findings
    ] == [(1, first_notice), (3, last_notice)]
    assert all(
        finding.probability > 0.9 and finding.similarity == 1 for finding in findings
    )


def test_handles_edge_case_texts_and_empty_corpus(spark, model):
    assert detect_families(spark, model, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert detect_families(spark, model, [None]) == [[]]
    empty_model = fit_license_model(create_documents_df(spark, []))
    assert detect_families(
        spark, empty_model, ["All rights reserved.", prose(1, 9)]
    ) == [["proprietary"], []]
