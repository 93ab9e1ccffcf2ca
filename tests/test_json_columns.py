"""Tests for JSON column modes. The malformed and mistyped documents are synthetic test data."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import as_multiset, create_df
from weirline import TableSettings, TableWriter
from weirline.functions.json_values import with_parsed_json
from weirline.operators import json_columns
from weirline.operators.json_columns import (
    profile_json_fields,
    infer_struct,
    parse_struct,
)

DECLARED_SCHEMA = "n int, `a.b` string, price double, parts array<struct<id: bigint>>"
ALL_NULLS = (None, None, None, None)
# Maps each input text to (expected struct, whether parsing is lossless).
PARSE_CASES = {
    '{"n":2.0,"a.b":"\\u00e9","price":3,"parts":[{"id":1},null]}': (
        (2, "é", 3.0, [(1,), None]),
        True,
    ),
    ' {"n":null,"other":null,"parts":[]} ': ((None, None, None, []), True),
    '{"n":3000000000,"price":1e2}': ((None, None, 100.0, None), False),
    '{"n":"2","a.b":2,"price":"3","parts":[{"id":1},7]}': (ALL_NULLS, False),
    '{"parts":[{"id":1,"more":2}]}': ((None, None, None, [(1,)]), False),
    '{"N":2,"a":{"b":"x"}}': (ALL_NULLS, False),
    '{"n":2}]': (None, False),
    '{"n":2},"x"': (None, False),
    '[{"n":2}]': (None, False),
    "": (None, False),
    None: (None, True),
}


def create_json_df(spark, *texts):
    return create_df(spark, "doc string, text string", *zip(texts, texts))


def test_parse_struct_enforces_declared_types_and_keeps_raw_text_on_mismatch(spark):
    df = parse_struct(
        create_json_df(spark, *PARSE_CASES),
        "doc",
        StructType.fromDDL(DECLARED_SCHEMA),
        "misfit",
    )
    expected = [
        (struct, text, None if lossless else text)
        for text, (struct, lossless) in PARSE_CASES.items()
    ]
    assert as_multiset(df) == as_multiset(expected)


def test_inference_uses_majority_type_and_skips_untyped_fields(spark):
    typical = [
        '{"count":1,"price":1.5,"to":{"zone":"a"},"tags":["x"],"void":null,"none":[]}'
    ] * 60
    outliers = [
        '{"count":"few","Price":1,"price":2,"to":"desk"}',
        '{"count":2.5}',
        "[1]",
        "{",
    ]
    struct = infer_struct(create_json_df(spark, *typical, *outliers), "doc")
    assert struct == StructType.fromDDL(
        "count double, price double, to struct<zone: string>, tags array<string>"
    )


@pytest.fixture
def load(spark, tmp_path):
    def write(mode, *batches):
        settings = TableSettings(
            target_path=str(tmp_path), partition_columns=(), json_columns={"doc": mode}
        )
        for texts in batches:
            (writer := TableWriter(spark, settings)).write(
                create_json_df(spark, *texts)
            )
        return writer.table.read()

    return write


def test_dynamic_keys_are_preserved_without_displacing_regular_fields(load):
    wide = {f"user{n}": n for n in range(json_columns.MAX_INFERRED_PATHS + 500)}
    nested = json.dumps({"id": 1, "votes": wide})
    flat = json.dumps({"id": 2, **wide})
    df = load("struct", ['{"id":0}'] * 100 + [nested, nested, flat])
    assert dict(df.dtypes)["doc"] == "struct<id:bigint,votes:variant>"
    first, _, second = df.filter("doc.id > 0").sort("doc.id").collect()
    assert (first.doc.votes.toPython(), first.doc_misfit, second.doc_misfit) == (
        wide,
        None,
        flat,
    )


def test_struct_schema_evolves_across_batches(load):
    drifted = '{"a":"one","to":{"zip":"01"},"b":true}'
    df = load("struct", ["n/a"], ['{"a":1,"to":{"zone":"x"}}'], [drifted])
    assert as_multiset(df.select("doc", "doc_misfit")) == as_multiset(
        [
            (None, "n/a"),
            ((1, ("x", None), None), None),
            ((None, (None, "01"), True), drifted),
        ]
    )


def test_integer_field_widens_when_later_batch_has_decimals(load):
    underflow = '{"price":1e-30}'
    df = load(
        "struct",
        [f'{{"price":{2**63 - 1}}}'],
        ['{"price":1.5}', '{"price":2}', underflow],
    )
    assert as_multiset(df.select("doc.price", "doc_misfit")) == as_multiset(
        [(2**63 - 1, None), (Decimal("1.5"), None), (2, None), (0, underflow)]
    )


def test_declared_struct_accepts_duplicate_json_keys(load):
    expected = {
        '{"locale":"en","x":1,"x":2}': ("en",),
        '{"locale":"en","locale":"de"}': ("de",),
        '{"locale":"en","x":1,"x":NaN}': None,
        '{"locale":"en","x":1,"x":2} junk': None,
    }
    assert (
        dict(load("struct<locale: string>", expected).select("text", "doc").collect())
        == expected
    )


def test_json_validation_matches_strict_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    texts = [
        *(
            '{"a":' + value + "}"
            for value in ["1,", "NaN", "01", "+1", ".5", "1e400", "True"]
        ),
        *(
            '{"a":"' + text + '"}'
            for text in ["\t", "\\t", "\\x", "\\u0000", "\\ud83d\\ude00"]
        ),
        *("{}" + suffix for suffix in [" \n", " x", "{}", ",1", "//"]),
        "{'a':1}",
        "{a:1}",
        "null",
        " ",
    ]
    parsed = with_parsed_json(create_json_df(spark, *texts), "doc", "parsed")
    actual = dict(parsed.selectExpr("text", "parsed IS NOT NULL").collect())
    assert actual == {text: is_valid(text) for text in texts}


def test_field_profiling_handles_deeply_nested_json(spark):
    nested = '{"a":' * 150 + "1" + "}" * 150
    profile = profile_json_fields(
        create_json_df(spark, nested, nested), "doc", "text"
    ).collect()
    assert len(profile) == 151
    assert max(profile)[:3] == ("$" + ".a" * 150, "number", 2)
