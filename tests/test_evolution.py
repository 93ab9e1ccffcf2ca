import pytest
from pyspark.sql.types import StructType

from weirline.operators.evolution import IncompatibleSchema, evolve

pytestmark = pytest.mark.usefixtures("spark")


def evolve_from_ddl(stored, incoming, allow_changes=True):
    return evolve(
        StructType.fromDDL(stored), StructType.fromDDL(incoming), allow_changes
    )


@pytest.mark.parametrize(
    "stored, incoming, result",
    [
        ("a int, b string", "c double, A int", "a int, b string, c double"),
        ("a int, b double", "a bigint, b float", "a bigint, b double"),
        ("a decimal(9,2)", "a decimal(12,3)", "a decimal(12,3)"),
        ("a string", "a void", "a string"),
        (
            "s struct<x: int>",
            "s struct<y: date, x: bigint>",
            "s struct<x: bigint, y: date>",
        ),
        (
            "m map<string, array<int>>",
            "m map<string, array<long>>",
            "m map<string, array<long>>",
        ),
    ],
)
def test_evolve_adds_fields_and_widens_types(stored, incoming, result):
    assert evolve_from_ddl(stored, incoming) == StructType.fromDDL(result)


@pytest.mark.parametrize(
    "stored, incoming, blamed",
    [
        ("a int", "a string", "'a'"),
        ("a bigint", "a double", "'a'"),
        ("a decimal(9,2)", "a decimal(9,3)", "'a'"),
        ("s struct<x: int>", "s struct<x: boolean>", "'s.x'"),
        ("s struct<x: int>", "s array<int>", "'s'"),
    ],
)
def test_lossy_type_change_raises_with_field_name(stored, incoming, blamed):
    with pytest.raises(IncompatibleSchema, match=blamed):
        evolve_from_ddl(stored, incoming)


def test_fixed_schema_ignores_new_fields_and_rejects_type_widening():
    stored = "a bigint, s struct<x: int>"
    incoming = "a int, b int, s struct<x: int, y: int>"
    assert evolve_from_ddl(stored, incoming, allow_changes=False) == StructType.fromDDL(
        stored
    )
    with pytest.raises(IncompatibleSchema):
        evolve_from_ddl("a int", "a bigint", allow_changes=False)
