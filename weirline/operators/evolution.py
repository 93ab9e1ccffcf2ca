"""Additive schema evolution: add columns and widen types, but never drop or narrow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Lossless type promotions that Spark can apply when reading older Parquet files.
_TYPE_PROMOTIONS = {
    ByteType(): (ShortType(), IntegerType(), LongType(), DoubleType()),
    ShortType(): (IntegerType(), LongType(), DoubleType()),
    IntegerType(): (LongType(), DoubleType()),
    FloatType(): (DoubleType(),),
    DateType(): (TimestampNTZType(),),
}


class IncompatibleSchema(ValueError):
    """Raised when an incoming column's type is incompatible with the matching table column."""


def evolve(
    existing: StructType,
    incoming: StructType,
    allow_changes: bool = True,
    prefix: str = "",
) -> StructType:
    """Merge a batch's ``incoming`` schema into the ``existing`` table schema.

    New fields are appended at any nesting level, and types are widened as needed. If
    ``allow_changes`` is false, new fields are ignored and wider types are rejected. As in Spark,
    field names are matched case-insensitively.
    """
    unmatched_fields = {field.name.lower(): field for field in incoming}
    merged_fields = []
    for field in existing:
        data_type = field.dataType
        if (
            incoming_field := unmatched_fields.pop(field.name.lower(), None)
        ) is not None:
            data_type = _merge_types(
                data_type, incoming_field.dataType, allow_changes, prefix + field.name
            )
        merged_fields.append(StructField(field.name, data_type))
    if allow_changes:
        merged_fields += [
            StructField(field.name, field.dataType)
            for field in unmatched_fields.values()
        ]
    return StructType(merged_fields).toNullable()


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = True
) -> DataFrame:
    """Align ``df`` with the column names, order and types of ``schema``, dropping extra columns."""
    input_cols = {name.lower() for name in df.columns}
    return df.to(
        StructType([f for f in schema if fill_missing or f.name.lower() in input_cols])
    )


def _merge_types(
    existing: DataType, incoming: DataType, allow_changes: bool, path: str
) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            return evolve(existing, incoming, allow_changes, f"{path}.")
        case ArrayType(elementType=old_type), ArrayType(elementType=new_type):
            return ArrayType(
                _merge_types(old_type, new_type, allow_changes, f"{path}[]")
            )
        case MapType(keyType=key_type, valueType=old_type), MapType() if (
            incoming.keyType == key_type
        ):
            value_type = _merge_types(
                old_type, incoming.valueType, allow_changes, f"{path}[]"
            )
            return MapType(key_type, value_type)
    if _is_assignable(existing, incoming):
        return existing
    if allow_changes and _is_assignable(incoming, existing):
        return incoming
    raise IncompatibleSchema(
        f"column {path!r} is stored as {existing.simpleString()}"
        f" and cannot take {incoming.simpleString()}"
    )


def _is_assignable(target: DataType, source: DataType) -> bool:
    if isinstance(target, DecimalType) and source == LongType():
        source = DecimalType(20, 0)
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return source in (target, NullType()) or target in _TYPE_PROMOTIONS.get(source, ())
