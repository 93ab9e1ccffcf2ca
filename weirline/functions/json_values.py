"""Strict, typed access to JSON text through Spark's variant type.

``from_json`` and ``get_json_object`` accept single quotes and trailing content, coerce numbers to
strings and return partial results for truncated documents. To avoid storing unreliable values,
these expressions accept only valid JSON and return null on a JSON type mismatch.

Variant casts also coerce types, but combining two casts detects this. Casting a scalar to string
returns its text representation regardless of type, while casting it to binary returns a non-null
value only for a JSON string.
"""

from __future__ import annotations

import json
import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    FractionalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from weirline.functions.names import column, quote, text_literal, unique_column_name

_END_SENTINEL = secrets.token_hex(8)


class _JsonValueSql(NamedTuple):
    """SQL for one JSON value as a variant, a string (``spelled``) and binary (``quoted``)."""

    variant: str
    spelled: str
    quoted: str

    def member(self, key: str) -> _JsonValueSql:
        # A JSON path cannot express every key, so use a map lookup for non-identifier keys.
        variant = f"try_element_at({self.members}, {text_literal(key)})"
        if key.isidentifier():
            variant = f"try_variant_get({self.variant}, '$.{key}', 'variant')"
        return _JsonValueSql(
            variant, f"{self.spelled}.{quote(key)}", f"{self.quoted}.{quote(key)}"
        )

    def item(self, index: str) -> _JsonValueSql:
        items = f"try_cast({self.variant} AS array<variant>)"
        return _JsonValueSql(
            f"{items}[{index}]", f"{self.spelled}[{index}]", f"{self.quoted}[{index}]"
        )

    @property
    def members(self) -> str:
        return f"try_cast({self.variant} AS map<string, variant>)"

    @property
    def is_absent(self) -> str:
        return f"coalesce(to_json({self.variant}), 'null') = 'null'"


def with_parsed_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse column ``text`` into variant column ``name``; null unless it is exactly one JSON value."""
    # Spark's parser stops after the first value. To detect trailing content, wrap the input in an
    # array with a random sentinel and check that the sentinel is the second element.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), column(text), F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get(column(name), "$[1]", "string") == _END_SENTINEL
    value = F.when(is_single_value, F.try_variant_get(column(name), "$[0]", "variant"))
    return rows.withColumn(name, wrapped).withColumn(name, value)


def with_repeated_keys_parsed(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse JSON like ``with_parsed_json``, but allow duplicate keys and keep the last value.

    Spark rejects duplicate keys unless a session-wide setting allows them, so only the inputs it
    rejects are reparsed in a Python UDF.
    """

    @F.udf("string", useArrow=True)
    def deduplicate_keys(rejected_json: str | None) -> str | None:
        try:
            return rejected_json and json.dumps(
                json.loads(rejected_json, parse_constant=int)
            )
        except (ValueError, RecursionError):
            return None

    fallback = F.try_parse_json(
        deduplicate_keys(F.when(column(name).isNull(), column(text)))
    )
    rows = with_parsed_json(rows, text, name)
    return rows.withColumn(name, F.coalesce(column(name), fallback))


def extract_scalar(variant_col: str, path: str, target_type: AtomicType) -> Column:
    """Extract the value at a path like ``$.tags[0]``, or null if it does not match ``target_type``."""
    cast_types = ("variant", "string", "binary")
    casts = (
        f"try_variant_get({quote(variant_col)}, {text_literal(path)}, '{t}')"
        for t in cast_types
    )
    return F.expr(_cast_sql(_JsonValueSql(*casts), target_type))


def with_typed_value(
    rows: DataFrame,
    variant_col: str,
    target_type: DataType,
    name: str,
    is_lossless_col: str | None = None,
) -> DataFrame:
    """Cast ``variant_col`` to ``target_type`` and store the result in column ``name``.

    A missing or mismatched struct field becomes null without affecting other fields. An array with
    a mismatched element becomes null entirely, since its positions would be misleading. The optional
    ``is_lossless_col`` column is true when there are no unknown keys or type mismatches.
    """
    string_col = unique_column_name("_spelled", rows)
    binary_col = unique_column_name("_quoted", rows)
    casts = {
        string_col: column(variant_col).try_cast(
            _replace_leaf_types(target_type, StringType())
        ),
        binary_col: column(variant_col).try_cast(
            _replace_leaf_types(target_type, BinaryType())
        ),
    }
    value = _JsonValueSql(quote(variant_col), string_col, binary_col)
    output_columns = {name: F.expr(_cast_sql(value, target_type))}
    if is_lossless_col:
        output_columns[is_lossless_col] = F.expr(_type_check_sql(value, target_type))
    return (
        rows.withColumns(casts).withColumns(output_columns).drop(string_col, binary_col)
    )


def _replace_leaf_types(data_type: DataType, leaf_type: DataType) -> DataType:
    match data_type:
        case StructType():
            fields = [
                StructField(f.name, _replace_leaf_types(f.dataType, leaf_type))
                for f in data_type
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(_replace_leaf_types(data_type.elementType, leaf_type))
        case MapType():
            return MapType(
                StringType(), _replace_leaf_types(data_type.valueType, leaf_type)
            )
    return leaf_type


def _cast_sql(value: _JsonValueSql, target_type: DataType, depth: int = 0) -> str:
    _, string_sql, binary_sql = value
    index = f"_index{depth}"
    match target_type:
        case StructType():
            fields = ", ".join(
                f"{text_literal(f.name)}, {_cast_sql(value.member(f.name), f.dataType, depth)}"
                for f in target_type
            )
            return f"IF({string_sql} IS NULL, NULL, named_struct({fields}))"
        case ArrayType(elementType=StringType()):
            return f"IF(CAST({binary_sql} AS array<string>) = {string_sql}, {string_sql}, NULL)"
        case ArrayType():
            element = value.item(index)
            item_sql = _cast_sql(element, target_type.elementType, depth + 1)
            is_leaf = isinstance(target_type.elementType, AtomicType)
            is_null = f"{element.spelled} IS NULL" if is_leaf else element.is_absent
            all_valid = _forall_sql(
                string_sql, index, f"{item_sql} IS NOT NULL OR {is_null}"
            )
            return f"IF({all_valid}, transform({string_sql}, (_, {index}) -> {item_sql}), NULL)"
        case MapType():
            item_sql = _cast_sql(value.item(index), target_type.valueType, depth + 1)
            return f"transform_values({string_sql}, ({index}, _) -> {item_sql})"
        case VariantType():
            return f"IF({value.is_absent}, NULL, {value.variant})"
        case BooleanType():
            is_boolean = f"{binary_sql} IS NULL AND {string_sql} IN ('true', 'false')"
            return f"IF({is_boolean}, {string_sql} = 'true', NULL)"
        case NumericType():
            return f"IF({binary_sql} IS NULL, try_cast({string_sql} AS {target_type.simpleString()}), NULL)"
    return f"try_cast(string({binary_sql}) AS {target_type.simpleString()})"


def _type_check_sql(value: _JsonValueSql, target_type: DataType, depth: int = 0) -> str:
    index = f"_index{depth}"
    match target_type:
        case StructType():
            known_keys = ", ".join(map(text_literal, target_type.names))
            is_known_or_null = (
                f"entry.key IN ({known_keys}) OR is_variant_null(entry.value)"
            )
            checks = [
                f"forall(map_entries({value.members}), entry -> {is_known_or_null})"
            ]
            checks += [
                _type_check_sql(value.member(f.name), f.dataType, depth)
                for f in target_type
            ]
            all_valid = " AND ".join(checks)
        case ArrayType():
            item_check = _type_check_sql(
                value.item(index), target_type.elementType, depth + 1
            )
            all_valid = _forall_sql(value.spelled, index, item_check)
        case MapType():
            item = value.item(index)._replace(variant=f"{value.members}[{index}]")
            item_check = _type_check_sql(item, target_type.valueType, depth + 1)
            all_valid = f"forall(map_keys({value.spelled}), {index} -> {item_check})"
        case FractionalType():
            precision_checks = ", ".join(
                f"try_cast({value.spelled} AS {sql_type}) = try_cast({_cast_sql(value, target_type)} AS {sql_type})"
                for sql_type in ("bigint", "double")
            )
            return f"coalesce({precision_checks}, {value.spelled} IS NULL)"
        case _:
            return f"({value.spelled} IS NULL OR {_cast_sql(value, target_type)} IS NOT NULL)"
    return f"IF({value.spelled} IS NULL, {value.is_absent}, {all_valid})"


def _forall_sql(items: str, index: str, condition: str) -> str:
    return f"NOT array_contains(transform({items}, (_, {index}) -> {condition}), false)"
