"""Profile JSON columns, infer their schemas and parse them into typed structs."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from weirline.functions.json_values import (
    with_parsed_json,
    with_repeated_keys_parsed,
    with_typed_value,
)
from weirline.functions.names import column, unique_column_name

# An object with more keys than this is assumed to have dynamic keys and is stored as a variant.
MAX_OBJECT_KEYS = 200
# Infer types for this many paths, most frequent first. Other values remain in the rescued raw JSON.
MAX_INFERRED_PATHS = 2_000
# Integer fields widen to this type when a fractional value appears. Older files stay readable.
WIDENED_NUMBER_TYPE = DecimalType(38, 18)
_SCALAR_TYPES = {"string": StringType(), "boolean": BooleanType()}

JsonPath = tuple[str | None, ...]


def parse_struct(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    rescued_data_col: str | None = None,
    repeated_keys: bool = False,
) -> DataFrame:
    """Replace the JSON string in ``json_col`` with a struct, or null if it is not a JSON object.

    If ``rescued_data_col`` is set, it retains the raw JSON of rows that do not fully fit
    ``schema``. Objects with duplicate keys are accepted only if ``repeated_keys`` is true.
    """
    parsed_col, typed_col, conforms_col = (
        unique_column_name(name, df) for name in ("_parsed", "_typed", "_fits")
    )
    df = (with_repeated_keys_parsed if repeated_keys else with_parsed_json)(
        df, json_col, parsed_col
    )
    df = with_typed_value(
        df, parsed_col, schema, typed_col, conforms_col if rescued_data_col else None
    )
    output_cols = {json_col: F.col(typed_col)}
    if rescued_data_col:
        output_cols[rescued_data_col] = F.when(
            F.isnull(parsed_col) | ~F.col(conforms_col), column(json_col)
        )
    return df.withColumns(output_cols).drop(parsed_col, typed_col, conforms_col)


def profile_json_fields(df: DataFrame, json_col: str, timestamp_col: str) -> DataFrame:
    """Return the row count and first and last seen times for each JSON path and type.

    Array elements are not profiled. Malformed JSON is reported as type ``invalid`` at path ``$``.
    """
    agg_exprs = [
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    ]
    entries_sql = """array_distinct(transform(
        filter(members, m -> forall(m.path, step -> step IS NOT NULL)),
        m -> struct(concat_ws('.', '$', m.path) AS json_path,
                    IF(m.kind = 'fraction', 'number', m.kind) AS json_type)))"""
    return (
        _aggregate_by_shape(df, json_col, *agg_exprs)
        .selectExpr(f"inline({entries_sql})", "row_count", "first_seen", "last_seen")
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def infer_struct(
    df: DataFrame, json_col: str, existing_schema: StructType | None = None
) -> StructType | None:
    """Infer the schema of the JSON objects in ``json_col``, or return None if no field has a type.

    All rows are scanned. Each field gets its most frequent type, so a few outliers cannot turn a
    numeric field into a string, although a single fractional value widens it. Fields in
    ``existing_schema`` keep their position and JSON type, and new fields are appended. If keys
    differ only in case, the most frequent is kept because Spark cannot store both. A struct that
    exceeds the key limit gains only the most frequent keys.
    """
    member_counts = _aggregate_by_shape(df, json_col).selectExpr(
        "inline(members)", "row_count"
    )
    member_counts = member_counts.groupBy("path", "kind").agg(
        F.sum("row_count").alias("count")
    )
    key_counts = member_counts.filter("size(path) > 0").select("path").distinct()
    key_counts = key_counts.groupBy(
        F.expr("slice(path, 1, size(path) - 1)"), F.lit("keys")
    ).count()
    path_stats = (
        member_counts.union(key_counts)
        .groupBy("path")
        .agg(
            F.sum(F.expr("IF(kind = 'keys', 0, count)")).alias("rows"),
            F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias(
                "kinds"
            ),
        )
        .orderBy(F.desc("rows"), F.size("path"), "path")
    )
    counts_by_path = {
        tuple(row.path): Counter(row.kinds)
        for row in path_stats.take(MAX_INFERRED_PATHS)
    }
    return _infer_type(
        (), counts_by_path, StructType() if existing_schema is None else existing_schema
    )


def _infer_type(
    path: JsonPath,
    counts_by_path: dict[JsonPath, Counter],
    existing_type: DataType | None,
) -> DataType | None:
    counts = counts_by_path.get(path, Counter())
    if existing_type == LongType() and counts["fraction"]:
        return WIDENED_NUMBER_TYPE
    if existing_type is None:
        type_counts = {
            json_type: counts[json_type]
            for json_type in ("object", "array", "string", "boolean")
        }
        type_counts["number"] = counts["number"] + counts["fraction"]
        json_type = max(type_counts, key=type_counts.get)
        if not type_counts[json_type]:
            return None
        if json_type == "number":
            return DoubleType() if counts["fraction"] else LongType()
        if json_type in _SCALAR_TYPES:
            return _SCALAR_TYPES[json_type]
        if json_type == "array":
            element_type = _infer_type((*path, None), counts_by_path, None)
            return None if element_type is None else ArrayType(element_type)
        if counts["keys"] > MAX_OBJECT_KEYS:
            return VariantType()
        existing_type = StructType()
    if isinstance(existing_type, ArrayType):
        return ArrayType(
            _infer_type((*path, None), counts_by_path, existing_type.elementType)
        )
    if not isinstance(existing_type, StructType):
        return existing_type
    fields = {
        f.name: _infer_type((*path, f.name), counts_by_path, f.dataType)
        for f in existing_type
    }
    child_paths = (
        child for child in counts_by_path if child and child[:-1] == path and child[-1]
    )
    frequencies = {
        child[-1]: counts_by_path[child].total() - counts_by_path[child]["keys"]
        for child in child_paths
    }
    top_keys = sorted(frequencies, key=lambda key: (-frequencies[key], key))[
        : MAX_OBJECT_KEYS + 1
    ]
    frequency_cutoff = (
        frequencies[top_keys[-1]] if len(top_keys) > MAX_OBJECT_KEYS else 0
    )
    for key in top_keys:
        is_new = key.lower() not in map(str.lower, fields)
        if (
            is_new
            and frequencies[key] > frequency_cutoff
            and len(fields) < MAX_OBJECT_KEYS
        ):
            if (
                inferred_type := _infer_type((*path, key), counts_by_path, None)
            ) is not None:
                fields[key] = inferred_type
    return (
        StructType([StructField(*field) for field in fields.items()])
        if fields
        else None
    )


def _aggregate_by_shape(df: DataFrame, json_col: str, *agg_exprs: Column) -> DataFrame:
    """Return one row per document shape (variant schema), with its ``row_count`` and ``members``.

    Rows are partially aggregated by shape in the JVM before the shuffle. The Python UDF then
    traverses one example per shape, usually a few hundred in total regardless of table size.
    """

    @F.udf("array<struct<path: array<string>, kind: string>>", useArrow=True)
    def extract_members(example: str | None) -> list[tuple[list, str]]:
        if example is None:
            return [([], "invalid")]
        type_names = {dict: "object", list: "array", str: "string", bool: "boolean"}
        type_names |= {int: "number", float: "fraction", type(None): "null"}
        members = set()
        stack = [((), json.loads(example))]
        while stack:
            path, value = stack.pop()
            members.add((path, type_names[type(value)]))
            if isinstance(value, dict):
                keys = (key.encode(errors="replace").decode() for key in value)
                stack += [
                    ((*path, key), item) for key, item in zip(keys, value.values())
                ]
            elif isinstance(value, list):
                stack += [((*path, None), item) for item in value]
        return [(list(path), json_type) for path, json_type in members]

    parsed_col = unique_column_name("_parsed", df)
    return (
        with_parsed_json(df.filter(column(json_col).isNotNull()), json_col, parsed_col)
        .groupBy(F.schema_of_variant(parsed_col).alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(column(json_col)).alias("example"),
            *agg_exprs,
        )
        .withColumn(
            "members", extract_members(F.expr("IF(shape IS NULL, NULL, example)"))
        )
    )
