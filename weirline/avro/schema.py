"""Parsing, Spark type mapping and schema resolution rules for registered Avro schemas."""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Avro-to-Spark type mappings. Logical types are keyed by (underlying type, logical type).
PRIMITIVE_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "fixed": BinaryType(),
}
LOGICAL_TYPES = {
    ("int", "date"): DateType(),
    ("long", "timestamp-millis"): TimestampType(),
    ("long", "timestamp-micros"): TimestampType(),
    ("long", "local-timestamp-millis"): TimestampNTZType(),
    ("long", "local-timestamp-micros"): TimestampNTZType(),
}
# Writer-to-reader type promotions allowed by the Avro specification.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class InvalidSchemaError(ValueError):
    """Raised when the input is not an Avro record schema that can be mapped to a table."""


@dataclass(frozen=True)
class Field:
    """A record field. ``default`` holds its default value in Avro binary encoding, if any."""

    name: str
    type: AvroType
    default: bytes | None = field(default=None, compare=False)
    aliases: tuple[str, ...] = field(default=(), compare=False)


@dataclass(frozen=True)
class AvroType:
    """An Avro type. ``parts`` holds a union's branches, or the item type of an array or map."""

    kind: str
    name: str = ""
    logical: str = ""
    digits: tuple[int, int] | None = None
    size: int = 0
    symbols: tuple[str, ...] = ()
    fields: tuple[Field, ...] = ()
    parts: tuple[AvroType, ...] = ()
    default_symbol: str | None = field(default=None, compare=False)
    aliases: tuple[str, ...] = field(default=(), compare=False)

    @property
    def branches(self) -> tuple[AvroType, ...]:
        return self.parts if self.kind == "union" else (self,)

    @property
    def members(self) -> tuple[AvroType, ...]:
        """The non-null branches."""
        return tuple(branch for branch in self.branches if branch.kind != "null")

    @property
    def is_variant(self) -> bool:
        """Whether this is a union whose branches do not map to a single Spark type."""
        kinds = sorted(member.logical or member.kind for member in self.members)
        return len(kinds) > 1 and kinds not in (["int", "long"], ["double", "float"])


def parse_schema(text: str) -> AvroType:
    try:
        parsed = _parse(json.loads(text), "", {})
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError) as error:
        raise InvalidSchemaError(
            f"malformed, incomplete or recursive schema: {error!r}"
        ) from error
    if parsed.kind != "record":
        raise InvalidSchemaError("a message schema must be a record")
    return parsed


def _parse(node: Any, namespace: str, named_types: dict[str, AvroType]) -> AvroType:
    if isinstance(node, list):
        branches = tuple(_parse(branch, namespace, named_types) for branch in node)
        if len(set(branches)) < len(branches) or any(
            b.kind == "union" for b in branches
        ):
            raise ValueError("a union repeats a branch or holds a union")
        return AvroType("union", parts=branches)
    node = {"type": node} if isinstance(node, str) else node
    kind = node["type"]
    if not isinstance(kind, str):
        return _parse(kind, namespace, named_types)
    if kind in ("array", "map"):
        items = node["items" if kind == "array" else "values"]
        return AvroType(kind, parts=(_parse(items, namespace, named_types),))
    if kind in ("record", "enum", "fixed"):
        return _parse_named(node, namespace, named_types)
    if kind in PRIMITIVE_TYPES:
        return AvroType(kind, **_parse_logical_type(node))
    return (
        named_types.get(f"{namespace}.{kind}")
        or named_types[kind if "." in kind else f".{kind}"]
    )


def _parse_named(
    node: dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    kind = node["type"]
    prefix, _, name = node["name"].rpartition(".")
    namespace = prefix or node.get("namespace", namespace) or ""
    fields = []
    for entry in node["fields"] if kind == "record" else ():
        field_type = _parse(entry["type"], namespace, named_types)
        default = (
            _encode_default(field_type, entry["default"])
            if "default" in entry
            else None
        )
        fields.append(
            Field(entry["name"], field_type, default, tuple(entry.get("aliases", ())))
        )
    if len({entry.name for entry in fields}) < len(fields):
        raise ValueError(f"record {name} repeats a field name")
    named_types[f"{namespace}.{name}"] = parsed = AvroType(
        kind,
        name,
        size=int(node["size"]) if kind == "fixed" else 0,
        symbols=tuple(node["symbols"]) if kind == "enum" else (),
        fields=tuple(fields),
        default_symbol=node.get("default"),
        aliases=tuple(alias.rpartition(".")[2] for alias in node.get("aliases", ())),
        **_parse_logical_type(node),
    )
    return parsed


def _parse_logical_type(node: dict) -> dict[str, Any]:
    """Parse a logical type. Unknown or unsupported ones use the underlying type, per the Avro spec."""
    kind = node["type"]
    logical = node.get("logicalType")
    if logical == "decimal" and kind in ("bytes", "fixed"):
        precision = node.get("precision", 0)
        scale = node.get("scale", 0)
        if 0 <= scale <= precision and 1 <= precision <= 38:
            return {"logical": logical, "digits": (precision, scale)}
    return {"logical": logical} if (kind, logical) in LOGICAL_TYPES else {}


def encode_zigzag_varint(number: int) -> bytes:
    """Encode an integer constant as an Avro zigzag varint."""
    zigzag = (number << 1) ^ (number >> 63)
    groups = [
        zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def _encode_default(avro_type: AvroType, value: Any) -> bytes | None:
    """Encode a JSON default as Avro binary, or return None if it does not match the type."""
    parts: list[bytes | None]
    match avro_type.kind, value:
        case "union", _:
            candidates = (_encode_default(branch, value) for branch in avro_type.parts)
            return next(
                (
                    encode_zigzag_varint(i) + b
                    for i, b in enumerate(candidates)
                    if b is not None
                ),
                None,
            )
        case "null", None:
            parts = []
        case "boolean", bool():
            parts = [bytes([value])]
        case (("int" | "long"), int()):
            parts = [encode_zigzag_varint(value)]
        case (("float" | "double"), (int() | float())):
            parts = [struct.pack("<f" if avro_type.kind == "float" else "<d", value)]
        case (("string" | "bytes"), str()):
            body = value.encode("utf-8" if avro_type.kind == "string" else "latin-1")
            parts = [encode_zigzag_varint(len(body)), body]
        case "fixed", str() if len(value) == avro_type.size:
            parts = [value.encode("latin-1")]
        case "enum", str() if value in avro_type.symbols:
            parts = [encode_zigzag_varint(avro_type.symbols.index(value))]
        case "array", list():
            parts = [_encode_default(avro_type.parts[0], item) for item in value]
        case "map", dict():
            types = (AvroType("string"), avro_type.parts[0])
            parts = [
                _encode_default(*pair)
                for entry in value.items()
                for pair in zip(types, entry)
            ]
        case "record", dict():
            parts = [
                _encode_default(f.type, value[f.name]) if f.name in value else f.default
                for f in avro_type.fields
            ]
        case _:
            return None
    if avro_type.kind in ("array", "map"):
        parts = (
            [encode_zigzag_varint(len(value)), *parts, encode_zigzag_varint(0)]
            if value
            else [encode_zigzag_varint(0)]
        )
    return None if None in parts else b"".join(parts)


def to_spark_type(avro_type: AvroType) -> DataType:
    """Convert an Avro type to a Spark type, using the same mapping as Spark's Avro file reader."""
    if avro_type.kind == "record":
        return StructType(
            [StructField(f.name, to_spark_type(f.type)) for f in avro_type.fields]
        )
    if avro_type.kind == "array":
        return ArrayType(to_spark_type(avro_type.parts[0]))
    if avro_type.kind == "map":
        return MapType(StringType(), to_spark_type(avro_type.parts[0]))
    if avro_type.kind == "union":
        types = [to_spark_type(member) for member in avro_type.members] or [NullType()]
        if avro_type.is_variant:
            return StructType(
                [StructField(f"member{i}", t) for i, t in enumerate(types)]
            )
        return next((t for t in types if t in (LongType(), DoubleType())), types[0])
    if avro_type.digits:
        return DecimalType(*avro_type.digits)
    return LOGICAL_TYPES.get(
        (avro_type.kind, avro_type.logical), PRIMITIVE_TYPES[avro_type.kind]
    )


def find_matching_branch(writer: AvroType, reader: AvroType) -> AvroType | None:
    """Find the ``reader`` branch matching ``writer``, preferring the same type over a promotion."""
    candidates = [
        branch
        for branch in reader.branches
        if writer.name in (branch.name, *branch.aliases)
        and writer.size == branch.size
        and (writer.digits == branch.digits or not (writer.digits and branch.digits))
    ]
    exact_matches = [branch for branch in candidates if branch.kind == writer.kind]
    promoted_matches = [
        branch
        for branch in candidates
        if branch.kind in PROMOTIONS.get(writer.kind, ())
    ]
    return next(iter(exact_matches + promoted_matches), None)


def find_writer_field(writer: AvroType, reader_field: Field) -> Field | None:
    """Find the ``writer`` field matching ``reader_field`` by name, falling back to its aliases."""
    writer_fields = {entry.name: entry for entry in writer.fields}
    return next(
        (
            writer_fields[n]
            for n in (reader_field.name, *reader_field.aliases)
            if n in writer_fields
        ),
        None,
    )


def reads_every_value(writer: AvroType, reader: AvroType) -> bool:
    """Return whether every value of type ``writer`` can be read as type ``reader``."""
    if writer.kind == "union":
        return all(reads_every_value(branch, reader) for branch in writer.parts)
    reader_branch = find_matching_branch(writer, reader)
    if reader_branch is None:
        return False
    if writer.kind == "enum":
        return reader_branch.default_symbol is not None or set(writer.symbols) <= set(
            reader_branch.symbols
        )
    field_pairs = (
        (find_writer_field(writer, reader_field), reader_field)
        for reader_field in reader_branch.fields
    )
    return all(map(reads_every_value, writer.parts, reader_branch.parts)) and all(
        (
            reads_every_value(writer_field.type, reader_field.type)
            if writer_field
            else reader_field.default is not None
        )
        for writer_field, reader_field in field_pairs
    )
