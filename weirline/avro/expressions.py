"""Avro binary encoding as Spark SQL expressions, so that publishing runs entirely in the JVM.

Each encoder takes a SQL expression for a value and returns a SQL expression for its bytes. The
result is null if the Avro type cannot represent the value, and ``concat`` propagates that null
to the enclosing record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from weirline.avro.schema import AvroType, to_spark_type, encode_zigzag_varint
from weirline.functions.names import quote, text_literal

_BYTE_LOOKUP_SQL = f"X'{bytes(range(256)).hex()}'"


def encode_fields(
    record_schema: AvroType, source_schema: StructType
) -> dict[str, Column]:
    """Encode each field of ``record_schema`` from the source column of the same name.

    A field with no matching column uses its default. Raises ``ValueError`` if it has neither.
    """
    return {
        name: F.expr(sql)
        for name, sql in _encode_fields_sql("", record_schema, source_schema).items()
    }


def _encode_fields_sql(
    prefix: str, record_schema: AvroType, source_schema: StructType
) -> dict[str, str]:
    encoded = {}
    for field in record_schema.fields:
        if field.name in source_schema.names:
            value = prefix + quote(field.name)
            encoded[field.name] = _encode(
                value, field.type, source_schema[field.name].dataType
            )
        elif field.default is not None:
            encoded[field.name] = _binary_literal(field.default)
        else:
            raise ValueError(f"field {field.name!r} has no column and no default")
    return encoded


def _encode(value: str, avro_type: AvroType, source_type: DataType) -> str:
    match avro_type.kind:
        case "union" | "null":
            return _encode_union(value, avro_type, source_type)
        case "record":
            fields = ", ".join(
                [
                    "X''",
                    *_encode_fields_sql(f"{value}.", avro_type, source_type).values(),
                ]
            )
            return f"IF({value} IS NULL, NULL, concat({fields}))"
        case "array":
            return _encode_blocks(
                value, _encode("item", avro_type.parts[0], source_type.elementType)
            )
        case "map":
            item = _encode("item.value", avro_type.parts[0], source_type.valueType)
            return _encode_blocks(
                f"map_entries({value})",
                f"concat({_encode_length_prefixed('item.key')}, {item})",
            )
        case "enum":
            when_clauses = " ".join(
                f"WHEN {text_literal(symbol)} THEN {_binary_literal(encode_zigzag_varint(index))}"
                for index, symbol in enumerate(avro_type.symbols)
            )
            return f"CASE string({value}) {when_clauses} END"
        case "boolean":
            return (
                f"CASE boolean({value}) WHEN true THEN X'01' WHEN false THEN X'00' END"
            )
        case "float":
            return _encode_ieee754(
                f"float({value})", "java.lang.Float", "floatToRawIntBits", 4
            )
        case "double":
            return _encode_ieee754(
                f"double({value})", "java.lang.Double", "doubleToRawLongBits", 8
            )
        case "int" | "long":
            most_bytes = 5 if avro_type.kind == "int" else 10
            if source_type == to_spark_type(avro_type) and not avro_type.logical:
                return _encode_long(value, most_bytes)
            return _bind_variable(
                _cast_integral(value, avro_type),
                "number",
                _encode_long("number", most_bytes),
            )
        case "string":
            return _encode_length_prefixed(f"string({value})")
        case "bytes" if avro_type.digits:
            return _bind_variable(
                _encode_decimal(value, avro_type),
                "content",
                _encode_length_prefixed("content"),
            )
        case "bytes":
            return _encode_length_prefixed(f"binary({value})")
        case _ if avro_type.digits:
            return _encode_decimal(value, avro_type)
        case _:
            return (
                f"IF(length(binary({value})) = {avro_type.size}, binary({value}), NULL)"
            )


def _binary_literal(constant: bytes) -> str:
    return f"X'{constant.hex()}'"


def _bind_variable(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _encode_long(value: str, most_bytes: int = 10) -> str:
    """Encode an integer as a zigzag varint, which interleaves negative and positive values."""
    return _encode_varint(
        f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))", most_bytes
    )


def _encode_count(value: str) -> str:
    """Encode a non-negative int like ``_encode_long``. Most are small and use a lookup fast path."""
    low = _encode_byte(f"({value} & 63) * 2 + 128")
    high = _encode_byte(f"shiftright({value}, 6)")
    return (
        f"CASE WHEN {value} < 64 THEN {_encode_byte(f'{value} * 2')}"
        f" WHEN {value} < 8192 THEN concat({low}, {high})"
        f" ELSE {_encode_varint(f'shiftleft(bigint({value}), 1)', most_bytes=5)} END"
    )


def _encode_byte(value: str) -> str:
    return f"substring({_BYTE_LOOKUP_SQL}, {value} + 1, 1)"


def _encode_varint(unsigned: str, most_bytes: int) -> str:
    """Encode a varint: little-endian 7-bit groups, with a continuation bit on all but the last.

    Bytes are packed five at a time into a long. This avoids a loop, so Spark can use codegen.
    """

    def build_byte_sql(index: int) -> str:
        if index == 0:
            return f"({unsigned} & 127 | IF(shiftrightunsigned({unsigned}, 7) = 0, 0, 128))"
        remaining_bits = f"shiftrightunsigned({unsigned}, {7 * index})"
        return f"least({remaining_bits}, {remaining_bits} & 127 | 128)"

    def pack_five_bytes(start: int) -> str:
        word = " | ".join(
            f"shiftleft({build_byte_sql(start + n)}, {32 - 8 * n})" for n in range(5)
        )
        return f"lpad(unhex(hex({word})), 5)"

    padded = ", ".join(map(pack_five_bytes, range(0, most_bytes, 5)))
    return f"substring(concat({padded}), 1, int((octet_length(bin({unsigned})) + 6) div 7))"


def _encode_length_prefixed(content: str) -> str:
    return f"concat({_encode_count(f'octet_length({content})')}, binary({content}))"


def _encode_blocks(items: str, encoded_item: str) -> str:
    block = (
        f"concat({_encode_count('size(parts)')}, unhex(array_join(parts, '')), X'00')"
    )
    return _bind_variable(
        f"transform({items}, item -> hex({encoded_item}))",
        "parts",
        f"CASE WHEN size(parts) = 0 THEN X'00' WHEN forall(parts, p -> p IS NOT NULL)"
        f" THEN {block} END",
    )


def _encode_union(value: str, avro_type: AvroType, source_type: DataType) -> str:
    """Encode the value using the first branch that can represent it, prefixed by the branch index."""
    candidates = []
    for index, branch in enumerate(avro_type.branches):
        tag = _binary_literal(
            encode_zigzag_varint(index) if avro_type.kind == "union" else b""
        )
        if branch.kind == "null":
            candidates.append(f"IF({value} IS NULL, {tag}, NULL)")
        elif avro_type.is_variant:
            member = f"member{avro_type.members.index(branch)}"
            body = _encode(f"{value}.{member}", branch, source_type[member].dataType)
            candidates.append(f"concat({tag}, {body})")
        else:
            candidates.append(f"concat({tag}, {_encode(value, branch, source_type)})")
    return f"coalesce({', '.join(candidates)})"


def _cast_integral(value: str, avro_type: AvroType) -> str:
    if avro_type.logical == "date":
        return f"unix_date(date({value}))"
    if avro_type.logical.startswith("local-"):
        value = f"concat(string({value}), 'Z')"
    if avro_type.logical:
        return f"unix_{avro_type.logical.rpartition('-')[2]}(timestamp({value}))"
    return f"try_cast({value} AS {to_spark_type(avro_type).simpleString()})"


def _encode_ieee754(value: str, java_class: str, method: str, num_bytes: int) -> str:
    """Encode little-endian IEEE 754 bytes via Java reflection, as Spark has no built-in for this."""
    bits = f"IF({value} IS NULL, NULL, bigint(reflect('{java_class}', '{method}', {value})))"
    little_endian = ", ".join(
        f"substring(big, {8 - index}, 1)" for index in range(num_bytes)
    )
    return _bind_variable(
        f"unhex(lpad(hex({bits}), 16, '0'))", "big", f"concat({little_endian})"
    )


def _encode_decimal(value: str, avro_type: AvroType) -> str:
    """Encode the unscaled value as big-endian two's complement, built from two 64-bit halves."""
    precision, scale = avro_type.digits
    formatted = (
        f"format_number(try_cast({value} AS decimal({precision}, {scale})), {scale})"
    )
    low = f"pmod(u, {2**64})"
    high = f"u div {2**64} - int(u < 0 AND {low} > 0)"
    hex_digits = _bind_variable(
        f"CAST(translate({formatted}, ',.', '') AS decimal(38, 0))",
        "u",
        f"lpad(concat(lpad(hex({high}), 16, '0'), lpad(conv({low}, 10, 16), 16, '0')),"
        f" {2 * max(avro_type.size, 16)}, IF(u < 0, 'F', '0'))",
    )
    if avro_type.kind == "fixed":
        return f"unhex(substring({hex_digits}, {-2 * avro_type.size}))"
    return (
        f"unhex(regexp_replace({hex_digits}, '^((00)+(?=[0-7])|(FF)+(?=[89A-F]))', ''))"
    )
