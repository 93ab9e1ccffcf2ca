"""A slow, non-vectorized reference Avro codec for tests. It shares no code with the library."""

import io
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1)
PYTHON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "int": int | date,
    "long": int | datetime,
    "float": float,
    "double": float,
    "bytes": bytes | Decimal,
    "fixed": bytes | Decimal,
    "string": str,
    "enum": str,
    "array": list,
    "map": dict,
    "record": dict,
}


class AvroDecodeError(Exception):
    pass


def record_schema(name="Row", **fields):
    """Build a record schema. Specify each field as a type or a ``(type, default)`` tuple."""
    entries = [
        {
            "name": field,
            **dict(zip(("type", "default"), spec if type(spec) is tuple else [spec])),
        }
        for field, spec in fields.items()
    ]
    return {"type": "record", "name": name, "fields": entries}


def encode_framed(schema_id, schema, value):
    return b"\0" + struct.pack(">i", schema_id) + encode(schema, value)


def _type_name(schema):
    return schema if isinstance(schema, str) else schema["type"]


def encode_long(number):
    number = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while number > 127:
        number, low_bits = divmod(number, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([number])


def encode(schema, value, sized_blocks=False):
    """Encode a value as Avro binary.

    With ``sized_blocks``, each array or map item is written as its own block with a negative count.
    """
    if isinstance(schema, list):
        index = next(
            i
            for i, s in enumerate(schema)
            if isinstance(value, PYTHON_TYPES[_type_name(s)])
        )
        return encode_long(index) + encode(schema[index], value, sized_blocks)
    avro_type = _type_name(schema)
    if isinstance(value, Decimal):
        unscaled = int(f"{value:.{schema['scale']}f}".replace(".", ""))
        min_bytes = (unscaled if unscaled >= 0 else ~unscaled).bit_length() // 8 + 1
        value = unscaled.to_bytes(schema.get("size", min_bytes), "big", signed=True)
    elif isinstance(value, datetime):
        micros_per_unit = 1000 if schema["logicalType"].endswith("millis") else 1
        value = (value - EPOCH) // timedelta(microseconds=micros_per_unit)
    elif isinstance(value, date):
        value = (value - EPOCH.date()).days
    if avro_type == "record":
        return b"".join(
            encode(f["type"], value.get(f["name"]), sized_blocks)
            for f in schema["fields"]
        )
    if avro_type in ("array", "map"):
        if avro_type == "array":
            items = [encode(schema["items"], item, sized_blocks) for item in value]
        else:
            items = [
                encode("string", k) + encode(schema["values"], v)
                for k, v in value.items()
            ]
        if sized_blocks:
            return (
                b"".join(encode_long(-1) + encode("bytes", item) for item in items)
                + b"\0"
            )
        return (encode_long(len(items)) + b"".join(items) if items else b"") + b"\0"
    if avro_type in ("string", "bytes"):
        content = value.encode() if avro_type == "string" else value
        return encode_long(len(content)) + content
    if avro_type in ("int", "long", "enum"):
        return encode_long(
            schema["symbols"].index(value) if avro_type == "enum" else value
        )
    if avro_type in ("float", "double", "boolean"):
        return struct.pack(
            {"float": "<f", "double": "<d", "boolean": "?"}[avro_type], value
        )
    return value or b""


def _read_bytes(stream, size):
    content = stream.read(min(max(size, 0), 2**31))
    if len(content) != size:
        raise AvroDecodeError
    return content


def _read_long(stream):
    number = shift = 0
    while True:
        byte = _read_bytes(stream, 1)[0]
        number = number + (byte % 128 << shift)
        shift = shift + 7
        if byte < 128:
            return -(number + 1) // 2 if number % 2 else number // 2


def _read_indexed_option(stream, options):
    index = _read_long(stream)
    if not 0 <= index < len(options):
        raise AvroDecodeError
    return options[index]


def decode(schema, stream):
    stream = io.BytesIO(stream) if isinstance(stream, bytes) else stream
    if isinstance(schema, list):
        return decode(_read_indexed_option(stream, schema), stream)
    avro_type = _type_name(schema)
    logical_type = "" if isinstance(schema, str) else schema.get("logicalType", "")
    if avro_type == "record":
        return {
            field["name"]: decode(field["type"], stream) for field in schema["fields"]
        }
    if avro_type in ("array", "map"):
        items, item_types = [], (
            [schema["items"]] if avro_type == "array" else ["string", schema["values"]]
        )
        while count := _read_long(stream):
            if count < 0:
                _read_long(stream)
            items += [
                [decode(item_type, stream) for item_type in item_types]
                for _ in range(abs(count))
            ]
        return [item for (item,) in items] if avro_type == "array" else dict(items)
    if avro_type in ("string", "bytes", "fixed"):
        content = _read_bytes(
            stream, schema["size"] if avro_type == "fixed" else _read_long(stream)
        )
        if logical_type == "decimal":
            return Decimal(
                f"{int.from_bytes(content, 'big', signed=True)}e-{schema['scale']}"
            )
        return content.decode() if avro_type == "string" else content
    if avro_type in ("int", "long"):
        number = _read_long(stream)
        if "timestamp" in logical_type:
            return EPOCH + timedelta(
                microseconds=number * (1000 if "millis" in logical_type else 1)
            )
        return (
            EPOCH.date() + timedelta(days=number) if logical_type == "date" else number
        )
    if avro_type == "enum":
        return _read_indexed_option(stream, schema["symbols"])
    fmt = {"float": "<f", "double": "<d", "boolean": "?"}.get(avro_type)
    return fmt and struct.unpack(fmt, _read_bytes(stream, struct.calcsize(fmt)))[0]
