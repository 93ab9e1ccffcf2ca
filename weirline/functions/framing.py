"""The wire-format message header: magic byte 0, followed by a 4-byte big-endian schema id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.names import quote

HEADER_BYTES = 5


def encode_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True)


def framing_error(value: str = "msg_value") -> Column:
    """Return an error code if the binary column ``value`` has no valid header, otherwise null."""
    value = quote(value)
    return F.expr(f"""CASE WHEN {value} IS NULL THEN 'null_value'
                 WHEN length({value}) < {HEADER_BYTES} THEN 'too_short'
                 WHEN substring({value}, 1, 1) != X'00' THEN 'bad_magic' END""")


def header_id(value: str = "msg_value") -> Column:
    """Return the signed schema id from the header of ``value``, or null if it has no valid header."""
    unsigned = f"bigint(conv(hex(substring({quote(value)}, 2, 4)), 16, 10))"
    signed = F.expr(f"shiftright(shiftleft({unsigned}, 32), 32)")
    return F.when(framing_error(value).isNull(), signed)


def lower_hex(value: str | Column) -> Column:
    """Format bytes as a lowercase hex string, as used for keys and payloads in reports."""
    return F.lower(F.hex(value))
