"""Parse and format timestamps in UTC, regardless of the session or host time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from weirline.functions.names import column

DAY_FORMAT = "yyyy-MM-dd"
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Require a leading year, because Spark casts a time-only string to a timestamp on today's date.
_YEAR_FIRST_PATTERN = r"^\s*(?!0000)\d{4}-"
_ZONE_SUFFIX_PATTERN = r":\d+:[\d.]+\s*[^\d.\s]"


def _session_is_utc() -> Column:
    """Check if the session time zone is UTC. Constant-folded, so it has no runtime cost."""
    return F.expr("current_timezone() IN ('UTC', 'Etc/UTC', 'GMT', 'Z', '+00:00')")


def parse_time(text: str | Column) -> Column:
    """Parse a year-first timestamp string, assuming UTC unless it specifies a time zone.

    Null, empty or malformed strings and invalid dates return null instead of raising an error.
    """
    text = column(text)
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    zoned = F.when(
        _session_is_utc() | text.rlike(_ZONE_SUFFIX_PATTERN), text
    ).otherwise(utc_text)
    return F.when(text.rlike(_YEAR_FIRST_PATTERN), zoned.try_cast("timestamp"))


def column_as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a timestamp, date, timestamp_ntz or string column to a timestamp."""
    value = column(name)
    if df.select(value).schema[0].dataType == TimestampType():
        return value
    return parse_time(value.cast("string"))


def format_utc(timestamp: str | Column, pattern: str) -> Column:
    """Format a timestamp in UTC using a Spark datetime pattern."""
    timestamp = column(timestamp)
    # date_format always uses the session time zone; the JSON writer accepts an explicit one.
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    via_json = F.get_json_object(
        F.to_json(F.struct(timestamp.alias("t")), options), "$.t"
    )
    return F.when(_session_is_utc(), F.date_format(timestamp, pattern)).otherwise(
        via_json
    )


def utc_day(timestamp: str | Column) -> Column:
    return format_utc(timestamp, DAY_FORMAT)


def floor_time(timestamp: str | Column, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned interval of length ``seconds``."""
    micros = F.unix_micros(column(timestamp))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded toward negative infinity."""
    micros = F.unix_micros(column(end)) - F.unix_micros(column(start))
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
